"""Sessionize each user's views by inactivity gap.

Views in the same gap-sized time bucket (`tick`) always belong to the same session, so they are
pre-aggregated into one span. The per-user window then processes at most one row per bucket,
regardless of how many views the user has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import floor_div
from reelrank.session import repartition_by_keys

SESSION_GAP_SECONDS = 1_800
BULK_SESSION_VIEWS = 10


def _time_bucket(gap_seconds: int) -> Column:
    """Return the time bucket of `ts` as `tick`.

    It is non-nullable, so joining on it adds no null filter that would scan the views twice.
    """
    return F.zeroifnull(floor_div(F.col("ts"), gap_seconds + 1)).alias("tick")


def _repartition_by_time_bucket(
    views: DataFrame, gap_seconds: int, num_tasks: int | None
) -> DataFrame:
    return repartition_by_keys(
        views.select("*", _time_bucket(gap_seconds)), num_tasks, "user_id", "tick"
    )


def view_spans(
    views: DataFrame, gap_seconds: int, num_tasks: int | None = None
) -> DataFrame:
    """Aggregate distinct views per user and time bucket into start_ts, end_ts and n_views."""
    spans = (
        _repartition_by_time_bucket(views, gap_seconds, num_tasks)
        .groupBy("user_id", "tick")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_views"),
        )
    )
    return repartition_by_keys(spans, num_tasks, "user_id")


def with_session_start(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add `session_start` to spans, which may overlap.

    A gap of exactly `gap_seconds` does not start a new session.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.try_subtract("start_ts", prev_max_end) <= gap_seconds
    new_session_start = F.when(is_same_session, None).otherwise(F.col("start_ts"))
    return spans.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(user_window)
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans into sessions with user_id, start_ts, end_ts and n_views."""
    return (
        with_session_start(spans, gap_seconds)
        .groupBy("user_id", F.col("session_start").alias("start_ts"))
        .agg(F.max("end_ts").alias("end_ts"), F.sum("n_views").alias("n_views"))
    )


def sessionize(
    views: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    num_tasks: int | None = None,
) -> DataFrame:
    """Return one row per session of the distinct `views`, using `num_tasks` tasks if given."""
    return merge_spans(view_spans(views, gap_seconds, num_tasks), gap_seconds)


def with_session_size(
    views: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    num_tasks: int | None = None,
) -> DataFrame:
    """Add `session_size`, the number of views in the session, to each distinct view."""
    session_size = F.sum("n_views").over(Window.partitionBy("user_id", "session_start"))
    sizes_by_bucket = with_session_start(
        view_spans(views, gap_seconds, num_tasks), gap_seconds
    ).select("user_id", "tick", session_size.alias("session_size"))
    return (
        _repartition_by_time_bucket(views, gap_seconds, num_tasks)
        .join(sizes_by_bucket, ["user_id", "tick"])
        .drop("tick")
    )
