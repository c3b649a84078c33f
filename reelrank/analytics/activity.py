"""User activity reports: viewing volume, time between views and session lengths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.calendar import utc_date, utc_year
from reelrank.functions.numbers import share_of_total
from reelrank.operators.interactions import (
    drop_null_rows,
    deduplicate_views,
    user_activity,
)
from reelrank.operators.sessions import SESSION_GAP_SECONDS, sessionize
from reelrank.operators.timeline import with_lookback_columns, time_order_window
from reelrank.session import broadcast_if_small, task_count_for

TOP_PERCENTS = (10, 20, 30)
WHOLE_LOG = "all"


def _count_users_by_activity(interactions: DataFrame, bin_width: int = 1) -> DataFrame:
    """Count users per activity bin.

    The result is always small: n rows yield fewer than sqrt(2n) distinct activity counts.
    """
    bin_start = (F.col("activity") - F.col("activity") % bin_width).alias("activity")
    return (
        user_activity(interactions)
        .groupBy(bin_start)
        .agg(F.count("*").alias("n_users"))
    )


def _top_percents_to_quantiles(top_percents: Sequence[int]) -> list[float]:
    return [(100 - percent) / 100 for percent in top_percents]


def _explode_percentile_cutoffs(
    df: DataFrame, top_percents: Sequence[int]
) -> DataFrame:
    return (
        df.select(
            "*", F.posexplode(F.lit(list(top_percents))).alias("place", "top_percent")
        )
        .withColumn("cutoff", F.get("cutoffs", "place"))
        .drop("cutoffs", "place")
    )


def user_activity_histogram(interactions: DataFrame, bin_width: int = 1) -> DataFrame:
    """Return a histogram of rows per user, keyed by bin start, with cumulative user shares."""
    running_window = Window.orderBy("activity")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("n_users").over(running_window) / F.sum("n_users").over(total_window)
    return _count_users_by_activity(interactions, bin_width).withColumn(
        "cumulative_share", share
    )


def user_activity_percentiles(
    interactions: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute the exact, interpolated activity cutoff for each top percentage of users."""
    cutoffs = F.percentile(
        "activity", _top_percents_to_quantiles(top_percents), F.col("n_users")
    )
    return _explode_percentile_cutoffs(
        _count_users_by_activity(interactions).agg(cutoffs.alias("cutoffs")),
        top_percents,
    )


def approx_activity_percentiles(
    interactions: DataFrame,
    top_percents: Sequence[int] = TOP_PERCENTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate yearly and overall activity cutoffs, with relative rank error <= 1 / `accuracy`."""
    yearly = (
        drop_null_rows(interactions)
        .groupBy("user_id", utc_year(F.col("ts")).alias("year"))
        .count()
    )
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit(WHOLE_LOG)))
    activity = (
        yearly.withColumn("period", periods)
        .groupBy("period", "user_id")
        .agg(F.sum("count").alias("activity"))
    )
    summary = activity.groupBy("period").agg(
        F.count("*").alias("n_users"),
        F.percentile_approx(
            "activity", _top_percents_to_quantiles(top_percents), accuracy
        ).alias("cutoffs"),
    )
    cutoffs_df = _explode_percentile_cutoffs(summary, top_percents)
    return cutoffs_df.select("period", "top_percent", "n_users", "cutoff")


def daily_user_activity(
    interactions: DataFrame, n_users: int = 10, seed: int = 42
) -> DataFrame:
    """Count rows per user and day for a deterministic random sample of `n_users` users."""
    valid_df = drop_null_rows(interactions)
    sample_key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    sample = (
        valid_df.select("user_id")
        .distinct()
        .orderBy(sample_key, "user_id")
        .limit(n_users)
    )
    return (
        valid_df.join(broadcast_if_small(sample), "user_id", "left_semi")
        .groupBy("user_id", utc_date(F.col("ts")).alias("activity_date"))
        .agg(F.count("*").alias("n_rows"))
    )


def interaction_gaps(interactions: DataFrame) -> DataFrame:
    """Count gaps between each user's consecutive views, bucketed by order of magnitude.

    `gap_digits` is the number of digits in the gap in seconds, or 0 for identical timestamps.
    """
    lag_columns = {"previous_ts": F.lag("ts").over(time_order_window())}
    gap = F.col("ts") - F.col("previous_ts")
    digits = F.when(gap == 0, 0).otherwise(F.length(gap.cast("string")))
    return (
        with_lookback_columns(interactions, 1, lag_columns)
        .filter(F.col("previous_ts").isNotNull())
        .groupBy(digits.alias("gap_digits"))
        .agg(F.count("*").alias("n_gaps"))
        .withColumn("share", share_of_total("n_gaps"))
    )


def session_lengths(
    interactions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the distribution of session sizes, measured in views."""
    num_partitions = task_count_for(interactions)
    return (
        sessionize(
            deduplicate_views(interactions, num_partitions), gap_seconds, num_partitions
        )
        .groupBy(F.col("n_views").alias("session_size"))
        .agg(F.count("*").alias("n_sessions"))
        .withColumn("share", share_of_total("n_sessions"))
    )
