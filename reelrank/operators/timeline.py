"""Skew-tolerant window operations over each user's time-ordered views.

A window partitioned only by user would sort a shared account's whole history in one task. Instead,
a skewed user's history is split into slices at hour boundaries, and oversized hours are split
further by second and film range. Windows run per slice, with offsets or overlap rows carried across
slice boundaries so that results exactly match an unsliced window. Other users have a single null
slice; they are shuffled once and need no boundary handling.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelrank.functions.calendar import SECONDS_PER_HOUR
from reelrank.functions.numbers import floor_div, deterministic_uniform
from reelrank.operators.interactions import VIEW_KEY, drop_null_rows, user_activity
from reelrank.operators.numbering import encode_ids
from reelrank.operators.skew import HOT_ROWS, salted_join
from reelrank.session import (
    broadcast_if_small,
    repartition_by_keys,
    materialize,
    task_count_for,
)

_SLICE_KEY = ["user_id", "slice"]
_HOUR_KEY = ["user_id", "hour"]


def time_order_window() -> WindowSpec:
    """Return the window for `with_lookback_columns` expressions, breaking ties by film id."""
    return Window.partitionBy(_SLICE_KEY).orderBy("ts", "item_id")


def _count_preceding_rows(
    df: DataFrame, partition_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return each group's row `count` and `earlier`, the rows preceding it in its partition."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(partition_cols).orderBy(order_cols)
    ) - F.col("count")
    return broadcast_if_small(
        df.groupBy(*partition_cols, *order_cols)
        .count()
        .withColumn("earlier", preceding_count)
    )


def _add_intra_hour_offsets(df: DataFrame, slice_rows: int) -> DataFrame:
    """Increase `earlier` by the rows in the same hour's preceding (second, film range) buckets."""
    film_indexes = encode_ids(df, "item_id", "films")
    film_ranges = materialize(
        film_indexes.withColumn("films", floor_div(F.col("films") - 1, slice_rows))
    )
    bucketed = salted_join(
        df.withColumnRenamed("earlier", "by_hour"), film_ranges, "item_id"
    )
    bucket_offsets = _count_preceding_rows(bucketed, _HOUR_KEY, ["ts", "films"]).drop(
        "count"
    )
    joined = bucketed.join(bucket_offsets, [*_HOUR_KEY, "ts", "films"])
    return joined.withColumn("earlier", F.col("by_hour") + F.col("earlier")).select(
        df.columns
    )


def _split_skewed_users(log: DataFrame, slice_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return regular users' rows (not deduplicated) and skewed users' distinct, sliced views.

    A `slice` is a range of (ts, item_id) that holds fewer than twice `slice_rows` views.
    """
    valid_rows = drop_null_rows(log)
    unsliced = valid_rows.withColumn("slice", F.lit(None).cast("bigint"))
    skewed_users = broadcast_if_small(
        user_activity(log).filter(F.col("activity") > slice_rows)
    )
    if skewed_users.isEmpty():
        return unsliced, unsliced.limit(0)
    skewed = valid_rows.join(skewed_users, "user_id", "left_semi").withColumn(
        "hour", floor_div(F.col("ts"), SECONDS_PER_HOUR)
    )
    hour_counts = _count_preceding_rows(skewed, ["user_id"], ["hour"])
    is_oversized = F.col("count") > slice_rows
    skewed = skewed.join(hour_counts, _HOUR_KEY)
    if not hour_counts.filter(is_oversized).isEmpty():
        skewed = skewed.filter(~is_oversized).union(
            _add_intra_hour_offsets(skewed.filter(is_oversized), slice_rows)
        )
    sliced = skewed.select(
        *VIEW_KEY, floor_div(F.col("earlier"), slice_rows).alias("slice")
    ).distinct()
    return unsliced.join(skewed_users, "user_id", "left_anti"), sliced


def _drop_consecutive_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate views without an extra shuffle, as duplicates are adjacent in time order."""
    same_ts, same_film = (
        F.col(column).eqNullSafe(F.lag(column).over(time_order_window()))
        for column in ("ts", "item_id")
    )
    return (
        df.withColumn("repeat", same_ts & same_film).filter("NOT repeat").drop("repeat")
    )


def _with_sequence_number(df: DataFrame, window: WindowSpec) -> DataFrame:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seq_no = F.row_number().over(window).cast("bigint")
    return df.withColumns(
        {"seq_no": seq_no, "n_views": F.count("ts").over(unbounded_window)}
    )


def number_views(log: DataFrame, slice_rows: int = HOT_ROWS) -> DataFrame:
    """Return distinct views with a 1-based per-user `seq_no` and the user's total `n_views`."""
    unsliced, sliced = _split_skewed_users(log, slice_rows)
    user_window = Window.partitionBy("user_id")
    slice_counts = sliced.groupBy(_SLICE_KEY).count()
    offsets = slice_counts.select(
        *_SLICE_KEY,
        (F.sum("count").over(user_window.orderBy("slice")) - F.col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(user_window).alias("total"),
    )
    partitioned = repartition_by_keys(
        unsliced.unionByName(sliced), task_count_for(log), *_SLICE_KEY
    )
    views = _with_sequence_number(
        _drop_consecutive_duplicates(partitioned), time_order_window()
    )
    return views.join(offsets, _SLICE_KEY, "left").select(
        "user_id",
        (F.col("seq_no") + F.zeroifnull("earlier")).alias("seq_no"),
        "item_id",
        "ts",
        F.coalesce("total", "n_views").alias("n_views"),
    )


def number_first_views(
    pairs: DataFrame, shuffle_seed: int | None = None, tasks: int | None = None
) -> DataFrame:
    """Number distinct user-film pairs like `number_views`. They are few enough to skip slicing.

    If `shuffle_seed` is given, the order is random instead of chronological. Pairs with a null
    `ts` are kept, but neither numbered nor counted.
    """
    sort_key = (
        "ts"
        if shuffle_seed is None
        else deterministic_uniform(shuffle_seed, "user_id", "item_id")
    )
    user_window = Window.partitionBy("user_id").orderBy(
        F.col("ts").isNull(), sort_key, "item_id"
    )
    numbered = _with_sequence_number(
        repartition_by_keys(pairs, tasks, "user_id"), user_window
    )
    return numbered.withColumn(
        "seq_no", F.when(F.col("ts").isNotNull(), F.col("seq_no"))
    )


def with_lookback_columns(
    log: DataFrame,
    lookback_rows: int,
    columns: Mapping[str, Column],
    slice_rows: int = HOT_ROWS,
) -> DataFrame:
    """Return distinct views with `columns`, which are expressions over `time_order_window`.

    The expressions may read up to `lookback_rows` preceding rows. That many overlap rows are
    copied into each slice for the evaluation and dropped afterwards.
    """
    unsliced, sliced = _split_skewed_users(log, slice_rows)
    reverse_window = Window.partitionBy(_SLICE_KEY).orderBy(
        F.desc("ts"), F.desc("item_id")
    )
    ranked = sliced.withColumn("from_end", F.row_number().over(reverse_window))
    user_window = Window.partitionBy("user_id").orderBy("ts", "item_id")
    preceding_views = F.collect_list(F.struct("item_id", "ts")).over(
        user_window.rowsBetween(-lookback_rows, -1)
    )
    overlap_rows = (
        ranked.filter(F.col("from_end") <= lookback_rows)
        .withColumns(
            {"before": preceding_views, "last_slice": F.lag("slice").over(user_window)}
        )
        .filter(F.col("slice") != F.col("last_slice"))
        .select(*_SLICE_KEY, F.inline("before"), F.lit(True).alias("borrowed"))
    )
    base_rows = unsliced.unionByName(sliced).withColumn("borrowed", F.lit(False))
    return (
        _drop_consecutive_duplicates(
            repartition_by_keys(
                base_rows.unionByName(overlap_rows), task_count_for(log), *_SLICE_KEY
            )
        )
        .withColumns(dict(columns))
        .filter(~F.col("borrowed"))
        .drop("borrowed", "slice")
    )
