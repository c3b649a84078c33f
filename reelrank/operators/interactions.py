"""Standard aggregations of a raw viewing log (user_id, item_id, ts).

The log may contain nulls and duplicates, and may be heavily skewed towards one user. Aggregating
lets Spark combine such rows map-side before the shuffle. A user's distinct films are bounded by
the catalogue size, so they can be collected into one row; views are unbounded and never are.

Functions that accept `num_partitions` repartition by key first to limit the data held per task.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs
from reelrank.operators.skew import HOT_ROWS, salted_join
from reelrank.session import repartition_by_keys, materialize

USER_ITEM_KEY = ["user_id", "item_id"]
VIEW_KEY = ["user_id", "item_id", "ts"]


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def drop_null_rows(log: DataFrame) -> DataFrame:
    """Select the `VIEW_KEY` columns and drop rows containing a null, keeping duplicates."""
    return log.select(VIEW_KEY).filter(all_not_null(*VIEW_KEY))


def deduplicate_views(log: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Drop null and duplicate rows. Views of the same film at different times are distinct."""
    return repartition_by_keys(
        drop_null_rows(log), num_partitions, *VIEW_KEY
    ).distinct()


def first_views(log: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return the earliest row per user and film; `ts` is null if none has a timestamp."""
    grouped = repartition_by_keys(
        log.filter(all_not_null(*USER_ITEM_KEY)), num_partitions, *USER_ITEM_KEY
    ).groupBy(USER_ITEM_KEY)
    if len(log.columns) == len(VIEW_KEY):
        return grouped.agg(F.min("ts").alias("ts"))
    earliest = F.min(F.struct(F.isnull("ts"), "ts", F.struct("*").alias("row")))
    return grouped.agg(earliest.alias("first")).select("first.row.*")


def seen_pairs(log: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, item_id) pairs, ignoring timestamps."""
    return log.select(USER_ITEM_KEY).filter(all_not_null(*USER_ITEM_KEY)).distinct()


def user_baskets(log: DataFrame) -> DataFrame:
    """Collect each user's distinct seen films into an unordered `item_ids` array."""
    item_ids = F.collect_set("item_id").alias("item_ids")
    return log.filter(all_not_null(*USER_ITEM_KEY)).groupBy("user_id").agg(item_ids)


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into (user_id, item_id) rows, preserving the partitioning by user."""
    return baskets.select("user_id", F.explode("item_ids").alias("item_id"))


def interaction_counts(log: DataFrame) -> DataFrame:
    """Return the non-zero entries of the user-by-film matrix as user_id, item_id, n_rows."""
    return (
        log.filter(all_not_null(*USER_ITEM_KEY))
        .groupBy(USER_ITEM_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def interaction_matrix(log: DataFrame) -> DataFrame:
    """Return the sparse user-by-film matrix as sorted `item_ids` and their `counts` per user."""
    entries = collect_sorted_structs("item_id", "n_rows").alias("cells")
    user_rows = interaction_counts(log).groupBy("user_id").agg(entries)
    return user_rows.select(
        "user_id",
        F.size("cells").alias("n_films"),
        F.col("cells.item_id").alias("item_ids"),
        F.col("cells.n_rows").alias("counts"),
    )


def user_activity(log: DataFrame) -> DataFrame:
    """Count each user's non-null rows as `activity`."""
    return drop_null_rows(log).groupBy("user_id").agg(F.count("*").alias("activity"))


def filter_users_by_activity(
    log: DataFrame, at_least: int, below: int, hot_key_threshold: int = HOT_ROWS
) -> DataFrame:
    """Keep non-null rows of users whose activity, added as `user_rows`, is in [at_least, below)."""
    eligible_users = materialize(
        user_activity(log).filter(F.col("activity").between(at_least, below - 1))
    )
    joined = salted_join(
        drop_null_rows(log),
        eligible_users,
        "user_id",
        "activity",
        hot_rows=hot_key_threshold,
    )
    return joined.withColumnRenamed("activity", "user_rows")
