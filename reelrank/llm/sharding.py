"""Sharding by proportional stratified interleaving.

Rows are shuffled and ranked within their source, then each rank is divided by the source size to
give a position between 0 and 1. A global sort on that position spreads every source evenly, so any
contiguous range, and therefore every shard, has the same source distribution as the corpus.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import floor_div, deterministic_uniform
from reelrank.session import broadcast_if_small

# Target number of rows per stripe, a range bucket that is sorted independently.
ROWS_PER_STRIPE = 100_000


def _rank_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    position: Column,
    tiebreakers: Sequence[str],
    num_stripes: int,
) -> DataFrame:
    """Add `rank`, the zero-based rank by `position` within each group, and `total`, the group size.

    `position` must be uniform over [0, 1) so that equal-width stripes are balanced. Rows are sorted
    only within a stripe, and the group-wide window processes just one count per stripe.
    """
    keys = [*group_cols, "stripe"]
    df = df.withColumn("place", position).drop("rank", "total")
    df = df.withColumn("stripe", F.floor(F.col("place") * num_stripes))
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(group_window.orderBy("stripe")) - F.col("count")
    counts = df.groupBy(*keys).count()
    stripe_offsets = counts.select(
        *keys, offset.alias("before"), F.sum("count").over(group_window).alias("total")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("place", *tiebreakers))
        - 1
    )
    ranked = df.withColumn("rank", local_rank).join(
        broadcast_if_small(stripe_offsets), keys
    )
    return ranked.withColumn("rank", F.col("before") + F.col("rank")).drop(
        "before", "stripe"
    )


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, by: str = "source"
) -> DataFrame:
    """Add `shard` (0 to `num_shards` - 1) and `slot`, a contiguous zero-based index in the shard.

    Shard sizes differ by at most one row, and each source's count in a shard is within a few rows
    of its proportional share. The result depends on `doc_id`, column `by` and `seed`, not on
    partitioning. A null source forms its own stratum. Rows with a null id are shuffled by `text`,
    if that column exists. Duplicate rows get distinct slots. With fewer rows than shards, some
    shards are empty. Duplicate texts may be assigned to different shards, and text length is
    ignored. Position ties are broken by source hash. Existing `shard` and `slot` columns are
    replaced.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    docs = docs.drop("shard", "slot")
    key_cols = [F.col("doc_id")]
    if "text" in docs.columns:
        key_cols.append(F.when(F.isnull("doc_id"), F.col("text")))
    base_cols = [F.struct("*").alias("row"), F.xxhash64(by).alias("stratum")]
    # Use separate branches so the counting passes only read `text` for rows with a null id.
    with_id = docs.filter(F.isnotnull("doc_id")).select(
        *base_cols, F.xxhash64("doc_id").alias("key")
    )
    without_id = docs.filter(F.isnull("doc_id")).select(
        *base_cols, F.xxhash64(*key_cols).alias("key")
    )

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_stripes = max(8 * num_partitions, math.ceil(docs.count() / ROWS_PER_STRIPE))
    keyed = with_id.unionByName(without_id)
    shuffled = _rank_within_group(
        keyed, ["stratum"], deterministic_uniform(seed, "key"), ["key"], num_stripes
    )
    # Add a per-source random offset so that small sources do not all collide at the same position.
    position = (F.col("rank") + deterministic_uniform(seed, "stratum")) / F.col("total")
    interleaved = _rank_within_group(shuffled, [], position, ["stratum"], num_stripes)

    shard = floor_div(F.col("rank") * num_shards, F.col("total"))
    slot = F.col("rank") - floor_div(
        shard * F.col("total") + num_shards - 1, num_shards
    )
    return interleaved.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet to a new directory `path`, partitioned by `shard`.

    Within each partition, file name order matches slot order. A large shard is written by multiple
    tasks.
    """
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
