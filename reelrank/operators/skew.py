"""Join per-key lookup tables to data with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import MAX_BROADCAST_ROWS, broadcast_if_small, is_small

# A key with more rows than this is considered hot and is spread over several tasks.
HOT_ROWS = 250_000


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    size: str | None = None,
    how: str = "inner",
    hot_rows: int = HOT_ROWS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner- or left-join `rows` to `facts`, a materialized lookup table with few rows per `key`.

    A small lookup table is broadcast. Otherwise only hot keys are salted, replicating their lookup
    rows once per `hot_rows` rows. Hot keys are detected by counting `rows`, unless `size` names a
    column of `facts` with precomputed counts.
    """
    if is_small(facts, max_broadcast_rows):
        return rows.join(F.broadcast(facts), key, how)
    key_counts = (
        facts.select(key, F.col(size).alias("count"))
        if size
        else rows.groupBy(key).count()
    )
    hot_keys = key_counts.select(
        key, F.ceil(F.col("count") / hot_rows).alias("salts")
    ).filter("salts > 1")
    hot_keys = broadcast_if_small(hot_keys)
    num_salts = F.coalesce("salts", F.lit(1))
    # Salting by source partition also spreads exact duplicates and rows with a null key.
    partition_id = F.spark_partition_id()
    salt = F.when(F.col(key).isNull(), partition_id).otherwise(partition_id % num_salts)
    salted_rows = (
        rows.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_facts = (
        facts.join(hot_keys, key, "left")
        .withColumn("salt", exploded_salts)
        .drop("salts")
    )
    return salted_rows.join(replicated_facts, [key, "salt"], how).drop("salt")
