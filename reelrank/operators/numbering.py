"""Running totals and dense ids over a whole table, without a single-partition window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.skew import salted_join
from reelrank.session import materialize

# Reserved for sequence padding and never assigned to an id. A raw id of 0 is still valid.
PADDING_INDEX = 0


def with_offset(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add `offset`, the exclusive running sum of `weight` in the total order `order_by`.

    Sums are computed per range partition, so only the subtotals go through a global window.
    Range boundaries are sampled, so the data is materialized to keep both branches consistent.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("range_no").agg(F.sum(weight).alias("subtotal"))
    preceding_total = F.sum("subtotal").over(Window.orderBy("range_no")) - F.col(
        "subtotal"
    )
    range_offsets = subtotals.select("range_no", preceding_total.alias("range_start"))
    range_window = Window.partitionBy("range_no").orderBy(*order_by)
    running_total = F.sum(weight).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(range_offsets, "range_no")
        .withColumn("offset", F.col("range_start") + running_total - weight)
        .drop("range_no", "range_start")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col`, a 1-based global row number in the total order `order_by`."""
    return (
        with_offset(df, order_by, F.lit(1))
        .withColumn(output_col, F.col("offset") + 1)
        .drop("offset")
    )


def encode_ids(df: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Map the sorted distinct non-null values of `id_col` to a dense `index_col` of 1..n."""
    ids = df.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    return with_row_number(ids, [id_col], index_col)


def drop_padding(df: DataFrame, *index_cols: str) -> DataFrame:
    """Drop rows in which any of `index_cols` is the padding index."""
    for index_col in index_cols:
        df = df.filter(F.col(index_col) != PADDING_INDEX)
    return df


def decode_ids(df: DataFrame, id_mappings: Mapping[str, DataFrame]) -> DataFrame:
    """Drop padding rows and add the original id for each index column in `id_mappings`."""
    df = drop_padding(df, *id_mappings)
    for index_col, id_mapping in id_mappings.items():
        df = salted_join(df, id_mapping, index_col)
    return df
