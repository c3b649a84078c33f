"""Helpers for building dense pairwise label reports from sparsely labelled rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.numbering import with_row_number
from reelrank.session import materialize


def cross_join_labels(labels: DataFrame, key_col: str) -> DataFrame:
    """Return every ordered pair of rows in `labels`, suffixing the columns with `_a` and `_b`.

    `labels` must have one row per `key_col` value. Callers join the observed pairs onto the result
    to build a dense report.
    """
    labels = materialize(labels)
    numbered = with_row_number(labels, [key_col], "place")
    left, right = (
        numbered.select(
            "place", *(F.col(name).alias(f"{name}_{side}") for name in labels.columns)
        )
        for side in "ab"
    )
    join_keys = F.explode(F.sequence(F.lit(1), F.lit(labels.count())))
    return left.withColumn("place", join_keys).join(right, "place").drop("place")
