"""Array expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coalesce_to_empty_array(array: Column | str) -> Column:
    return F.coalesce(array, F.array())


def collect_sorted_structs(*fields: Column | str) -> Column:
    """Aggregate a bounded group into an array of structs, sorted by their fields."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def count_array_elements(df: DataFrame, column: str) -> int:
    """Return the total number of elements in an array column across all rows."""
    return df.agg(F.sum(F.size(column))).first()[0] or 0


def explode_distinct_values(df: DataFrame, column: str) -> Column:
    """Explode a report row into one row per distinct value of `column`, such as the model name."""
    return F.explode(df.agg(F.collect_set(column)).scalar()).alias(column)
