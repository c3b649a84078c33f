"""Helpers for adding columns to a DataFrame without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to `base_name` until it matches no column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand `struct_col` into top-level columns, overwriting any with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "added")
    return flatten_struct(df.withColumn(temp_col, struct), temp_col)
