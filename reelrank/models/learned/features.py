"""Encode training data columns as sparse features for a factorization machine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FractionalType

from reelrank.functions.arrays import coalesce_to_empty_array
from reelrank.functions.numbers import is_finite

_ENTRIES_TYPE = "array<struct<field: string, feature: bigint, value: double>>"

# Value of a side feature, relative to 1 for the user and item ids. Side features are shared by many
# films or examples, so at full scale their updates would dominate those of the ids.
SIDE_FEATURE_VALUE = 0.25


def feature_entry(
    field: str, token: Column | str, value: Column | float = 1.0
) -> Column:
    """Return a (field, feature, value) struct, where feature is a hash of `field` and `token`."""
    feature = F.xxhash64(F.lit(field), token).alias("feature")
    return F.struct(F.lit(field).alias("field"), feature, F.lit(value).alias("value"))


def _column_entries(df: DataFrame, col_name: str, field: str) -> Column:
    column = F.col(f"`{col_name.replace('`', '``')}`")
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, FractionalType):
        finite_value = F.when(is_finite(column), column)
        quartiles = df.agg(
            F.percentile_approx(finite_value, [0.25, 0.5, 0.75])
        ).first()[0]
        q1, median, q3 = quartiles or (0, 0, 0)
        scaled = feature_entry(
            field,
            F.lit(0),
            SIDE_FEATURE_VALUE * F.tanh((finite_value - median) / (q3 - q1 or 1)),
        )
        return F.array_compact(F.array(F.when(finite_value.isNotNull(), scaled)))
    tokens = (
        coalesce_to_empty_array(column)
        if isinstance(data_type, ArrayType)
        else F.array(column)
    )
    return F.transform(
        F.array_compact(tokens),
        lambda token: feature_entry(field, token, SIDE_FEATURE_VALUE),
    )


def entries(df: DataFrame, columns: Sequence[str], prefix: str) -> Column:
    """Return an array of each row's features from `columns`, skipping missing values.

    Each categorical value or array element is a separate feature. A fractional column is a single
    feature, scaled by its median and interquartile range and squashed into (-1, 1) to limit the
    effect of outliers.
    """
    entry_arrays = [_column_entries(df, name, f"{prefix}.{name}") for name in columns]
    return F.concat(F.array().cast(_ENTRIES_TYPE), *entry_arrays)


def film_feature_entries(films: DataFrame, items: DataFrame | None) -> DataFrame:
    """Return (item_id, feature, value) rows for each film's id and its metadata in `items`.

    A film may have several rows in `items`. Duplicate features are averaged into one, and each
    value is divided by the number of features the film has in that field.
    """
    features = films.select(
        "item_id", F.inline(F.array(feature_entry("item_id", "item_id")))
    )
    if items is not None:
        metadata_entries = entries(
            items, [name for name in items.columns if name != "item_id"], "item"
        )
        metadata_features = items.select("item_id", F.inline(metadata_entries))
        features = features.union(metadata_features.join(films, "item_id", "left_semi"))
    deduplicated = features.groupBy("item_id", "field", "feature").agg(
        F.avg("value").alias("value")
    )
    normalized_value = F.col("value") / F.count("*").over(
        Window.partitionBy("item_id", "field")
    )
    return deduplicated.select("item_id", "feature", normalized_value.alias("value"))
