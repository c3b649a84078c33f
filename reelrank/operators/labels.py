"""Encoding multi-valued labels, such as a film's genres, as arrays, multi-hot flags and ids.

Labels are compared exactly and sorted by code point. Nulls and duplicates are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The standard genres, in multi-hot encoding order.
STANDARD_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)

# Above this cardinality, one column or vector dimension per label is impractical.
MAX_LABELS = 10_000


def collect_labels(df: DataFrame, key: str, column: str, output_col: str) -> DataFrame:
    """Collect sorted distinct labels per `key` into `output_col`, omitting keys with no labels."""
    labels = F.sort_array(F.collect_set(column)).alias(output_col)
    return df.filter(F.col(column).isNotNull()).groupBy(key).agg(labels)


def genre_lists(genres: DataFrame) -> DataFrame:
    return collect_labels(genres, "item_id", "genre", "genres")


def label_vocabulary(df: DataFrame, column: str) -> list[str]:
    """Return the sorted distinct labels, for encodings that need one position per label."""
    rows = (
        df.select(column)
        .filter(F.col(column).isNotNull())
        .distinct()
        .take(MAX_LABELS + 1)
    )
    if len(rows) > MAX_LABELS:
        raise ValueError(f"{column} has more than {MAX_LABELS} distinct values")
    return sorted(row[column] for row in rows)


def label_flags(labels: Column, vocabulary: Sequence[str]) -> list[Column]:
    """Build a 0/1 column named after each label in `vocabulary`; null where `labels` is null."""
    return [
        F.array_contains(labels, label).cast("int").alias(label) for label in vocabulary
    ]


def multi_hot(
    df: DataFrame, key: str, column: str, vocabulary: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per `key` with a 0/1 column per label in `vocabulary` (default: all labels)."""
    vocabulary = label_vocabulary(df, column) if vocabulary is None else vocabulary
    labels_by_key = collect_labels(df, key, column, "labels")
    return labels_by_key.select(key, *label_flags(F.col("labels"), vocabulary))


def label_ids(df: DataFrame, column: str, order_by: str) -> DataFrame:
    """Assign zero-based ids to labels, ordered by each label's minimum `order_by` value."""
    first_col = f"first_{order_by}"
    labels = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(order_by).alias(first_col))
    )
    label_id = F.row_number().over(Window.orderBy(first_col, column)) - 1
    return labels.select(column, label_id.alias(f"{column}_id"), first_col)
