"""Recommendations from pretrained user and film embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs
from reelrank.functions.arrow import expand_ranges, list_lengths, to_matrix
from reelrank.functions.numbers import is_finite_vector
from reelrank.models.inner_products import InnerProductSearch
from reelrank.models.retrieval import (
    Scorer,
    ScoringModel,
    rank_catalogue,
    with_seen_items,
)
from reelrank.operators.ranking import TOP_K
from reelrank.operators.sequences import MAX_SEQUENCE_LENGTH, latest_views
from reelrank.session import repartition_by_user

EMBEDDING_SIZE = 64


def filter_valid_vectors(vectors: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Keep rows whose `embedding` has exactly `size` elements, all finite."""
    return vectors.filter(is_finite_vector(F.col("embedding"), size))


def dot_product(films: pa.Table) -> Scorer:
    """Build a double-precision dot-product scorer for matrix factorisation embeddings."""
    film_vectors = to_matrix(films["embedding"])
    return lambda users: to_matrix(users["embedding"]) @ film_vectors.T


def recency_weighted_mean(films: pa.Table) -> Scorer:
    """Build a sequence scorer that averages history vectors, weighted 1 (oldest) to n (newest)."""
    film_vectors = to_matrix(films["embedding"])

    def score(users: pa.RecordBatch) -> np.ndarray:
        lengths = list_lengths(users["embeddings"])
        offsets = lengths.cumsum() - lengths
        weights = expand_ranges(np.ones_like(lengths), lengths)[:, None]
        weighted_sums = np.add.reduceat(
            weights * to_matrix(users["embeddings"].flatten()), offsets
        )
        return weighted_sums / np.add.reduceat(weights, offsets) @ film_vectors.T

    return score


def score_all_items(
    user_vectors: DataFrame, film_vectors: DataFrame, log: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each user's top `k` films by dot product, excluding those they have seen in `log`."""
    return InnerProductSearch(film_vectors).top_k(
        repartition_by_user(with_seen_items(user_vectors, log)), k
    )


def score_with_model(
    log: DataFrame,
    film_vectors: DataFrame,
    model: ScoringModel,
    k: int = TOP_K,
    max_length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return each user's top `k` unseen films, scored to nine decimals by a custom sequence model.

    The model's scorer receives `item_ids` and `embeddings` for the user's latest views, oldest
    first. Views of films without a vector are dropped.
    """
    sequences = (
        latest_views(log, max_length)
        .join(film_vectors, "item_id")
        .groupBy("user_id")
        .agg(collect_sorted_structs("ts", "item_id", "embedding").alias("steps"))
        .select(
            "user_id",
            F.col("steps.item_id").alias("item_ids"),
            F.col("steps.embedding").alias("embeddings"),
        )
    )
    return rank_catalogue(
        with_seen_items(sequences, log), film_vectors, model, k, decimals=9
    )
