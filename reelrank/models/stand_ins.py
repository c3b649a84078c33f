"""Two example models built from saved embeddings, showing how to integrate a trained network."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import (
    flatten_values,
    list_lengths,
    parent_row_indices,
    to_matrix,
)
from reelrank.models.blocks import spread
from reelrank.models.external import (
    USER_TABLE,
    HistoryScorer,
    RowScorer,
    Weights,
    save_scorer,
)
from reelrank.models.vectors import EMBEDDING_SIZE, filter_valid_vectors
from reelrank.operators.catalogue import FEATURE_LISTS, film_features
from reelrank.session import materialize
from reelrank.sources.tables import Tables


def _make_autoencoder_scorer(weights: Weights) -> HistoryScorer:
    vectors = to_matrix(weights["films"]["embedding"])

    def predict_log_proba(seen: np.ndarray) -> np.ndarray:
        latent = np.tanh(seen @ vectors / np.sqrt(seen.sum(axis=1, keepdims=True)))
        logits = latent @ vectors.T
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    return predict_log_proba


def save_autoencoder(
    film_vectors: DataFrame, path: str, size: int = EMBEDDING_SIZE
) -> None:
    """Save an autoencoder that uses the valid `film_vectors` as tied encoder and decoder weights.

    A user's latent vector is tanh(sum of their n film vectors / sqrt(n)). Film scores are the
    log-softmax of the latent vector's dot products with all film vectors.
    """
    save_scorer(
        _make_autoencoder_scorer,
        {"films": filter_valid_vectors(film_vectors, size)},
        path,
    )


class _EmbeddingLookup:
    """An embedding table with a trailing zero vector for out-of-vocabulary keys."""

    def __init__(self, keys: pa.ChunkedArray, vectors: pa.ChunkedArray, size: int):
        self._keys = keys.combine_chunks()
        self.vectors = np.vstack(
            [flatten_values(vectors).reshape(-1, size), np.zeros(size)]
        )

    def rows(self, keys: pa.Array) -> np.ndarray:
        return (
            pc.index_in(keys, self._keys.cast(keys.type))
            .fill_null(len(self._keys))
            .to_numpy()
        )

    def means(self, key_lists: pa.ListArray) -> np.ndarray:
        parent_rows = parent_row_indices(key_lists)
        weights = 1 / list_lengths(key_lists)[parent_rows]
        return spread(
            self.vectors,
            self.rows(key_lists.flatten()),
            parent_rows,
            weights,
            len(key_lists),
        )


def _make_field_interaction_scorer(size: int, weights: Weights) -> RowScorer:
    lookups = {
        name: _EmbeddingLookup(*table.columns, size) for name, table in weights.items()
    }

    def score(batch: pa.RecordBatch) -> np.ndarray:
        # Film-side terms do not depend on the user, so compute them once per distinct film.
        _, unique_idx, film_idx = np.unique(
            batch["item_id"], return_index=True, return_inverse=True
        )
        films = batch.take(unique_idx)
        field_sum = lookups["films"].vectors[lookups["films"].rows(films["item_id"])]
        pairwise_sum = 0.0
        for name in FEATURE_LISTS:
            field = lookups[name].means(films[name])
            field_sum, pairwise_sum = field_sum + field, pairwise_sum + np.vecdot(
                field_sum, field
            )
        scores = pairwise_sum[film_idx]
        valid_idx = pc.indices_nonzero(batch["embedding"].is_valid()).to_numpy()
        user_vectors = (
            flatten_values(batch["embedding"]).reshape(-1, size).astype(np.float64)
        )
        scores[valid_idx] += np.vecdot(user_vectors, field_sum[film_idx[valid_idx]])
        return scores

    return score


def save_feature_model(tables: Tables, path: str, size: int = EMBEDDING_SIZE) -> None:
    """Save a model that sums the pairwise dot products of a row's five field embeddings.

    The fields are the user, the film, and its mean-pooled genres, directors and writers. Each genre
    or person is embedded as the mean of their film vectors. Missing or invalid vectors count as zero.
    """
    films = filter_valid_vectors(tables["film_vectors"], size).select(
        "item_id", "embedding"
    )
    features = materialize(film_features(tables).join(films, "item_id", "left"))
    mean_exprs = ", ".join(f"avg(zeroifnull(embedding[{dim}]))" for dim in range(size))
    feature_embeddings = {
        name: features.select(F.explode(name).alias("key"), "embedding")
        .groupBy("key")
        .agg(F.expr(f"array({mean_exprs})").alias("embedding"))
        for name in FEATURE_LISTS
    }
    users = filter_valid_vectors(tables["user_vectors"], size).select(
        "user_id", "embedding"
    )
    weights = {USER_TABLE: users, "films": films, **feature_embeddings}
    save_scorer(partial(_make_field_interaction_scorer, size), weights, path)
