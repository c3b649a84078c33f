"""Exact top-k maximum inner product search (MIPS) with norm-based pruning.

A film's score is at most its norm times the user's norm. Films are therefore scanned in descending
norm order, and a user's search stops once that bound falls below their current k-th best score
(Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015). Pruning applies at two levels: a user is sent only
to the catalogue blocks that could improve their top k, and within each block skips the buckets of
films that cannot.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import (
    flatten_values,
    search_sorted_keys,
    parent_row_indices,
    to_matrix,
)
from reelrank.functions.numbers import dot, floor_div
from reelrank.models.retrieval import (
    BLOCK_BYTES,
    RANKED_ARROW_SCHEMA,
    RANKED_SCHEMA,
    MAX_SCORES_PER_BATCH,
    BlockGrid,
)
from reelrank.operators.numbering import with_row_number
from reelrank.operators.ranking import top_k_per_user
from reelrank.session import materialize, estimate_table_size

BAND_FILMS = 256

# Upper bounds are inflated by this factor so that rounding errors never prune a valid candidate.
_SLACK = 1 + 1e-9


def _l2_norm(vector: str) -> Column:
    return F.sqrt(dot(vector, vector))


def _update_top_scores(
    top_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> None:
    """Merge `scores` into the given `rows` of `top_scores` in place.

    `rows` must be sorted ascending. Each row of `top_scores` keeps its minimum in the first column.
    """
    updated_rows, offsets, counts = np.unique(
        rows, return_index=True, return_counts=True
    )
    k = top_scores.shape[1]
    group_idx = np.arange(len(updated_rows)).repeat(counts)
    new_scores = np.full((len(updated_rows), counts.max(initial=0)), -np.inf)
    new_scores[group_idx, np.arange(len(rows)) - offsets[group_idx]] = scores
    top_scores[updated_rows] = np.partition(
        np.hstack([top_scores[updated_rows], new_scores]), -k
    )[:, -k:]


class FilmNormBuckets:
    """Task-local index of films, bucketed by descending norm. Equal norms share a bucket."""

    def __init__(self, films: pa.Table):
        films = films.sort_by("item_id")
        self._known_ids = films["item_id"].to_numpy()
        vectors = to_matrix(films["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        self._ids = self._known_ids[order]
        self._vectors = vectors[order]
        norms = norms[order]
        self._places = np.argsort(order)
        starts = np.unique(np.searchsorted(-norms, -norms[::BAND_FILMS]))
        self._edges = np.append(starts, len(films))
        self._bounds = norms[starts] * _SLACK

    def search(self, users: pa.RecordBatch, k: int) -> tuple[pa.RecordBatch, int]:
        """Return each user's top `k` films scoring at least `floor`, and the number of scores computed."""
        vectors = to_matrix(users["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        thresholds = users["floor"].fill_null(np.finfo(float).min).to_numpy().copy()
        positions, found = search_sorted_keys(
            self._known_ids, flatten_values(users["seen"])
        )
        seen_rows = parent_row_indices(users["seen"])[found]
        seen_cols = self._places[positions[found]]
        top_scores = np.full((len(users), k), -np.inf)
        candidates = []
        n_scores = 0
        for start, end, bound in zip(self._edges, self._edges[1:], self._bounds):
            is_active = norms * bound >= thresholds
            active = np.flatnonzero(is_active)
            scores = vectors[active] @ self._vectors[start:end].T
            masked = np.flatnonzero((start <= seen_cols) & (seen_cols < end))
            masked = masked[is_active[seen_rows[masked]]]
            scores[
                (is_active.cumsum() - 1)[seen_rows[masked]], seen_cols[masked] - start
            ] = -np.inf
            # The first bucket sets the thresholds. After that, only the few scores above them are sorted.
            if not start and end >= k:
                thresholds[active] = np.maximum(
                    thresholds[active], np.partition(scores, -k)[:, -k]
                )
            rows, columns = np.divmod(
                np.flatnonzero(scores >= thresholds[active, None]), end - start
            )
            candidates.append(
                (active[rows], self._ids[start + columns], scores[rows, columns])
            )
            _update_top_scores(top_scores, active[rows], scores[rows, columns])
            thresholds = np.maximum(thresholds, top_scores[:, 0])
            n_scores += scores.size
            if not len(active):
                break
        rows, ids, scores = map(np.concatenate, zip(*candidates))
        order = np.flatnonzero(scores >= thresholds[rows])
        order = order[np.lexsort((ids[order], -scores[order], rows[order]))]
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(rows[order], rows[order])
        top_idx = order[ranks <= k]
        ranks = ranks[ranks <= k]
        # Adding zero turns -0.0 into 0.0.
        arrays = [
            users["user_id"].to_numpy()[rows[top_idx]],
            ranks,
            ids[top_idx],
            scores[top_idx] + 0.0,
        ]
        return pa.record_batch(arrays, schema=RANKED_ARROW_SCHEMA), n_scores

    def rank(self, users: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
        chunk_size = ceil(MAX_SCORES_PER_BATCH / np.diff(self._edges).max())
        for batch in users:
            for start in range(0, len(batch), chunk_size):
                yield self.search(batch.slice(start, chunk_size), k)[0]


def _rank_block(
    users: Iterable[pa.RecordBatch], films: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    return FilmNormBuckets(films).rank(users, k) if len(films) else iter(())


class InnerProductSearch:
    """Index of finite film vectors, split into blocks of `block_bytes` by descending norm.

    The first block is broadcast.
    """

    def __init__(self, film_vectors: DataFrame, block_bytes: int = BLOCK_BYTES):
        films = film_vectors.select("item_id", "embedding")
        n_films, n_bytes = estimate_table_size(films)
        n_blocks = min(n_films, ceil(n_bytes / block_bytes))
        self._bounds = []
        if n_blocks > 1:
            with_norms = films.withColumn("length", _l2_norm("embedding"))
            numbered = with_row_number(
                with_norms, [F.desc("length"), "item_id"], "place"
            )
            block = floor_div((F.col("place") - 1) * n_blocks, n_films)
            self._films = materialize(numbered.withColumn("block", block).drop("place"))
            max_norms = self._films.filter("block > 0").groupBy("block").max("length")
            self._bounds = [norm * _SLACK for _, norm in sorted(max_norms.collect())]
            films = self._films.filter("block = 0")
        self._longest = films.sparkSession.sparkContext.broadcast(films.toArrow())

    def first_lists(self, users: DataFrame, k: int) -> DataFrame:
        """Return the top `k` films in the broadcast block for (user_id, embedding, seen) rows."""
        broadcast_films = self._longest
        queries = users.withColumn("floor", F.lit(None).cast("double"))
        return queries.mapInArrow(
            lambda batches: _rank_block(batches, broadcast_films.value, k),
            RANKED_SCHEMA,
        )

    def visits(self, users: DataFrame, initial_top_k: DataFrame, k: int) -> DataFrame:
        """Return the users whose top `k` could be improved by the remaining blocks.

        `floor` is the user's score threshold, and `blocks` is the number of blocks to search.
        """
        thresholds = initial_top_k.filter(F.col("rank") == k).selectExpr(
            "user_id", "score AS floor"
        )
        candidate_bounds = F.filter(
            F.lit(self._bounds),
            lambda bound: F.isnull("floor")
            | (bound * F.col("length") >= F.col("floor")),
        )
        with_norms = users.join(thresholds, "user_id", "left").withColumn(
            "length", _l2_norm("embedding")
        )
        return with_norms.withColumn("blocks", F.size(candidate_bounds)).filter(
            "blocks > 0"
        )

    def top_k(self, users: DataFrame, k: int) -> DataFrame:
        """Return user_id, rank, item_id and score of each user's top `k` films not in `seen`."""
        if not self._bounds:
            return self.first_lists(users, k)
        users = materialize(users)
        initial_top_k = materialize(self.first_lists(users, k))
        active_users = materialize(self.visits(users, initial_top_k, k))
        grid = BlockGrid(
            BlockGrid.covering(active_users, 1).user_blocks, len(self._bounds)
        )
        remaining_top_k = grid.rank(
            active_users,
            F.sequence(F.lit(0), F.col("blocks") - 1),
            self._films.filter("block > 0"),
            F.col("block") - 1,
            lambda user_block, films: _rank_block(user_block.to_batches(), films, k),
            k,
        )
        return top_k_per_user(initial_top_k.union(remaining_top_k), k)
