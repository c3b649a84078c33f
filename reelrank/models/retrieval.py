"""Top-k retrieval of unseen films from the full catalogue, for any scoring model.

The user-film cross join is too large to materialize in Spark. Scores are computed as small
matrices inside tasks, which mask seen films and keep only the top `k` per user.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.functions.arrow import (
    flatten_values,
    search_sorted_keys,
    parent_row_indices,
)
from reelrank.functions.numbers import deterministic_randint
from reelrank.operators.interactions import user_baskets
from reelrank.operators.ranking import TOP_K, top_k_per_user
from reelrank.session import materialize, repartition_by_user, estimate_table_size

# Maps a batch of user rows to a newly allocated users-by-films score matrix.
Scorer = Callable[[pa.RecordBatch], np.ndarray]

# Builds a scorer. Called once per task with the catalogue rows to score, sorted by item_id.
ScoringModel = Callable[[pa.Table], Scorer]

# Broadcast threshold for the catalogue, and the block size used to partition a larger one.
BLOCK_BYTES = 32 * 2**20
USERS_PER_BLOCK = 50_000

RANKED_SCHEMA = "user_id bigint, rank int, item_id bigint, score double"
RANKED_ARROW_SCHEMA = pa.schema(
    {"user_id": "int64", "rank": "int32", "item_id": "int64", "score": "f8"}
)

MAX_SCORES_PER_BATCH = 2**20

# Splitting a block replicates the other side, so extra splits have diminishing returns.
_MAX_REFINEMENT = 64


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, column and rank of each row's top `k` finite scores; lower columns win ties."""
    scores = np.where(np.isfinite(scores), scores, -np.inf)
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.maximum(
        np.partition(scores, kth)[:, kth], np.finfo(scores.dtype).min
    )
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    columns = columns[np.lexsort((-scores[rows, columns], rows))]
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    in_top_k = ranks <= k
    return rows[in_top_k], columns[in_top_k], ranks[in_top_k]


def rank_block(
    users: Iterable[pa.RecordBatch],
    films: pa.Table,
    model: ScoringModel,
    k: int,
    decimals: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top `k` unseen films from `films`. Runs inside a Spark task."""
    if not len(films):
        return
    films = films.sort_by("item_id")
    item_ids = films["item_id"].to_numpy()
    scorer = model(films)
    chunk_size = ceil(MAX_SCORES_PER_BATCH / len(films))
    for batch in users:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            scores = (
                scorer(chunk) if decimals is None else scorer(chunk).round(decimals)
            )
            columns, found = search_sorted_keys(item_ids, flatten_values(chunk["seen"]))
            scores[parent_row_indices(chunk["seen"])[found], columns[found]] = -np.inf
            rows, columns, ranks = top_k_per_row(scores, k)
            user_ids = chunk["user_id"].to_numpy()[rows]
            # Adding zero normalizes -0.0 to 0.0.
            arrays = [user_ids, ranks, item_ids[columns], scores[rows, columns] + 0.0]
            yield pa.record_batch(arrays, schema=RANKED_ARROW_SCHEMA)


@dataclass(frozen=True)
class BlockGrid:
    """A grid of user blocks by film blocks, with one task per tile (pair of blocks)."""

    user_blocks: int
    film_blocks: int

    @classmethod
    def covering(cls, users: DataFrame, film_blocks: int) -> "BlockGrid":
        """Build a grid of size-bounded blocks, splitting both sides further to use idle cores."""
        user_blocks = max(1, ceil(users.count() / USERS_PER_BLOCK))
        cores = users.sparkSession.sparkContext.defaultParallelism
        split_factor = min(ceil(cores / (user_blocks * film_blocks)), _MAX_REFINEMENT)
        return cls(
            user_blocks * isqrt(split_factor),
            film_blocks * (split_factor // isqrt(split_factor)),
        )

    def rank(
        self,
        users: DataFrame,
        target_block_ids: Column,
        films: DataFrame,
        film_block_id: Column,
        rank_tile: Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]],
        k: int,
    ) -> DataFrame:
        """Replicate users to their target film blocks, rank each tile, and merge the top `k`."""
        width = self.film_blocks
        n_tiles = self.user_blocks * self.film_blocks

        def group_by_tile(df: DataFrame, tile_ids: Column) -> GroupedData:
            replicated = df.withColumn("tile", F.explode(tile_ids.cast("array<int>")))
            return replicated.repartitionById(n_tiles, "tile").groupBy("tile")

        def rank_cogroup(tile_users: pa.Table, tile_films: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                rank_tile(tile_users, tile_films), RANKED_ARROW_SCHEMA
            )

        row_start = deterministic_randint(self.user_blocks, 0, "user_id") * width
        user_groups = group_by_tile(
            users, F.transform(target_block_ids, lambda block: row_start + block)
        )
        film_groups = group_by_tile(
            films, F.sequence(film_block_id, F.lit(n_tiles - 1), F.lit(width))
        )
        tiles = user_groups.cogroup(film_groups)
        return top_k_per_user(tiles.applyInArrow(rank_cogroup, RANKED_SCHEMA), k)


class CatalogueRanker:
    """A reusable top-k ranker over a catalogue with one row per item_id.

    A catalogue of at most `block_bytes` is broadcast. Otherwise films and users are partitioned
    into blocks, each pair of blocks is ranked by one task, and the partial results are merged.
    """

    def __init__(
        self, catalogue: DataFrame, block_bytes: int = BLOCK_BYTES, n_bytes: int = 0
    ):
        """Pass the catalogue size as `n_bytes`, if known, to avoid a scan to estimate it."""
        self._catalogue = catalogue
        self._film_blocks = ceil(
            (n_bytes or estimate_table_size(catalogue)[1]) / block_bytes
        )
        sc = catalogue.sparkSession.sparkContext
        self._shared = (
            sc.broadcast(catalogue.toArrow()) if self._film_blocks <= 1 else None
        )

    def top_k(
        self, users: DataFrame, model: ScoringModel, k: int, decimals: int | None = None
    ) -> DataFrame:
        """Rank films for `users`, which needs user_id, `seen` and any columns `model` reads."""
        catalogue_bc = self._shared
        if catalogue_bc is None:
            return self._top_k_by_blocks(materialize(users), model, k, decimals)
        return users.mapInArrow(
            lambda batches: rank_block(batches, catalogue_bc.value, model, k, decimals),
            RANKED_SCHEMA,
        )

    def _top_k_by_blocks(
        self, users: DataFrame, model: ScoringModel, k: int, decimals: int | None
    ) -> DataFrame:
        def rank_tile(
            tile_users: pa.Table, tile_films: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return rank_block(tile_users.to_batches(), tile_films, model, k, decimals)

        grid = BlockGrid.covering(users, self._film_blocks)
        all_block_ids = F.sequence(F.lit(0), F.lit(grid.film_blocks - 1))
        film_block_id = deterministic_randint(grid.film_blocks, 0, "item_id")
        return grid.rank(
            users, all_block_ids, self._catalogue, film_block_id, rank_tile, k
        )


def rank_catalogue(
    users: DataFrame,
    catalogue: DataFrame,
    model: ScoringModel,
    k: int = TOP_K,
    decimals: int | None = None,
) -> DataFrame:
    """Return user_id, rank, item_id and score, rounding to `decimals` (if set) before ranking."""
    return CatalogueRanker(catalogue).top_k(
        repartition_by_user(users), model, k, decimals
    )


def with_seen_items(users: DataFrame, log: DataFrame) -> DataFrame:
    """Add `seen`, the user's distinct films in `log`; null for users not in the log."""
    return users.join(
        user_baskets(log).withColumnRenamed("item_ids", "seen"), "user_id", "left"
    )
