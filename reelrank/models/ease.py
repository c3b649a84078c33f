"""EASE: a closed-form linear autoencoder over the full catalogue.

With P the inverse of X'X + l2 I, the weight from film i to film j is -P[i,j] / P[j,j] (Steck,
"Embarrassingly Shallow Autoencoders for Sparse Data", 2019). The model depends on the log only
through the Gram matrix X'X, which is inverted tile by tile on the executors. Films are assigned
positions in id order. Model size is quadratic in the catalogue size, and fitting cost is cubic.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs
from reelrank.functions.arrow import flatten_values, parent_row_indices, to_rows
from reelrank.models.blocks import spread
from reelrank.models.cholesky import (
    TILE_SCHEMA,
    Tile,
    invert_matrix,
    table_to_tiles,
    tiles_to_table,
)
from reelrank.models.cooccurrence import cooccurrence_rows
from reelrank.models.interface import Ranker
from reelrank.models.retrieval import CatalogueRanker, Scorer
from reelrank.operators.interactions import USER_ITEM_KEY, all_not_null
from reelrank.operators.numbering import encode_ids
from reelrank.operators.skew import salted_join
from reelrank.session import hint_if_small, materialize, repartition_by_user

# 8 MB per tile.
MAX_TILE_SIDE = 1_024

# Tiles per partition once there are more than enough tiles to occupy every core.
_TILES_PER_TASK = 16

# A strip is the segment of one matrix row that falls within one column of tiles.
_STRIP_SCHEMA = "position bigint, col int, cells binary"

_WEIGHT = np.dtype("<f8")


def _index_baskets(log: DataFrame, films: DataFrame, how: str) -> DataFrame:
    """Return each user's `item_ids` as sorted positions, dropping films missing from `films`."""
    pairs = salted_join(
        log.select(USER_ITEM_KEY).filter(all_not_null(*USER_ITEM_KEY)),
        films,
        "item_id",
        how=how,
    )
    positions = F.collect_set(F.col("position").cast("int"))
    return pairs.groupBy("user_id").agg(F.sort_array(positions).alias("item_ids"))


def _strips_to_batch(strips: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    positions, cols, cells = zip(*strips)
    columns = [
        pa.array(positions),
        pa.array(cols, pa.int32()),
        [row.tobytes() for row in cells],
    ]
    return pa.record_batch(columns, ["position", "col", "cells"])


def _build_gram_tiles(
    gram_rows: DataFrame, n_films: int, tile_side: int, l2: float
) -> DataFrame:
    """Build the tiles of X'X + l2 I from sparse rows. Padding contains only the ridge term."""
    n_blocks = ceil(n_films / tile_side)

    def rows_to_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = batch["src_item"].to_numpy()
            strips = []
            sparse_rows = zip(
                positions, to_rows(batch["dst_items"]), to_rows(batch["counts"])
            )
            for position, dst_positions, counts in sparse_rows:
                dense_row = np.zeros((n_blocks, tile_side))
                dense_row.flat[dst_positions] = counts
                strips += [
                    (position, col, dense_row[col])
                    for col in range(position // tile_side, n_blocks)
                ]
            yield _strips_to_batch(strips)

    def assemble_tile(strips: pa.Table) -> pa.Table:
        row = strips["position"][0].as_py() // tile_side
        col = strips["col"][0].as_py()
        tile = np.eye(tile_side) * (l2 if row == col else 0.0)
        for position, cells in zip(strips["position"].to_pylist(), strips["cells"]):
            tile[position % tile_side] += np.frombuffer(cells.as_buffer())
        return tiles_to_table([Tile(row, col, tile)])

    # Assign tiles round-robin, since hash partitioning a few large groups would cause skew.
    n_tiles = n_blocks * (n_blocks + 1) // 2
    n_cores = gram_rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(1, min(n_tiles, 2 * n_cores), ceil(n_tiles / _TILES_PER_TASK))
    return (
        gram_rows.mapInArrow(rows_to_strips, _STRIP_SCHEMA)
        .withColumn(
            "tile", F.expr(f"int(col * (col + 1) DIV 2 + position DIV {tile_side})")
        )
        .repartitionById(n_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(assemble_tile, TILE_SCHEMA)
    )


def _weights_from_inverse(tiles: DataFrame, n_films: int, tile_side: int) -> DataFrame:
    """Divide each row of the symmetric inverse by its negated diagonal entry; zero the diagonal."""

    def tiles_to_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, col, tile in table_to_tiles(batch):
                for (tile_row, tile_col), cells in {
                    (col, row): tile.T,
                    (row, col): tile,
                }.items():
                    positions = range(tile_row * tile_side, n_films)
                    yield _strips_to_batch(
                        [(pos, tile_col, strip) for pos, strip in zip(positions, cells)]
                    )

    def strips_to_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = batch["position"].to_numpy()
            weights = []
            for position, strips in zip(positions, batch["strips"]):
                row = np.frombuffer(b"".join(strips.as_py()), count=n_films)
                row = row / -row[position]
                row[position] = 0.0
                weights.append(row.astype(_WEIGHT, copy=False).tobytes())
            yield pa.record_batch({"position": positions, "weights": weights})

    return (
        tiles.mapInArrow(tiles_to_strips, _STRIP_SCHEMA)
        .repartition("position")
        .groupBy("position")
        .agg(collect_sorted_structs("col", "cells")["cells"].alias("strips"))
        .mapInArrow(strips_to_weights, "position bigint, weights binary")
    )


def _assign_positions(df: DataFrame, item_column: str) -> DataFrame:
    encoded = encode_ids(df, item_column, "number")
    return materialize(
        encoded.select(item_column, F.col("number") - 1).toDF("item_id", "position")
    )


def _solve_ease(
    gram_rows: DataFrame, films: DataFrame, l2: float, max_tile_side: int
) -> DataFrame:
    n_films = films.count()
    tile_side = ceil(n_films / ceil(n_films / max_tile_side)) if n_films else 1
    gram = _build_gram_tiles(gram_rows, n_films, tile_side, l2)
    weights = _weights_from_inverse(
        invert_matrix(gram, ceil(n_films / tile_side)), n_films, tile_side
    )
    return weights.join(hint_if_small(films), "position").select(
        "item_id", "position", "weights"
    )


def fit_ease(
    log: DataFrame, l2: float = 250.0, max_tile_side: int = MAX_TILE_SIDE
) -> DataFrame:
    """Fit EASE and return each seen film's item_id, `position` and `weights` from all positions.

    Weights are packed as little-endian doubles, so Spark moves them as a single binary value rather
    than element by element.
    """
    films = _assign_positions(log.filter(all_not_null(*USER_ITEM_KEY)), "item_id")
    positions = F.col("item_ids").cast("array<bigint>")
    baskets = _index_baskets(log, films, "inner").withColumn("item_ids", positions)
    return _solve_ease(
        cooccurrence_rows(materialize(baskets)), films, l2, max_tile_side
    )


def fit_ease_from_counts(
    counts: DataFrame, l2: float = 250.0, max_tile_side: int = MAX_TILE_SIDE
) -> DataFrame:
    """Fit EASE from a log's materialized `pair_counts`, at a cost independent of the log size.

    A film has at most one count per other film, so even popular films do not become hot keys.
    """
    films = _assign_positions(counts, "item_a")
    lookup = hint_if_small(films)
    upper = counts.join(lookup.toDF("item_a", "a"), "item_a").join(
        lookup.toDF("item_b", "b"), "item_b"
    )
    cells = upper.withColumn("src_item", F.explode(F.array_distinct(F.array("a", "b"))))
    cell = F.struct(F.expr("a + b - src_item").alias("other"), "n_users")
    rows = cells.groupBy("src_item").agg(F.collect_list(cell).alias("cells"))
    gram_rows = rows.selectExpr(
        "src_item", "cells.other AS dst_items", "cells.n_users AS counts"
    )
    return _solve_ease(gram_rows, films, l2, max_tile_side)


def _make_weight_sum_scorer(targets: pa.Table) -> Scorer:
    weight_rows = [
        np.frombuffer(packed.as_buffer(), _WEIGHT) for packed in targets["weights"]
    ]
    weights_by_source = np.stack(weight_rows).T.copy()

    def score(users: pa.RecordBatch) -> np.ndarray:
        """Score with a sparse product whose cost scales with films seen, not catalogue size."""
        sources = flatten_values(users["positions"])
        rows = parent_row_indices(users["positions"])
        return spread(weights_by_source, sources, rows, np.ones(len(rows)), len(users))

    return score


def _make_seen_scorer(targets: pa.Table) -> Scorer:
    score = _make_weight_sum_scorer(targets)
    return lambda users: score(pa.record_batch({"positions": users["seen"]}))


def ease_ranker(model: DataFrame) -> Ranker:
    """Return a ranker that sums the weights from a user's films, rounded to nine decimals.

    Films are identified by position, which preserves id order, until the top-k lists are built.
    Only one array of small integers per user is therefore sent to each block of the model.
    """
    films = model.select("item_id", "position")
    weights_by_position = model.select(F.col("position").alias("item_id"), "weights")
    catalogue_ranker = CatalogueRanker(
        weights_by_position, n_bytes=8 * films.count() ** 2
    )

    def rank(history: DataFrame, k: int) -> DataFrame:
        users = repartition_by_user(_index_baskets(history, films, "left")).toDF(
            "user_id", "seen"
        )
        top_k = catalogue_ranker.top_k(users, _make_seen_scorer, k, decimals=9)
        with_item_ids = salted_join(
            top_k.withColumnRenamed("item_id", "position"), films, "position"
        )
        return with_item_ids.select(top_k.columns)

    return rank
