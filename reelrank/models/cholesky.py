"""Distributed inversion of a symmetric positive definite matrix stored as a table of square tiles.

Uses the blocked left-looking Cholesky factorisation A = LL'. Step k computes one panel (a row of
tiles) from the previous panels and materializes it; materialized tiles are never modified or
rewritten. To the right of the diagonal, a panel holds its row of L'. The remaining tiles hold its
row of the inverse of L, obtained by applying the same triangular solve to the identity. The inverse
of A is the product of that triangular matrix's transpose with the matrix itself.

Each task computes one tile at a time from streamed operands, so it holds only a few tiles in memory
regardless of the matrix size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize

TILE_SCHEMA = "row int, col int, cells binary"

# Triangular systems are split recursively down to this size, so most work is matrix multiplication.
_SMALL_SYSTEM = 64


class Tile(NamedTuple):
    row: int
    col: int
    cells: np.ndarray


def tiles_to_table(tiles: Iterable[Tile]) -> pa.Table:
    rows, cols, cells = zip(*tiles)
    return pa.table(
        {
            "row": pa.array(rows, pa.int32()),
            "col": pa.array(cols, pa.int32()),
            "cells": [values.tobytes() for values in cells],
        }
    )


def table_to_tiles(table: pa.Table | pa.RecordBatch) -> Iterator[Tile]:
    for row, col, cells in zip(
        table["row"].to_pylist(), table["col"].to_pylist(), table["cells"]
    ):
        values = np.frombuffer(cells.as_buffer())
        yield Tile(row, col, values.reshape(isqrt(len(values)), -1))


def solve_lower_triangular(lower: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve `lower @ x = rhs` for x, where `lower` is lower triangular."""
    if len(lower) <= _SMALL_SYSTEM:
        return np.linalg.inv(lower) @ rhs
    half = len(lower) // 2
    top = solve_lower_triangular(lower[:half, :half], rhs[:half])
    bottom = solve_lower_triangular(
        lower[half:, half:], rhs[half:] - lower[half:, :half] @ top
    )
    return np.vstack([top, bottom])


def _make_tiles(
    operands: DataFrame,
    targets: Column,
    count: int,
    compute_tile: Callable[[int, Iterator[Tile]], Tile],
) -> DataFrame:
    """Shuffle operands to their `targets` (ids below `count`) and compute one tile per target.

    `compute_tile` receives each target's operands sorted by row.
    """

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_tiles = (
            p
            for batch in batches
            for p in zip(batch["target"].to_pylist(), table_to_tiles(batch))
        )
        for target, group in groupby(keyed_tiles, lambda pair: pair[0]):
            yield from tiles_to_table(
                [compute_tile(target, (tile for _, tile in group))]
            ).to_batches()

    partitioned = operands.withColumn("target", F.explode(targets)).repartitionById(
        count, "target"
    )
    return partitioned.sortWithinPartitions("target", "row").mapInArrow(
        compute_partition, TILE_SCHEMA
    )


def _group_tiles_by_row(
    tiles: Iterator[Tile],
) -> Iterator[tuple[int, dict[int, np.ndarray]]]:
    for row, group in groupby(tiles, lambda tile: tile.row):
        yield row, {tile.col: tile.cells for tile in group}


def _compute_panel_tile(step: int, col: int, operands: Iterator[Tile]) -> Tile:
    """Compute one panel tile. Each task recomputes the diagonal tile to avoid waiting for it."""
    diagonal = residual = 0.0
    for row, cells in _group_tiles_by_row(operands):
        pivot_tile = cells.pop(step)
        diagonal = (
            diagonal + pivot_tile
            if row == step
            else diagonal - pivot_tile.T @ pivot_tile
        )
        if cells:
            residual = (
                residual + cells[col]
                if row == step
                else residual - pivot_tile.T @ cells[col]
            )
    rhs = np.eye(len(diagonal)) if col == step else residual
    return Tile(step, col, solve_lower_triangular(np.linalg.cholesky(diagonal), rhs))


def _compute_inverse_tile(_: int, operands: Iterator[Tile]) -> Tile:
    total = 0.0
    for _, cells in _group_tiles_by_row(operands):
        row, col = min(cells), max(cells)
        total = total + cells[row].T @ cells[col]
    return Tile(row, col, total)


def factorize(tiles: DataFrame, n_blocks: int) -> DataFrame:
    """Compute and materialize all panels from a matrix's materialized `tiles` with row <= col."""
    panels, row, col = [], F.col("row"), F.col("col")
    for step in range(n_blocks):
        operands = reduce(DataFrame.union, panels, tiles.filter(row == step))
        required_operands = operands.filter((col >= step) | (col <= row))
        all_cols = F.sequence(F.lit(0), F.lit(n_blocks - 1))
        targets = F.when(col == step, all_cols).otherwise(F.array(col))
        panel = _make_tiles(
            required_operands, targets, n_blocks, partial(_compute_panel_tile, step)
        )
        panels.append(materialize(panel))
    return reduce(DataFrame.union, panels)


def invert_matrix(tiles: DataFrame, n_blocks: int) -> DataFrame:
    """Invert a matrix. Both input and output hold only the upper triangular tiles (row <= col)."""
    if not n_blocks:
        return tiles
    lower_inverse = factorize(materialize(tiles), n_blocks).filter("col <= row")

    def target_tile_index(other_col: Column) -> Column:
        low = F.least("col", other_col)
        high = F.greatest("col", other_col)
        return F.shiftright(high * (high + 1), 1) + low

    targets = F.transform(F.sequence(F.lit(0), "row"), target_tile_index)
    return _make_tiles(
        lower_inverse, targets, n_blocks * (n_blocks + 1) // 2, _compute_inverse_tile
    )
