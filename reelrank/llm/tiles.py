"""Pairwise comparison within candidate pools, in tasks of bounded size.

A pool is a group of potentially similar rows, given as members (pool, id, load), where `load` is
the fraction of one tile's capacity that the member uses. Each pool is partitioned into tiles, and a
kernel compares a tile's members with matrix operations, so pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import floor_div, deterministic_randint
from reelrank.session import broadcast_if_small

TileKernel = Callable[[pa.RecordBatch, list[slice]], Iterator[pa.RecordBatch]]


def assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile, replicating the pool's smallest id to all of its tiles.

    Returns (pool, tile, id, split). The cost is linear in the pool size. Where `split` is true,
    only some of the pool's pairs are compared.
    """
    pool_stats = members.groupBy("pool").agg(
        F.ceil(F.sum("load")).alias("tiles"), F.min("id").alias("first")
    )
    with_stats = members.join(
        broadcast_if_small(pool_stats.filter("tiles > 1")), "pool", "left"
    )
    n_tiles = F.coalesce("tiles", F.lit(1))
    random_tile = F.array(deterministic_randint(n_tiles, 0, "pool", "id"))
    target_tiles = F.when(
        F.col("id") == F.col("first"), F.sequence(F.lit(0), n_tiles - 1)
    ).otherwise(random_tile)
    return with_stats.select(
        "pool",
        F.explode(target_tiles).alias("tile"),
        "id",
        (n_tiles > 1).alias("split"),
    )


def assign_covering_tiles(members: DataFrame) -> DataFrame:
    """Add `tile` and `answers`, pairing each query with every member of its pool exactly once.

    Queries are the members with `asks` set. Tiles form a grid whose rows partition the queries and
    whose columns partition all members. In the result, `asks` and `answers` flag whether the member
    is on the query side, the candidate side or both sides of that tile.
    """
    grid_sizes = members.groupBy("pool").agg(
        F.ceil(F.sum(F.when(F.col("asks"), F.col("load")))).alias("height"),
        F.ceil(F.sum("load")).alias("width"),
    )
    with_grid = members.join(
        broadcast_if_small(grid_sizes.filter("width > 1")), "pool", "left"
    )
    height = F.coalesce("height", F.lit(1))
    width = F.coalesce("width", F.lit(1))
    row = deterministic_randint(height, 0, "id")
    column = deterministic_randint(width, 0, "id")
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    column_tiles = F.sequence(column, (height - 1) * width + column, width)
    target_tiles = F.when(
        F.col("asks"), F.array_union(row_tiles, column_tiles)
    ).otherwise(column_tiles)
    tile = F.col("tile")
    side_flags = {
        "asks": F.col("asks") & (floor_div(tile, width) == row),
        "answers": tile % width == column,
    }
    assignments = with_grid.withColumn("tile", F.explode(target_tiles)).withColumns(
        side_flags
    )
    return assignments.drop("load", "height", "width")


def map_tiles(
    df: DataFrame, keys: Sequence[str], kernel: TileKernel, schema: str
) -> DataFrame:
    """Call `kernel(batch, tiles)` on batches of complete tiles, each a slice of rows sorted by id.

    Tiles are batched because most have too few rows to justify the overhead of a Python call.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_tile = None
        for batch in batches:
            if pending_tile is not None:
                batch = pa.concat_batches([pending_tile, batch])
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            starts = [
                0,
                *(
                    np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
                ).tolist(),
            ]
            pending_tile = batch[starts[-1] :]
            if len(starts) > 1:
                yield from kernel(
                    batch[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
                )
        if pending_tile is not None:
            yield from kernel(pending_tile, [slice(0, len(pending_tile))])

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "id")
        .mapInArrow(process_partition, schema)
    )
