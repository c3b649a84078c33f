"""Distributed connected components for graphs that need not fit on a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import deterministic_randint
from reelrank.operators.skew import salted_join
from reelrank.session import materialize, materialize_as_parquet

# Number of edges one task processes in memory, which takes about 100 MB of working arrays.
LINKS_PER_BLOCK = 1_000_000


def resolve_block(links: pa.Table) -> pa.Table:
    """Map each id in a block of edges to the smallest id it is connected to within that block."""
    endpoints = np.concatenate([links["id"].to_numpy(), links["other"].to_numpy()])
    ids, indices = np.unique(endpoints, return_inverse=True)
    left, right = indices.reshape(2, -1)
    parent = np.arange(len(ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return pa.table({"id": ids, "component": ids[parent]})


def _map_to_component(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each id in `column` with its component from `mapping`, keeping unmatched ids."""
    lookup = mapping.select(F.col("id").alias(column), F.col("component").alias("next"))
    joined = salted_join(df, lookup, column, how="left")
    return joined.withColumn(column, F.coalesce("next", column)).select(df.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map each id in a forest to its root by pointer jumping, halving the tree depth per pass."""
    parents = materialize_as_parquet(parents)
    while True:
        with_previous = parents.withColumn("before", F.col("component"))
        updated = materialize_as_parquet(
            _map_to_component(with_previous, "component", parents)
        )
        if updated.filter("component != before").isEmpty():
            return parents
        parents = updated.drop("before")


def connected_components(
    links: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return (id, component) for each id in the two-column edge list `links`.

    Each component is labelled with its smallest id. Edges are partitioned evenly into blocks,
    regardless of degree skew, and each block is reduced to star graphs. Each id is then merged into
    its smallest star centre, and the edges between the merged groups form a smaller, contracted
    graph that is solved recursively.
    """
    links = materialize(links.toDF("id", "other"))
    num_blocks = max(1, math.ceil(links.count() / links_per_block))
    by_block = links.withColumn(
        "block", deterministic_randint(num_blocks, 0, "id", "other")
    ).groupBy("block")
    stars = materialize(by_block.applyInArrow(resolve_block, "id long, component long"))
    if num_blocks == 1:
        return stars
    roots = _compress_paths(
        stars.groupBy("id").agg(F.min("component").alias("component"))
    )
    cross_links = _map_to_component(
        _map_to_component(stars, "id", roots), "component", roots
    ).filter("id != component")
    root_components = connected_components(cross_links.distinct(), links_per_block)
    return materialize(_map_to_component(roots, "component", root_components))
