"""Propagate user and film embeddings over the bipartite interaction graph.

A node's next layer is the sum of its neighbours' vectors, each divided by the square root of the
product of the two degrees (He et al., "LightGCN", 2020). Edges are 2D-partitioned into tiles of one
user block by one film slice, and written once as a bucketed table. Each layer then shuffles only
vectors: a user's is replicated across a row of tiles and a film's across a column. A task holds the
vectors of one tile.
"""

from math import ceil

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import flatten_values, from_matrix, parent_row_indices
from reelrank.models.blocks import (
    FILM,
    NODE,
    USER,
    VECTORS,
    BlockTable,
    choose_block_count,
    assign_block,
    build_node_table,
    pair_dot_product_gradient,
    sum_by_node,
    lookup_vectors,
)
from reelrank.models.cooccurrence import count_film_viewers
from reelrank.operators.interactions import user_baskets
from reelrank.operators.skew import salted_join
from reelrank.session import materialize

# Number of users, and of films, per tile: 25 MB of vectors for each side at 64 dimensions.
TILE_SIDE = 50_000


def _propagate_layer(edges: pa.Table, sent: pa.Table) -> pa.Table:
    if not len(edges) or not len(sent):
        return pa.table({})
    film_idx, film_ids = pd.factorize(flatten_values(edges["item_ids"]))
    nodes = {USER: edges["user_id"].to_numpy(), FILM: film_ids}
    endpoints = parent_row_indices(edges["item_ids"]), len(edges) + film_idx
    sums = pair_dot_product_gradient(
        lookup_vectors(nodes, sent), *endpoints, flatten_values(edges["weights"])
    )
    return build_node_table(nodes).append_column("vector", from_matrix(sums))


class InteractionGraph:
    """Graph of materialized baskets: `edges` in `blocks` by `slices` tiles, and node `degrees`."""

    def __init__(self, baskets: DataFrame):
        viewer_counts = materialize(count_film_viewers(baskets))
        degree = F.size("item_ids").cast("bigint")
        film_degrees = viewer_counts.select(F.lit(FILM), "item_id", "n_users").toDF(
            *NODE, "degree"
        )
        self.degrees = film_degrees.union(
            baskets.select(F.lit(USER), "user_id", degree)
        )
        counts = (F.count_if(F.col("kind") == kind) for kind in (USER, FILM))
        n_users, n_films, total_degree = self.degrees.agg(
            *counts, F.zeroifnull(F.sum("degree"))
        ).first()
        self.slices = max(1, ceil(n_films / TILE_SIDE))
        n_tiles = choose_block_count(baskets.sparkSession, total_degree)
        self.blocks = max(ceil(n_tiles / self.slices), ceil(n_users / TILE_SIDE))

        pairs = baskets.select(
            "user_id", degree.alias("n"), F.explode("item_ids").alias("item_id")
        )
        tile_id = assign_block("user_id", self.blocks) * self.slices + assign_block(
            "item_id", self.slices
        )
        edge = F.struct(
            "item_id", (1 / F.sqrt(F.col("n") * F.col("n_users"))).alias("weight")
        )
        adjacency_df = (
            salted_join(pairs, viewer_counts, "item_id", "n_users")
            .groupBy(tile_id.alias("block"), "user_id")
            .agg(F.collect_list(edge).alias("edges"))
            .selectExpr(
                "block",
                "user_id",
                "edges.item_id AS item_ids",
                "edges.weight AS weights",
            )
        )
        self.edges = BlockTable(adjacency_df, self.blocks * self.slices)

    def _received(self, vectors: DataFrame) -> DataFrame:
        """Return each tile's partial sums for the next layer of its nodes."""
        row_start = assign_block("id", self.blocks) * self.slices
        last_tile = self.blocks * self.slices - 1
        row_tiles = F.sequence(row_start, row_start + self.slices - 1)
        column_tiles = F.sequence(
            assign_block("id", self.slices), F.lit(last_tile), F.lit(self.slices)
        )
        tile_id = F.explode(
            F.when(F.col("kind") == USER, row_tiles).otherwise(column_tiles)
        )
        return self.edges.meet(
            vectors.withColumn("block", tile_id), _propagate_layer, VECTORS
        )

    def shares(self, vectors: DataFrame, size: int, depth: int) -> DataFrame:
        """Return partial sums that give the result of `smooth` when summed by node."""
        scaled = F.transform("vector", lambda value: value.cast("double") / (depth + 1))
        partial_sums = base_layer = vectors.select(*NODE, scaled.alias("vector"))
        for layer in range(depth):
            partial_sums = base_layer.union(
                self._received(sum_by_node(partial_sums, size) if layer else base_layer)
            )
        return partial_sums

    def smooth(self, vectors: DataFrame, size: int, depth: int) -> DataFrame:
        """Return the mean of layers 0 to `depth` for materialized (kind, id, vector) rows.

        Missing vectors are treated as zero. The operator is linear and symmetric, so it also
        backpropagates a gradient to layer 0.
        """
        return sum_by_node(self.shares(vectors, size, depth), size)


def lightgcn_propagate(
    log: DataFrame,
    user_vectors: DataFrame,
    film_vectors: DataFrame,
    size: int,
    depth: int = 2,
) -> DataFrame:
    """Return node_type, node_id, degree and the mean of layers 0 to `depth` for each input vector.

    An interaction is an edge only if both the user and the film have a vector. Vectors must have
    `size` dimensions.
    """
    for vectors, join_key in ((film_vectors, "item_id"), (user_vectors, "user_id")):
        log = salted_join(log, vectors.select(join_key), join_key)
    graph = InteractionGraph(materialize(user_baskets(log)))
    user_nodes = user_vectors.select(F.lit(USER), "user_id", "embedding").toDF(
        *NODE, "vector"
    )
    all_nodes = user_nodes.union(
        film_vectors.select(F.lit(FILM), "item_id", "embedding")
    )
    smoothed = graph.smooth(all_nodes, size, depth)
    return smoothed.join(graph.degrees, NODE, "left").select(
        F.when(F.col("kind") == USER, "user").otherwise("film").alias("node_type"),
        F.col("id").alias("node_id"),
        F.zeroifnull("degree").alias("degree"),
        F.col("vector").alias("embedding"),
    )
