"""Approximate maximum inner product search using an inverted file (IVF) index of film vectors.

K-means clusters the films into about sqrt(n) cells. Each user is scored against the cell
centroids, and then only against the films in the highest-scoring cells.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import (
    flatten_values,
    list_array_from_lengths,
    parent_row_indices,
    to_matrix,
)
from reelrank.models.retrieval import (
    BLOCK_BYTES,
    BlockGrid,
    rank_block,
    with_seen_items,
)
from reelrank.models.vectors import dot_product
from reelrank.operators.ranking import TOP_K
from reelrank.session import materialize, estimate_table_size
from reelrank.sources.tables import Tables


def build_index(film_vectors: DataFrame, seed: int = 42) -> Tables:
    """Return `films` with their assigned `cell`, and non-empty `cells` with centroid and size.

    K-means does not need to converge. The tables can be saved as a model and reused for searches.
    """
    films = film_vectors.withColumn("cell", F.lit(0))
    if n_films := film_vectors.count():
        points = film_vectors.withColumn(
            "features", array_to_vector(F.col("embedding"))
        )
        kmeans = KMeans(
            k=max(2, ceil(sqrt(n_films))), seed=seed, initMode="random", maxIter=4
        )
        assigned = kmeans.setPredictionCol("cell").fit(points).transform(points)
        films = materialize(assigned.drop("features"))
    centroid = vector_to_array(
        Summarizer.mean(array_to_vector(F.col("embedding")))
    ).alias("centre")
    return {
        "films": films,
        "cells": films.groupBy("cell").agg(centroid, F.count("*").alias("size")),
    }


def _cells_to_probe(cells: pa.Table, probes: int, k: int) -> Column:
    """Select each user's top `probes` cells, plus any needed to guarantee `k` unseen films."""

    @F.arrow_udf("array<int>")
    def select_cells(embeddings: pa.Array, min_candidates: pa.Array) -> pa.Array:
        centroids = to_matrix(cells["centre"])
        sizes = cells["size"].to_numpy()
        probe_order = np.argsort(-to_matrix(embeddings) @ centroids.T, kind="stable")
        films_before = sizes[probe_order].cumsum(axis=1) - sizes[probe_order]
        selected = (films_before < min_candidates.to_numpy()[:, None]) | (
            np.arange(len(sizes)) < probes
        )
        return list_array_from_lengths(
            cells["cell"].to_numpy()[probe_order[selected]], selected.sum(axis=1)
        )

    return select_cells("embedding", F.zeroifnull(F.array_size("seen")) + k)


def approx_recommendations(
    user_vectors: DataFrame,
    index: Tables,
    log: DataFrame,
    k: int = TOP_K,
    probes: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Recommend `k` unseen films per user with exact scores. More `probes` improve recall."""
    films = index["films"]
    cells = index["cells"].toArrow().sort_by("cell")
    probed_cells = _cells_to_probe(cells, probes or ceil(2 * sqrt(len(cells))), k)
    users = (
        with_seen_items(user_vectors, log)
        .filter(F.lit(len(cells) > 0))
        .withColumn("cells", probed_cells)
    )

    # Cells never span blocks, and users are replicated only to blocks containing their probed cells.
    grid = BlockGrid.covering(
        user_vectors, max(1, ceil(estimate_table_size(films)[1] / block_bytes))
    )
    target_block_ids = F.array_distinct(
        F.transform("cells", lambda cell: cell % grid.film_blocks)
    )

    def search_tile(
        tile_users: pa.Table, tile_films: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        probed_cell_ids = flatten_values(tile_users["cells"])
        user_idx = parent_row_indices(tile_users["cells"])
        film_cell_ids = tile_films["cell"].to_numpy()
        for cell in np.unique(film_cell_ids):
            user_batches = tile_users.take(
                user_idx[probed_cell_ids == cell]
            ).to_batches()
            yield from rank_block(
                user_batches, tile_films.filter(film_cell_ids == cell), dot_product, k
            )

    return grid.rank(
        users, target_block_ids, films, F.col("cell") % grid.film_blocks, search_tile, k
    )
