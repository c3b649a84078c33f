"""Linear autoencoders fitted per film on its most co-watched neighbours.

Each target film is one small regression on co-occurrence counts, so fitting scales to any
catalogue size. A first matrix product retains only the top neighbours. A second, masked product
counts only pairs that share a neighbourhood, so the full Gram matrix is never stored. See Steck,
"Embarrassingly Shallow Autoencoders for Sparse Data" (2019), and Steck et al., "ADMM SLIM" (2020).
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs
from reelrank.functions.arrow import (
    flatten_values,
    list_array_from_lengths,
    list_lengths,
    search_sorted_keys,
    split_rows,
    to_rows,
)
from reelrank.functions.numbers import deterministic_randint
from reelrank.models.cooccurrence import cooccurrence_rows
from reelrank.session import materialize

# Maps batched G[N,N] + l2 I and G[N,j] to weight column vectors and a convergence flag for each.
_Solver = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_LOOKUP_BATCH_SIZE = 100_000


def _look_up_counts(rows: pa.Table, requests: pa.Table) -> pa.Table:
    """Replace each request's `members` with their co-occurrence counts with its `member`."""
    requests = requests.sort_by("member")
    lengths = list_lengths(requests["members"])
    rows = rows.sort_by("src_item")
    group_starts = np.searchsorted(
        requests["member"].to_numpy(), rows["src_item"].to_numpy()
    )
    lookup_keys = split_rows(
        flatten_values(requests["members"]), np.add.reduceat(lengths, group_starts)
    )
    results = []
    for dst_items, counts, members in zip(
        to_rows(rows["dst_items"]), to_rows(rows["counts"]), lookup_keys
    ):
        positions, found = search_sorted_keys(dst_items, members)
        results.append(counts[positions] * found)
    gram_rows = list_array_from_lengths(np.concatenate(results), lengths)
    return requests.drop_columns("members").append_column("gram", gram_rows)


def neighbour_pair_counts(baskets: DataFrame, top_neighbours: DataFrame) -> DataFrame:
    """Compute `cooccurrence_rows` only for film pairs that are neighbours of the same target.

    The mask of those pairs is itself a co-occurrence matrix, with targets in the role of users.
    """
    neighbourhoods = top_neighbours.select("src_item", "dst_items").toDF(
        "user_id", "item_ids"
    )
    mask = materialize(
        cooccurrence_rows(neighbourhoods).select("src_item", "dst_items")
    )
    return cooccurrence_rows(baskets, mask=mask)


def _build_regression_inputs(baskets: DataFrame, neighbours: int) -> DataFrame:
    """Return each target `dst_item` with N as `src_items`, G[N,j] as `shared`, G[N,N] as `gram`."""
    top_neighbours = materialize(cooccurrence_rows(baskets, neighbours))
    requests = (
        top_neighbours.withColumnsRenamed(
            {"src_item": "dst_item", "dst_items": "members"}
        )
        .select("*", F.posexplode("members").alias("place", "member"))
        .select(
            "dst_item",
            "place",
            "member",
            F.get("counts", "place").alias("shared"),
            "members",
        )
    )
    n_buckets = max(
        1, ceil(top_neighbours.count() * neighbours**2 / _LOOKUP_BATCH_SIZE)
    )
    schema = (
        "dst_item bigint, place int, member bigint, shared bigint, gram array<bigint>"
    )
    return (
        neighbour_pair_counts(baskets, top_neighbours)
        .groupBy(deterministic_randint(n_buckets, 0, "src_item"))
        .cogroup(requests.groupBy(deterministic_randint(n_buckets, 0, "member")))
        .applyInArrow(_look_up_counts, schema)
        .groupBy("dst_item")
        .agg(collect_sorted_structs("place", "member", "shared", "gram").alias("lines"))
        .select(
            "dst_item",
            F.col("lines.member").alias("src_items"),
            F.col("lines.shared").alias("shared"),
            F.flatten("lines.gram").alias("gram"),
        )
    )


def _fit(baskets: DataFrame, neighbours: int, l2: float, solver: _Solver) -> DataFrame:
    if l2 <= 0:
        raise ValueError("l2 must be positive, or the weights are not unique")

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = list_lengths(batch["src_items"])
            # Zero-pad smaller systems; the padded entries solve to zero weights.
            mask = np.arange(lengths.max()) < lengths[:, None]
            gram = np.zeros((*mask.shape, mask.shape[1]))
            shared = np.zeros(mask.shape)
            gram[mask[:, :, None] & mask[:, None, :]] = flatten_values(batch["gram"])
            shared[mask] = flatten_values(batch["shared"])
            weights, converged = solver(
                gram + l2 * np.eye(mask.shape[1]), shared[:, :, None]
            )
            yield pa.record_batch(
                {
                    "dst_item": batch["dst_item"].to_numpy().repeat(lengths),
                    "src_item": flatten_values(batch["src_items"]),
                    "weight": weights[mask].ravel(),
                    "converged": converged.repeat(lengths),
                }
            )

    schema = "dst_item bigint, src_item bigint, weight double, converged boolean"
    return _build_regression_inputs(baskets, neighbours).mapInArrow(
        solve_batches, schema
    )


def _solve_ridge(
    hessian: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.linalg.solve(hessian, shared).round(9) + 0.0, np.ones(len(hessian), bool)


def _solve_admm(
    hessian: np.ndarray,
    shared: np.ndarray,
    l1: float,
    iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    linear_term = shared - l1
    eigenvalues = np.linalg.eigvalsh(hessian)
    # The step size that converges fastest on a quadratic (Ghadimi et al., 2015).
    rho = np.sqrt(eigenvalues[:, 0] * eigenvalues[:, -1])[:, None, None]
    resolvent = np.linalg.inv(hessian + rho * np.eye(hessian.shape[1]))
    weights = np.zeros_like(linear_term)
    dual = np.zeros_like(linear_term)
    converged = np.zeros(len(hessian), bool)
    for _ in range(iterations):
        unprojected = resolvent @ (linear_term + rho * (weights - dual)) + dual
        weights = np.where(
            converged[:, None, None], weights, np.maximum(unprojected, 0)
        )
        dual = np.minimum(unprojected, 0)
        # By strong convexity, the projected gradient's norm bounds the distance to the optimum.
        gradient = hessian @ weights - linear_term
        projected_gradient = np.where(weights > 0, gradient, np.minimum(gradient, 0))
        converged = (
            np.linalg.norm(projected_gradient, axis=(1, 2))
            <= tolerance * eigenvalues[:, 0]
        )
        if converged.all():
            break
    return weights, converged


def fit_ease_neighbours(
    baskets: DataFrame, l2: float = 250.0, neighbours: int = 50
) -> DataFrame:
    """Solve (G[N,N] + l2 I) b = G[N,j] for the weights b, rounded to nine decimals."""
    return _fit(baskets, neighbours, l2, _solve_ridge).drop("converged")


def fit_admm_slim(
    baskets: DataFrame,
    l1: float = 3.0,
    l2: float = 200.0,
    neighbours: int = 50,
    iterations: int = 5_000,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Fit weights b >= 0 that minimise b'G[N,N]b / 2 - b'G[N,j] + l1 sum(b) + l2 b'b / 2.

    `converged` is true if a target's weights are provably within `tolerance` of the optimum.
    """
    solver = partial(_solve_admm, l1=l1, iterations=iterations, tolerance=tolerance)
    return _fit(baskets, neighbours, l2, solver)
