"""Training examples that are written once and never reshuffled.

Users are partitioned into blocks, which are stored as a bucketed table. A training step shuffles
only vectors to and from the blocks. Each epoch reassigns the user-film pairs to strata, one per
step, and resamples their negatives. Both are derived from hashes of the seed, epoch and pair inside
the block's task, so neither needs a shuffle and task retries are deterministic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import count_array_elements
from reelrank.functions.arrow import (
    expand_ranges,
    flatten_values,
    from_matrix,
    list_lengths,
)
from reelrank.functions.hashing import random_bits
from reelrank.models.blocks import (
    FILM,
    NODE,
    TALLY,
    USER,
    VECTORS,
    BlockTable,
    Nodes,
    choose_block_count,
    assign_block,
    build_node_table,
    lookup_vectors,
)
from reelrank.session import materialize

# Up to this many film and feature vectors are replicated to every block. Above this limit, each
# block receives only the vectors it requests.
MAX_SHARED_NODES = 100_000

_MARKS_PER_FILM = 16


class Examples(NamedTuple):
    """Positives, each followed by its negatives. `pairs` indexes the block's flattened `item_ids`."""

    pairs: np.ndarray
    user_ids: np.ndarray
    item_ids: np.ndarray
    positive: np.ndarray


def _find_intervals(ends: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the index of the interval containing each point, given the sorted interval `ends`.

    An evenly spaced lookup table resolves most points in constant time. Those just past an interval
    boundary fall back to binary search.
    """
    shift = (int(ends[-1]) // (_MARKS_PER_FILM * len(ends))).bit_length()
    indices = np.searchsorted(ends, np.arange(0, ends[-1], 1 << shift), "right")[
        points >> shift
    ]
    misses = np.flatnonzero(ends[indices] <= points)
    indices[misses] = np.searchsorted(ends, points[misses], "right")
    return indices


@dataclass(frozen=True)
class Stratum:
    """Stratum `number` (zero-based) of the `count` strata that partition the pairs of an `epoch`."""

    seed: int
    epoch: int
    number: int
    count: int
    negatives: int

    def draw(self, block: pa.Table) -> Examples:
        """Sample one block's examples. Negative sampling is exact, as in `operators.negatives`."""
        films = (
            block.select(["id", "mass"])
            .filter(block["kind"].to_numpy() == FILM)
            .sort_by("id")
        )
        film_ids = films["id"].to_numpy()
        weights = films["mass"].to_numpy()
        sizes = list_lengths(block["item_ids"])
        item_ids = flatten_values(block["item_ids"])
        user_ids = block["id"].to_numpy().repeat(sizes)
        pair_hashes = random_bits(self.seed, self.epoch, user_ids, item_ids)

        # Concatenate the users' cumulative weight ranges, each excluding that user's seen films.
        cum_weights = weights.cumsum()
        seen_idx = pd.Index(film_ids).get_indexer(item_ids)
        cum_seen = np.append(0, weights[seen_idx].cumsum())
        cum_seen_start = cum_seen[sizes.cumsum() - sizes]
        cum_seen_end = cum_seen[sizes.cumsum()]
        user_offsets = (
            np.arange(len(sizes)) * cum_weights[-1] - cum_seen_start
        ).repeat(sizes)
        unseen_weight = (cum_weights[-1] - cum_seen_end + cum_seen_start).repeat(sizes)
        skip_points = (
            np.arange(len(sizes)).repeat(sizes) * cum_weights[-1]
            + cum_weights[seen_idx]
            - cum_seen[1:]
        )

        selected = np.flatnonzero(pair_hashes % np.uint64(self.count) == self.number)
        repeats = 1 + self.negatives * (unseen_weight[selected] > 0)
        pairs = selected.repeat(repeats)
        sample_idx = expand_ranges(np.zeros_like(repeats), repeats)
        negative_pairs = pairs[sample_idx > 0]
        item_ids = item_ids[pairs]
        random_ints = random_bits(
            pair_hashes[negative_pairs], sample_idx[sample_idx > 0]
        ) >> np.uint64(1)
        points = (
            user_offsets[negative_pairs]
            + random_ints.view(np.int64) % unseen_weight[negative_pairs]
        )
        points = (
            points + cum_seen[np.searchsorted(skip_points, points, "right")]
        ) % cum_weights[-1]
        item_ids[sample_idx > 0] = film_ids[_find_intervals(cum_weights, points)]
        return Examples(pairs, user_ids[pairs], item_ids, sample_idx == 0)


class BlockTask(NamedTuple):
    """The `nodes` a block needs, and the function that computes its output from their vectors."""

    nodes: Nodes
    compute: Callable[[np.ndarray], pa.Table]


class Batch(NamedTuple):
    """One block's mini-batch for a step. `loss` returns per-example losses and per-node gradients."""

    nodes: Nodes
    loss: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _compute_gradient_rows(batch: Batch, vectors: np.ndarray) -> pa.Table:
    losses, gradients = batch.loss(vectors)
    loss_stats = np.zeros((2, vectors.shape[1]))
    loss_stats[:, 0] = len(losses), losses.sum()
    node_table = build_node_table({**batch.nodes, TALLY: np.arange(2)})
    return node_table.append_column(
        "vector", from_matrix(np.vstack([gradients, loss_stats]))
    )


class ExampleTable:
    """Training rows (block, kind, id, ...) bucketed into `count` blocks, and the model's `nodes`.

    Each block holds its users with their sorted `item_ids`, plus all films with their sampling
    weight, `mass`. A film's `own` flag is true in exactly one block.
    """

    def __init__(
        self,
        users: DataFrame,
        films: DataFrame,
        nodes: DataFrame,
        examples_per_pair: float,
        extras: DataFrame | None = None,
    ):
        """`users` and `films` must be materialized and have an `id` column.

        Rows of `extras` also have a kind. Each goes to the block of its user_id, or to every block
        if user_id is null.
        """
        n_pairs = count_array_elements(users, "item_ids")
        self.count = choose_block_count(
            users.sparkSession, n_pairs * max(1, examples_per_pair)
        )
        owner_block = assign_block("id", self.count)
        replicated_films = films.withColumns(
            {"kind": F.lit(FILM), "block": self._blocks(F.lit(False), "id")}
        )
        dfs = [
            users.withColumns({"kind": F.lit(USER), "block": owner_block}),
            replicated_films.withColumn("own", F.col("block") == owner_block),
        ]
        if extras is not None:
            block_id = self._blocks(F.isnotnull("user_id"), "user_id")
            dfs.append(extras.withColumn("block", block_id).drop("user_id").distinct())
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        )
        self.blocks = BlockTable(combined_df, self.count)
        self.nodes = materialize(nodes)
        self._send_all = (
            self.nodes.where(F.col("kind") != USER).count() <= MAX_SHARED_NODES
        )

    def _blocks(self, is_user_specific: Column, user: str) -> Column:
        """Explode to the block id of `user` if `is_user_specific`, otherwise to every block id."""
        user_block = F.when(is_user_specific, F.array(assign_block(user, self.count)))
        return F.explode(
            user_block.otherwise(F.sequence(F.lit(0), F.lit(self.count - 1)))
        )

    def _send(
        self, vectors: DataFrame, plan_task: Callable[[pa.Table], BlockTask]
    ) -> DataFrame:
        vectors = vectors.select(*NODE, "vector")
        if self._send_all:
            return vectors.withColumn(
                "block", self._blocks(F.col("kind") == USER, "id")
            )

        def get_required_nodes(block: pa.Table) -> pa.Table:
            required = build_node_table(plan_task(block).nodes)
            return required.append_column(
                "block", pa.repeat(block["block"][0], len(required))
            )

        return self.blocks.each(
            get_required_nodes, "kind int, id bigint, block int"
        ).join(vectors, NODE)

    def apply(
        self,
        vectors: DataFrame,
        plan_task: Callable[[pa.Table], BlockTask],
        schema: str,
    ) -> DataFrame:
        """Run each block's task from `plan_task` on materialized (kind, id, vector) rows."""

        def run_task(block: pa.Table, block_vectors: pa.Table) -> pa.Table:
            nodes, compute = plan_task(block)
            is_empty = not any(map(len, nodes.values()))
            return (
                pa.table({})
                if is_empty
                else compute(lookup_vectors(nodes, block_vectors))
            )

        return self.blocks.meet(self._send(vectors, plan_task), run_task, schema)

    def gradient(
        self,
        vectors: DataFrame,
        stratum: Stratum,
        batch_of: Callable[[pa.Table, Examples], Batch],
    ) -> DataFrame:
        """Return per-block partial gradients (kind, id, vector) for a stratum, not yet summed.

        The two `TALLY` nodes hold the example count and the total loss in their first elements.
        """

        def plan_task(block: pa.Table) -> BlockTask:
            batch = batch_of(block, stratum.draw(block))
            return BlockTask(batch.nodes, partial(_compute_gradient_rows, batch))

        return self.apply(vectors, plan_task, VECTORS)
