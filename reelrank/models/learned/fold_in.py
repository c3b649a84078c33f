"""Compute user vectors from current histories alone, keeping the trained film vectors frozen.

With the film vectors fixed, one user's pairwise ranking loss is a logistic regression on the
differences between seen and unseen film vectors. It is strictly convex, so Newton's method finds
the unique optimum in a few iterations. Users are partitioned into blocks and negatives are sampled
as in training, so the film vectors are shuffled once and all iteration is local to a task.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import list_array_from_rows, split_rows
from reelrank.models.blocks import FILM, NODE
from reelrank.models.learned.examples import ExampleTable, Stratum, BlockTask
from reelrank.operators.interactions import USER_ITEM_KEY, all_not_null, user_baskets
from reelrank.operators.skew import salted_join
from reelrank.session import materialize

_SCHEMA = "user_id bigint, embedding array<double>, converged boolean"

# The line search halves a Newton step until the loss decreases, up to this relative rounding error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FoldIn:
    """Fold-in solver that pairs each seen film with `negatives` unseen ones and averages the losses.

    The objective is the sum of those averages plus `l2` times half the user vector's squared norm.
    """

    negatives: int = 8
    l2: float = 0.75
    seed: int = 42
    tolerance: float = 1e-7
    iterations: int = 100

    def __post_init__(self):
        if self.negatives < 1 or self.l2 <= 0:
            raise ValueError("negatives must be at least 1, and l2 positive")

    def vectors(self, log: DataFrame, film_vectors: DataFrame) -> DataFrame:
        """Return user_id, `embedding` and `converged` (provably within `tolerance` of the optimum).

        `film_vectors` must be materialized rows of item_id and a finite embedding. Other films are
        ignored. Users who have seen none or all of these films have no training pairs and are
        omitted.
        """
        pairs = log.select(USER_ITEM_KEY).where(all_not_null(*USER_ITEM_KEY))
        baskets = user_baskets(
            salted_join(pairs, film_vectors.select("item_id"), "item_id")
        )
        users = baskets.select("user_id", F.sort_array("item_ids")).toDF(
            "id", "item_ids"
        )
        film_nodes = film_vectors.select(F.lit(FILM), "item_id", "embedding").toDF(
            *NODE, "vector"
        )
        films = film_nodes.select("id", F.lit(1).cast("bigint").alias("mass"))
        table = ExampleTable(
            materialize(users), films, film_nodes.select(NODE), 1 + self.negatives
        )
        return table.apply(film_nodes, self._plan, _SCHEMA)

    def _plan(self, block: pa.Table) -> BlockTask:
        examples = Stratum(self.seed, 0, 0, 1, self.negatives).draw(block)
        is_positive = examples.positive
        positive_ids = examples.item_ids[is_positive][is_positive.cumsum() - 1]
        film_idx, film_ids = pd.factorize(
            np.c_[positive_ids, examples.item_ids][~is_positive].ravel()
        )
        user_idx, user_ids = pd.factorize(examples.user_ids[~is_positive])

        def compute_embeddings(vectors: np.ndarray) -> pa.Table:
            pairs_by_user = split_rows(film_idx.reshape(-1, 2), np.bincount(user_idx))
            solutions = (
                self.solve(vectors[pairs[:, 0]] - vectors[pairs[:, 1]])
                for pairs in pairs_by_user
            )
            embeddings, converged = zip(*solutions)
            columns = [user_ids, list_array_from_rows(embeddings), np.array(converged)]
            return pa.table(columns, ["user_id", "embedding", "converged"])

        return BlockTask({FILM: film_ids}, compute_embeddings)

    def solve(self, diffs: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return one user's vector and whether it converged, given seen-minus-unseen film vectors."""
        l2 = self.l2 * self.negatives
        vector = np.zeros(diffs.shape[1])

        def compute_loss(x: np.ndarray) -> float:
            return np.logaddexp(0, -(diffs @ x)).sum() + l2 * (x @ x) / 2

        for _ in range(self.iterations):
            error_probs = 0.5 - 0.5 * np.tanh(diffs @ vector / 2)
            gradient = l2 * vector - error_probs @ diffs
            # By strong convexity, the gradient norm bounds the distance to the optimum.
            if np.linalg.norm(gradient) <= self.tolerance * l2:
                return vector, True
            scaled = diffs * np.sqrt(error_probs * (1 - error_probs))[:, None]
            step = np.linalg.solve(
                scaled.T @ scaled + l2 * np.eye(len(vector)), gradient
            )
            max_loss = compute_loss(vector) * (1 + _ROUNDING_TOLERANCE)
            while compute_loss(vector - step) > max_loss:
                step /= 2
            vector = vector - step
        return vector, False
