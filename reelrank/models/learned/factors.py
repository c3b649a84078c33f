"""Matrix factorization with a pairwise ranking loss (Rendle et al., "BPR", 2009).

Each seen film (positive) is paired with uniformly sampled unseen films (negatives). The loss of a
pair is -ln sigmoid(positive score - negative score), where a score is a dot product.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.blocks import (
    FILM,
    NODE,
    TALLY,
    USER,
    pair_dot_products,
    pair_dot_product_gradient,
    sum_by_node,
)
from reelrank.models.graph import InteractionGraph
from reelrank.models.interface import FitInputs
from reelrank.models.learned.examples import Batch, Examples, ExampleTable, Stratum
from reelrank.models.learned.fold_in import FoldIn
from reelrank.models.learned.model import LearnedRecommender
from reelrank.models.learned.trainer import Objective
from reelrank.operators.negatives import film_sampling_weights
from reelrank.session import materialize
from reelrank.sources.tables import Tables


def _build_ranking_batch(_: pa.Table, examples: Examples) -> Batch:
    (user_idx, user_ids), (film_idx, film_ids) = map(
        pd.factorize, (examples.user_ids, examples.item_ids)
    )
    film_idx, is_positive = film_idx + len(user_ids), examples.positive
    positive_idx = np.flatnonzero(is_positive)[is_positive.cumsum() - 1]

    def compute_loss(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = pair_dot_products(vectors, user_idx, film_idx)
        diffs = scores - scores[positive_idx]
        grads = np.where(is_positive, 0, 0.5 + 0.5 * np.tanh(diffs / 2))
        grads -= np.bincount(positive_idx, grads, len(grads))
        return np.logaddexp(0, diffs[~is_positive]), pair_dot_product_gradient(
            vectors, user_idx, film_idx, grads
        )

    return Batch({USER: user_ids, FILM: film_ids}, compute_loss)


class _RankingLoss(Objective):
    def __init__(self, model: "PairwiseFactors", baskets: DataFrame):
        self.width = model.size
        self._layers = model.layers
        self._graph = InteractionGraph(baskets) if model.layers else None
        users = baskets.select("user_id", F.sort_array("item_ids")).toDF(
            "id", "item_ids"
        )
        films = materialize(
            film_sampling_weights(baskets, "uniform").toDF("id", "mass")
        )
        nodes = (
            users.select(F.lit(USER), "id")
            .union(films.select(F.lit(FILM), "id"))
            .toDF(*NODE)
        )
        self.table = ExampleTable(users, films, nodes, model.examples_per_pair())

    def forward(self, vectors: DataFrame) -> DataFrame:
        if self._graph is None:
            return vectors
        return materialize(self._graph.smooth(vectors, self.width, self._layers))

    def gradient(self, outputs: DataFrame, stratum: Stratum) -> DataFrame:
        partial_grads = self.table.gradient(outputs, stratum, _build_ranking_batch)
        if self._graph is None:
            return partial_grads
        grads = materialize(sum_by_node(partial_grads, self.width))
        is_loss_stat = F.col("kind") == TALLY
        backpropagated = self._graph.shares(
            grads.where(~is_loss_stat), self.width, self._layers
        )
        return backpropagated.union(grads.where(is_loss_stat))

    def embeddings(self, outputs: DataFrame) -> Tables:
        def select_embeddings(kind: int, id_col: str) -> DataFrame:
            df = outputs.where(F.col("kind") == kind)
            return df.select("id", "vector").toDF(id_col, "embedding")

        return {
            "users": select_embeddings(USER, "user_id"),
            "films": select_embeddings(FILM, "item_id"),
        }


@dataclass(frozen=True)
class PairwiseFactors(LearnedRecommender):
    """BPR factors, propagated through `layers` layers of the interaction graph before scoring."""

    layers: int = 0

    def objective(self, inputs: FitInputs) -> Objective:
        return _RankingLoss(self, inputs.baskets())

    def fold_in(self, model: Tables, history: DataFrame) -> Tables:
        solver = FoldIn(l2=self.l2 / self.negatives, seed=self.seed)
        return {**model, "users": materialize(solver.vectors(history, model["films"]))}


@dataclass(frozen=True)
class GraphFactors(PairwiseFactors):
    """Two-layer LightGCN. Trains full-batch, since a step of any size traverses the whole graph."""

    layers: int = 2
    steps: int = 1
    learning_rate: float = 0.25
    l2: float = 1.0
    initial_range: float = 0.1
