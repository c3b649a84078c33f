"""Recommender implementations and the registry that maps run config names to them."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.ease import ease_ranker, fit_ease
from reelrank.models.interface import FitInputs, Ranker, Recommender
from reelrank.models.item_weights import fit_cooccurrence, weights_ranker
from reelrank.models.learned.factors import GraphFactors, PairwiseFactors
from reelrank.models.learned.machine import FactorizationMachine
from reelrank.models.neighbourhood import fit_admm_slim, fit_ease_neighbours
from reelrank.models.popularity import fit_popularity, recommend_popular
from reelrank.models.transitions import (
    fit_transitions,
    recommend_from_latest,
    recommend_successors,
)
from reelrank.operators.interactions import USER_ITEM_KEY, user_baskets
from reelrank.operators.numbering import encode_ids
from reelrank.operators.ranking import top_k_per_user
from reelrank.sources.tables import Tables


@dataclass(frozen=True)
class Popularity(Recommender):
    """Recommends the most-watched films."""

    def fit(self, inputs: FitInputs) -> Tables:
        return {"chart": fit_popularity(user_baskets(inputs.train))}

    def ranker(self, model: Tables) -> Ranker:
        return lambda history, k: recommend_popular(
            user_baskets(history), model["chart"], k
        )


@dataclass(frozen=True)
class Transitions(Recommender):
    """Recommends films that followed the user's `last_n` films within `max_gap` views.

    With `fill`, short lists are padded with other films at score 0, in ascending ID order.
    """

    max_gap: int = 1
    last_n: int = 1
    fill: bool = False

    def fit(self, inputs: FitInputs) -> Tables:
        fallback_tables = (
            {"films": encode_ids(inputs.train, "item_id", "place")} if self.fill else {}
        )
        return {
            "transitions": fit_transitions(inputs.train, self.max_gap),
            **fallback_tables,
        }

    def ranker(self, model: Tables) -> Ranker:
        def rank_successors(history: DataFrame, k: int) -> DataFrame:
            if self.last_n > 1:
                return recommend_from_latest(
                    history, model["transitions"], self.last_n, k
                )
            return recommend_successors(
                history, user_baskets(history), model["transitions"], k
            )

        def rank_with_fallback(history: DataFrame, k: int) -> DataFrame:
            zero_popularity = model["films"].withColumn("n_users", F.lit(0))
            fallback = recommend_popular(user_baskets(history), zero_popularity, k)
            combined = fallback.union(
                rank_successors(history, k).select(fallback.columns)
            )
            return top_k_per_user(
                combined.groupBy(USER_ITEM_KEY).agg(F.max("score").alias("score")), k
            )

        return rank_with_fallback if self.fill else rank_successors


class _ItemWeightsRecommender(Recommender):
    def ranker(self, model: Tables) -> Ranker:
        rank = weights_ranker(model["weights"].filter(F.col("weight") != 0))
        return lambda history, k: rank(user_baskets(history), k)


@dataclass(frozen=True)
class Cooccurrence(_ItemWeightsRecommender):
    """Item-item model of each film's top `neighbours`, weighted by co-occurrence count."""

    neighbours: int = 20

    def fit(self, inputs: FitInputs) -> Tables:
        return {"weights": fit_cooccurrence(inputs.baskets(), self.neighbours)}


@dataclass(frozen=True)
class NeighbourEase(_ItemWeightsRecommender):
    """A ridge regression of each film on its `neighbours`."""

    l2: float = 250.0
    neighbours: int = 50

    def fit(self, inputs: FitInputs) -> Tables:
        return {
            "weights": fit_ease_neighbours(inputs.baskets(), self.l2, self.neighbours)
        }


@dataclass(frozen=True)
class SparseLinear(_ItemWeightsRecommender):
    """A sparse, non-negative regression of each film on its `neighbours`."""

    l1: float = 3.0
    l2: float = 200.0
    neighbours: int = 50

    def fit(self, inputs: FitInputs) -> Tables:
        return {
            "weights": fit_admm_slim(
                inputs.baskets(), self.l1, self.l2, self.neighbours
            )
        }


@dataclass(frozen=True)
class Ease(Recommender):
    """A ridge regression of each film on all other films."""

    l2: float = 250.0

    def fit(self, inputs: FitInputs) -> Tables:
        return {"weights": fit_ease(inputs.train, self.l2)}

    def ranker(self, model: Tables) -> Ranker:
        return ease_ranker(model["weights"])


MODELS: Mapping[str, Recommender] = {
    "popularity": Popularity(),
    "transitions": Transitions(),
    "cooccurrence": Cooccurrence(),
    "ease": Ease(),
    "ease_neighbours": NeighbourEase(),
    "admmslim": SparseLinear(),
    "bpr": PairwiseFactors(),
    "lightgcn": GraphFactors(),
    "fm": FactorizationMachine(),
}


def make_recommender(
    name: str, settings: Mapping[str, object] | None = None
) -> Recommender:
    """Create a recommender by case-insensitive `name`, overriding its defaults with `settings`."""
    if name.lower() not in MODELS:
        raise ValueError(f"unknown model {name!r}; choose from {', '.join(MODELS)}")
    defaults = MODELS[name.lower()]
    settings = dict(settings or {})
    if unknown := set(settings) - {field.name for field in fields(defaults)}:
        raise ValueError(f"model {name} has no setting {', '.join(sorted(unknown))}")
    return replace(defaults, **settings)


def get_recommender_config(recommender: Recommender) -> dict[str, object] | None:
    """Return the `make_recommender` arguments that recreate `recommender`; None if unregistered."""
    for name, defaults in MODELS.items():
        if type(defaults) is type(recommender):
            return {"name": name, "settings": asdict(recommender)}
    return None
