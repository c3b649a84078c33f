"""Training inputs and the base class shared by all recommenders."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelrank.operators.interactions import user_baskets
from reelrank.operators.ranking import TOP_K
from reelrank.session import materialize
from reelrank.sources.tables import Tables

# Maps an interaction log and k to user_id, rank, item_id and score of each user's top k unseen films.
Ranker = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class FitInputs:
    """Inputs for fitting a model. `folder` is where it may write checkpoints to resume from.

    `train` has user_id, item_id and ts, and may have additional columns. `items` holds film
    metadata, with any number of rows per item_id, and `recent_spans` holds the periods during which
    films were recent releases.
    """

    train: DataFrame
    valid: DataFrame
    folder: str
    k: int = TOP_K
    valid_metric: str = "recall"
    items: DataFrame | None = None
    recent_spans: DataFrame | None = None

    def baskets(self) -> DataFrame:
        return materialize(user_baskets(self.train))


class Recommender(ABC):
    """Fits model tables from an interaction log and generates recommendations from them."""

    @abstractmethod
    def fit(self, inputs: FitInputs) -> Tables: ...

    @abstractmethod
    def ranker(self, model: Tables) -> Ranker:
        """Return a reusable ranker, so that `model` is sized, partitioned and distributed once."""

    def fold_in(self, model: Tables, history: DataFrame) -> Tables:
        """Return `model` with any per-user state recomputed from `history`. No-op by default."""
        return model

    def recommend(self, model: Tables, history: DataFrame, k: int = TOP_K) -> DataFrame:
        return self.ranker(model)(history, k)
