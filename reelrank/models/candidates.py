"""Candidate generation for two-stage ranking: a shortlist of unseen films for each user.

The expensive second-stage model scores only these pairs, so its cost scales with the number of
candidates rather than the catalogue size. It cannot recover films that the first stage misses,
which is why candidate recall is measured.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.item_weights import fit_cooccurrence, recommend_by_weights
from reelrank.models.popularity import fit_popularity, recommend_popular
from reelrank.operators.interactions import USER_ITEM_KEY, user_baskets
from reelrank.operators.metrics import evaluate, evaluate_models
from reelrank.session import materialize, repartition_by_user
from reelrank.sources.tables import Tables


@dataclass(frozen=True)
class CandidateSearch:
    """Retrieves each user's top `size` films by co-occurrence, using `neighbours` per seen film.

    Co-occurrence may yield few or no candidates. If `at_least` is set, that many popular films are
    added as a fallback.
    """

    size: int = 100
    neighbours: int = 20
    at_least: int = 0

    def fit(self, baskets: DataFrame) -> Tables:
        """Build and materialize the tables that `retrieve` needs from materialized baskets."""
        popularity = (
            {"chart": materialize(fit_popularity(baskets))} if self.at_least else {}
        )
        return {
            "weights": materialize(fit_cooccurrence(baskets, self.neighbours)),
            **popularity,
        }

    def retrieve(self, model: Tables, baskets: DataFrame) -> DataFrame:
        """Return user_id, item_id and `candidate_rank`, which exceeds `size` for fallback films."""
        candidates = recommend_by_weights(baskets, model["weights"], self.size)
        candidates = candidates.select(
            *USER_ITEM_KEY, F.col("rank").alias("candidate_rank")
        )
        if not self.at_least:
            return candidates
        popular = recommend_popular(baskets, model["chart"], self.at_least)
        combined = repartition_by_user(
            candidates.union(popular.select(*USER_ITEM_KEY, F.col("rank") + self.size))
        )
        return combined.groupBy(USER_ITEM_KEY).agg(
            F.min("candidate_rank").alias("candidate_rank")
        )

    def from_log(self, log: DataFrame) -> DataFrame:
        """Fit on the full `log` and retrieve candidates for its users."""
        baskets = materialize(user_baskets(log))
        return self.retrieve(self.fit(baskets), baskets)


def candidate_recall(candidates: DataFrame, heldout: DataFrame) -> DataFrame:
    """Return n_users and `recall`, the mean fraction of a user's held-out films retrieved."""
    unranked = candidates.select(*USER_ITEM_KEY, F.lit(1).alias("rank"))
    return evaluate(unranked, heldout).select("n_users", "recall")


def recall_by_depth(
    candidates: DataFrame, heldout: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Return board, depth, n_users and `recall` at each depth, for tuning the candidate count."""
    depth = F.explode(F.lit(list(depths))).alias("model_name")
    top_candidates = candidates.select("*", depth).filter(
        "candidate_rank <= model_name"
    )
    model_names = candidates.sparkSession.range(1).select(depth)
    metrics = evaluate_models(
        top_candidates.withColumn("rank", F.lit(1)), heldout, model_names
    )
    return metrics.select(
        "board", F.col("model_name").alias("depth"), "n_users", "recall"
    )
