"""Two-stage recommendation: cheap candidate retrieval, then reranking with a saved model."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.candidates import CandidateSearch, candidate_recall
from reelrank.models.external import score_rows
from reelrank.operators.catalogue import lookup_film_features
from reelrank.operators.interactions import USER_ITEM_KEY
from reelrank.operators.ranking import TOP_K, top_k_per_user
from reelrank.operators.splits import BOARDS
from reelrank.plans.experiment import save_metrics, submit
from reelrank.session import repartition_by_user
from reelrank.sources.model_store import save_table
from reelrank.sources.tables import Tables


def _recall_report(stages: dict[str, DataFrame], heldout: DataFrame) -> DataFrame:
    """Return each stage's recall on each leaderboard split as (split, metric, n_users, value)."""
    recall_dfs = (
        candidate_recall(stage_df, heldout.filter(F.col("board") == board)).select(
            F.lit(board).alias("split"), F.lit(metric).alias("metric"), "*"
        )
        for board in BOARDS
        for metric, stage_df in stages.items()
    )
    return reduce(DataFrame.union, recall_dfs).withColumnRenamed("recall", "value")


def rerank_and_submit(
    tables: Tables,
    model_folder: str,
    folder: str,
    search: CandidateSearch = CandidateSearch(),
    k: int = TOP_K,
) -> DataFrame:
    """Score the candidates with the saved model and submit the top `k` for each user.

    Each feature row has user_id, item_id, candidate_rank and the film's features, which are empty
    when unknown. Also writes `candidates` and `board_metrics` to `folder`. The metrics report both
    candidate recall and final recall, so misses can be attributed to retrieval or to reranking.
    """
    candidates = save_table(
        search.from_log(tables["train_ratings"]), f"{folder}/candidates"
    )
    features = lookup_film_features(repartition_by_user(candidates), tables)
    scores = score_rows(features, model_folder, candidates.columns)
    top_k = top_k_per_user(scores.select(*USER_ITEM_KEY, "score", "candidate_rank"), k)
    recommendations = submit(top_k, folder, "rerank")
    stages = {"candidate_recall": candidates, "recall": recommendations}
    save_metrics(
        _recall_report(stages, tables["heldout_ratings"]), f"{folder}/board_metrics"
    )
    return recommendations
