"""Fit, save and evaluate a single model, and write its submission."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.interface import FitInputs, Ranker, Recommender
from reelrank.models.recommenders import get_recommender_config
from reelrank.operators.interactions import VIEW_KEY, first_views
from reelrank.operators.metrics import METRICS, evaluate
from reelrank.operators.ranking import TOP_K, resolve_top_k
from reelrank.operators.release import ReleaseHistory, recent_spans
from reelrank.operators.splits import (
    DEFAULT_RATIOS,
    TEST,
    TRAIN,
    VALID,
    split_by_ratio,
    split_leave_one_out,
    split_shares,
)
from reelrank.operators.timeline import number_first_views
from reelrank.session import materialize, task_count_for
from reelrank.sources.model_store import load_model, save_model, save_table
from reelrank.sources.submission import write_submission
from reelrank.sources.tables import Tables

logger = logging.getLogger(__name__)

LEAVE_ONE_OUT = "leave_one_out"


@dataclass(frozen=True)
class Evaluation:
    """Evaluation settings: the holdout strategy and the `metrics` to compute at cutoff `k`.

    `split` is either train, validation and test ratios or 'leave_one_out'. Each user's latest
    films are held out, or random ones if `shuffle_seed` is set. `valid_metric` selects the best
    epoch or model. Invalid settings raise an error on construction.
    """

    split: Sequence[float] | str = DEFAULT_RATIOS
    k: int | Sequence[int] = TOP_K
    metrics: Sequence[str] = ("recall", "precision", "mrr")
    valid_metric: str = "recall"
    shuffle_seed: int | None = None

    def __post_init__(self):
        object.__setattr__(self, "k", resolve_top_k(self.k))
        if not isinstance(self.split, str):
            split_shares(self.split)
        elif self.split != LEAVE_ONE_OUT:
            raise ValueError(
                f"split must be three ratios or {LEAVE_ONE_OUT!r}, not {self.split!r}"
            )
        if not self.metrics or not {*self.metrics, self.valid_metric} <= set(METRICS):
            raise ValueError(
                f"metrics and valid_metric must be among {', '.join(METRICS)}"
            )

    def holds_out(self) -> bool:
        return self.split == LEAVE_ONE_OUT or any(self.split[1:])

    def split_log(self, log: DataFrame) -> DataFrame:
        """Return one row per user-film pair with its `split`, which is null if `ts` is null."""
        num_tasks = task_count_for(log)
        numbered = number_first_views(
            first_views(log, num_tasks), self.shuffle_seed, num_tasks
        )
        if self.split == LEAVE_ONE_OUT:
            return materialize(split_leave_one_out(numbered).drop("seq_no"))
        return materialize(split_by_ratio(numbered, self.split).drop("seq_no"))

    def report(
        self, recommendations: DataFrame, ground_truth: DataFrame, split_name: str
    ) -> DataFrame:
        """Return (split, metric, n_users, value) rows.

        If `ground_truth` is empty, `recommendations` is never computed.
        """
        placeholder_recs = ground_truth.withColumn("rank", F.lit(1))
        scores = evaluate(
            placeholder_recs if ground_truth.isEmpty() else recommendations,
            ground_truth,
            self.k,
        )
        metric_rows = scores.unpivot("n_users", list(self.metrics), "metric", "value")
        return metric_rows.select(
            F.lit(split_name).alias("split"), "metric", "n_users", "value"
        )


@dataclass(frozen=True)
class Experiment:
    """An experiment's reloaded model, ranker, metrics and test recommendations.

    `metrics` has (split, metric, n_users, value) rows. `whole_log` is the log deduplicated by user
    and film, and is cheaper to read than the original.
    """

    model: Tables
    rank: Ranker
    metrics: DataFrame
    test_lists: DataFrame
    whole_log: DataFrame


def fit_and_reload(
    recommender: Recommender, inputs: FitInputs, output_dir: str
) -> Tables:
    """Fit a model and save it to `output_dir/model`. Scoring always uses the reloaded copy."""
    save_model(
        recommender.fit(inputs),
        f"{output_dir}/model",
        get_recommender_config(recommender),
    )
    return load_model(inputs.train.sparkSession, f"{output_dir}/model")


def fit_whole_log(recommender: Recommender, log: DataFrame, output_dir: str) -> Tables:
    """Fit a model on the full `log`, with no holdout set or side features."""
    return fit_and_reload(
        recommender, FitInputs(log, log.limit(0), f"{output_dir}/training"), output_dir
    )


def save_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Save and log `Evaluation.report` rows, which are few enough to collect to the driver."""
    saved_metrics = save_table(metrics, path)
    for row in saved_metrics.collect():
        logger.info("%s %s over %d users: %s", *row)
    return saved_metrics


def run_experiment(
    recommender: Recommender,
    log: DataFrame,
    output_dir: str,
    evaluation: Evaluation = Evaluation(),
    items: DataFrame | None = None,
    years: DataFrame | None = None,
) -> Experiment:
    """Split each user's films by first view, fit on train, and save validation and test metrics.

    Each evaluation excludes only the earlier splits from the ranking, since excluding more would
    remove the ground truth. `items` is passed to the model through `FitInputs`, as are the
    recent-release spans if `years` is given. With a holdout set, the spans and each pair's flag
    are computed point-in-time from the training views, overwriting any flag already in the log.
    """
    pairs, k, spans = evaluation.split_log(log), evaluation.k, None
    if years is not None and evaluation.holds_out():
        release_history = ReleaseHistory(pairs.filter(F.col("split") == TRAIN), years)
        pairs, spans = (
            release_history.as_of(pairs).drop("anchor_ts"),
            release_history.spans(),
        )
    elif years is not None:
        spans = materialize(recent_spans(log, years))
    train, valid, test = (
        pairs.filter(F.col("split") == name).drop("split")
        for name in (TRAIN, VALID, TEST)
    )
    training_dir = f"{output_dir}/training"
    inputs = FitInputs(
        train, valid, training_dir, k, evaluation.valid_metric, items, spans
    )
    model = fit_and_reload(recommender, inputs, output_dir)
    ranker = recommender.ranker(model)
    test_recs = ranker(train.union(valid), k)
    if not test.isEmpty():
        test_recs = materialize(test_recs)
    valid_metrics = evaluation.report(ranker(train, k), valid, VALID)
    metrics = valid_metrics.union(evaluation.report(test_recs, test, TEST))
    saved_metrics = save_metrics(metrics, f"{output_dir}/metrics")
    return Experiment(model, ranker, saved_metrics, test_recs, pairs.select(VIEW_KEY))


def submit(recommendations: DataFrame, output_dir: str, model_name: str) -> DataFrame:
    """Save recommendations with ranks and scores for later ensembling, and write the submission."""
    saved_recs = save_table(recommendations, f"{output_dir}/recommendations")
    logger.info("wrote %s", write_submission(saved_recs, output_dir, model_name))
    return saved_recs
