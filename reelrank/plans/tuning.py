"""Hyperparameter tuning for the number of neighbours in the co-occurrence model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.models.item_weights import (
    fit_cooccurrence,
    aggregate_unseen_weights,
    recommend_by_weights,
)
from reelrank.operators.interactions import user_baskets
from reelrank.operators.metrics import evaluate, select_best
from reelrank.operators.ranking import TOP_K
from reelrank.operators.splits import TEST, TRAIN, VALID
from reelrank.plans.experiment import LEAVE_ONE_OUT, Evaluation
from reelrank.session import hint_if_small, materialize
from reelrank.sources.model_store import load_model, save_model, save_table


def recall_per_setting(
    baskets: DataFrame,
    weights: DataFrame,
    targets: DataFrame,
    neighbour_counts: Sequence[int],
    k: int,
) -> DataFrame:
    """Return n_neighbours, the trial index `turn` and valid_recall for each neighbour count.

    Expects one target per user. The weights for a smaller neighbour count are a prefix by rank of
    those for a larger one, so all counts are scored in a single pass. A target is a hit exactly
    when fewer than `k` films outrank it, so no sort is needed. Users with no weight linking their
    basket to their target are not scored at all.
    """
    score_cols = [f"score_{i}" for i in range(len(neighbour_counts))]
    score_aggs = [
        F.sum(F.when(F.col("rank") <= n_neighbours, F.col("weight"))).alias(score_col)
        for n_neighbours, score_col in zip(neighbour_counts, score_cols)
    ]
    target_items = targets.select("user_id", F.col("item_id").alias("dst_item"))
    target_scores = materialize(
        baskets.join(target_items, "user_id")
        .withColumn("src_item", F.explode("item_ids"))
        .join(hint_if_small(weights), ["src_item", "dst_item"])
        .groupBy("user_id", F.col("dst_item").alias("target"))
        .agg(F.struct(score_aggs).alias("bar"))
    )

    def is_hit(score_col: str) -> Column:
        score = F.col(score_col)
        target_score = F.col("bar")[score_col]
        outranks_target = (score > target_score) | (
            (score == target_score) & (F.col("item_id") < F.col("target"))
        )
        return ((F.count_if(outranks_target) < k) & (F.count(target_score) > 0)).alias(
            score_col
        )

    eligible_baskets = baskets.join(target_scores, "user_id", "left_semi")
    film_scores = aggregate_unseen_weights(eligible_baskets, weights, *score_aggs).join(
        target_scores.hint("shuffle_hash"), "user_id"
    )
    user_hits = film_scores.groupBy("user_id").agg(*map(is_hit, score_cols))
    hit_counts = user_hits.agg(
        F.array([F.count_if(score_col) for score_col in score_cols]).alias("hits")
    )
    n_targets = targets.agg(F.count("*")).scalar()
    return hit_counts.select(F.posexplode("hits").alias("turn", "n_hits")).select(
        F.get(F.lit(list(neighbour_counts)), "turn").alias("n_neighbours"),
        "turn",
        F.zeroifnull(F.try_divide("n_hits", n_targets)).alias("valid_recall"),
    )


def tune_neighbours(
    interactions: DataFrame,
    folder: str,
    neighbour_counts: Sequence[int] = range(1, 21),
    patience: int = 10,
    k: int = TOP_K,
) -> DataFrame:
    """Try `neighbour_counts` in order on a leave-one-out split; save and test the best model."""
    pairs = Evaluation(LEAVE_ONE_OUT).split_log(interactions)
    split = F.col("split")
    baskets = materialize(user_baskets(pairs.filter(split == TRAIN)))
    weights = materialize(fit_cooccurrence(baskets, max(neighbour_counts)))
    recalls = recall_per_setting(
        baskets, weights, pairs.filter(split == VALID), neighbour_counts, k
    )
    trials = materialize(
        select_best(recalls, "turn", "valid_recall", patience).drop("turn")
    )

    best_n_neighbours = trials.filter("chosen").first()["n_neighbours"]
    save_model(
        {"weights": weights.filter(F.col("rank") <= best_n_neighbours)},
        f"{folder}/model",
    )
    model = load_model(interactions.sparkSession, f"{folder}/model")
    recommendations = recommend_by_weights(
        user_baskets(pairs.filter(split != TEST)), model["weights"], k
    )
    test_recall = (
        evaluate(recommendations, pairs.filter(split == TEST), k).first()["recall"]
        or 0.0
    )
    report = trials.withColumn("test_recall", F.when(F.col("chosen"), test_recall))
    return save_table(report, f"{folder}/trials")
