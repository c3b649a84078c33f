"""Ranking metrics computed against held-out views, and model selection.

Metrics are averaged over users with held-out films. Users without recommendations score 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    explode_distinct_values,
    coalesce_to_empty_array,
    collect_sorted_structs,
)
from reelrank.operators.interactions import USER_ITEM_KEY, drop_null_rows, all_not_null
from reelrank.operators.ranking import TOP_K

METRICS = ("recall", "capped_recall", "precision", "mrr")


def recall_at_k(
    hits: Column, n_relevant: Column, k: int, capped: bool = False
) -> Column:
    """Divide hits by the number of held-out films, limited to `k` if `capped`."""
    return hits / (F.least(n_relevant, F.lit(k)) if capped else n_relevant)


def precision_at_k(hits: Column, k: int) -> Column:
    return hits / k


def mrr_at_k(first_hit_rank: Column) -> Column:
    return F.zeroifnull(1 / first_hit_rank)


def ground_truth_sets(heldout: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Collect the distinct held-out films as `truth`, grouped by `group_cols` and user."""
    truth = F.collect_set("item_id").alias("truth")
    return (
        heldout.filter(all_not_null(*USER_ITEM_KEY))
        .groupBy(*group_cols, "user_id")
        .agg(truth)
    )


def _user_metric_columns(
    hits: Column, first_hit_rank: Column, n_relevant: Column, k: int
) -> dict[str, Column]:
    return {
        "recall": recall_at_k(hits, n_relevant, k),
        "capped_recall": recall_at_k(hits, n_relevant, k, capped=True),
        "precision": precision_at_k(hits, k),
        "mrr": mrr_at_k(first_hit_rank),
    }


def _metric_sums(
    recommendations: DataFrame, truth: DataFrame, k: int, group_cols: Sequence[str]
) -> DataFrame:
    """Sum each metric over users with a hit. Input partitioned by user is not reshuffled."""
    user_hits = (
        recommendations.filter(F.col("rank") <= k)
        .join(truth, "user_id")
        .filter(F.array_contains("truth", F.col("item_id")))
        .groupBy(*group_cols, "user_id", F.size("truth").alias("n_truth"))
        .agg(F.count("*").alias("hits"), F.min("rank").alias("first_hit"))
    )
    metrics = _user_metric_columns(
        F.col("hits"), F.col("first_hit"), F.col("n_truth"), k
    )
    return user_hits.groupBy(*group_cols).agg(
        *(F.sum(value).alias(name) for name, value in metrics.items())
    )


def user_metrics(
    recommendations: DataFrame, truth: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Add each user's top `k` `item_ids` and `METRICS` to the output of `ground_truth_sets`."""
    ranked_items = collect_sorted_structs("rank", "item_id")["item_id"].alias(
        "item_ids"
    )
    top_k = (
        recommendations.filter(F.col("rank") <= k).groupBy("user_id").agg(ranked_items)
    )
    users = truth.join(top_k, "user_id", "left").withColumn(
        "item_ids", coalesce_to_empty_array("item_ids")
    )
    hit_items = F.array_intersect("item_ids", "truth")
    first_hit_rank = F.array_position("item_ids", F.get(hit_items, 0))
    return users.withColumns(
        _user_metric_columns(F.size(hit_items), first_hit_rank, F.size("truth"), k)
    )


def _mean_metric_columns() -> list[Column]:
    return [
        F.try_divide(F.zeroifnull(metric), "n_users").alias(metric)
        for metric in METRICS
    ]


def evaluate(
    recommendations: DataFrame, heldout: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return one row with a model's `n_users` and `METRICS`; metrics are null if `n_users` is 0."""
    truth = ground_truth_sets(heldout)
    sums = _metric_sums(recommendations, truth, k, [])
    return sums.withColumn("n_users", truth.agg(F.count("*")).scalar()).select(
        "n_users", *_mean_metric_columns()
    )


def evaluate_models(
    recommendations: DataFrame, heldout: DataFrame, models: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Evaluate every model_name in `models` on every `board` in `heldout` in a single pass."""
    group_cols = ["model_name", "board"]
    truth = ground_truth_sets(heldout, ["board"])
    user_counts = truth.groupBy("board").agg(F.count("*").alias("n_users"))
    return (
        user_counts.select(explode_distinct_values(models, "model_name"), "*")
        .join(_metric_sums(recommendations, truth, k, group_cols), group_cols, "left")
        .select(*group_cols, "n_users", *_mean_metric_columns())
    )


def leaderboard(
    recommendations: DataFrame,
    heldout: DataFrame,
    model_names: Sequence[str],
    k: int = TOP_K,
) -> DataFrame:
    """Return each model's public and private recall, and its `rank` by public recall, then name."""
    models = recommendations.sparkSession.tvf.explode(F.lit(list(model_names))).toDF(
        "model_name"
    )

    def aggregate_recall(board: str) -> Column:
        recall = F.when(F.col("board") == board, F.col("recall")).otherwise(0)
        return F.max(recall).alias(f"{board}_recall")

    scores = models.join(
        evaluate_models(recommendations, heldout, models, k), "model_name", "left"
    )
    rank_window = Window.orderBy(F.desc(F.round("public_recall", 9)), "model_name")
    return (
        scores.groupBy("model_name")
        .agg(aggregate_recall("public"), aggregate_recall("private"))
        .withColumn("rank", F.row_number().over(rank_window))
    )


def recall_by_target_kind(
    recommendations: DataFrame, heldout: DataFrame, log: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute each model's recall by target kind: 'next', 'middle' or 'cold' (cold-start user)."""
    last_seen = drop_null_rows(log).groupBy("user_id").agg(F.max("ts").alias("last_ts"))
    target_kind = F.when(F.col("last_ts").isNull(), "cold").when(
        F.col("ts") >= F.col("last_ts"), "next"
    )
    targets = (
        drop_null_rows(heldout)
        .groupBy(USER_ITEM_KEY)
        .agg(F.max("ts").alias("ts"))
        .join(last_seen, "user_id", "left")
        .select(*USER_ITEM_KEY, target_kind.otherwise("middle").alias("target_kind"))
    )
    group_cols = ["model_name", "target_kind"]
    target_counts = targets.groupBy("target_kind").agg(F.count("*").alias("n_targets"))
    hits = (
        recommendations.join(targets, USER_ITEM_KEY)
        .groupBy(group_cols)
        .agg(F.count("*").alias("hits"))
    )
    return (
        target_counts.select(explode_distinct_values(models, "model_name"), "*")
        .join(hits, group_cols, "left")
        .fillna({"hits": 0})
        .withColumn("recall", F.col("hits") / F.col("n_targets"))
    )


def select_best(
    trials: DataFrame, order_by: str, metric: str, patience: int
) -> DataFrame:
    """Apply early stopping to `trials` (one row each) and mark the earliest best as `chosen`.

    Trials are kept in `order_by` order until `patience` consecutive ones fail to improve `metric`.
    """
    trial_window = Window.orderBy(order_by)
    preceding_window = trial_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = trial_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trial_no = F.col("_turn")
    best_trial_no = F.col("_leader")
    no_improvement = F.col(metric) <= F.max(metric).over(preceding_window)
    return (
        trials.withColumn("_turn", F.row_number().over(trial_window))
        .withColumn("_leader", F.when(no_improvement, None).otherwise(trial_no))
        .withColumn("_leader", F.max(best_trial_no).over(trial_window))
        .withColumn(
            "_longest_wait",
            F.zeroifnull(F.max(trial_no - best_trial_no).over(preceding_window)),
        )
        .filter(F.col("_longest_wait") < patience)
        .select(
            *trials.columns,
            (trial_no == F.max(best_trial_no).over(full_window)).alias("chosen"),
        )
    )
