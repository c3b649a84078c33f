"""A sequential recommender based on film-to-film transition counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs
from reelrank.models.item_weights import score_item_weights
from reelrank.operators.interactions import drop_null_rows, user_baskets
from reelrank.operators.ranking import TOP_K, exclude_seen, top_k_per_user
from reelrank.operators.sequences import latest_views
from reelrank.operators.skew import salted_join
from reelrank.operators.timeline import with_lookback_columns, time_order_window
from reelrank.session import materialize


def fit_transitions(log: DataFrame, max_gap: int = 1) -> DataFrame:
    """Count how often dst_item follows a different src_item within `max_gap` views, as `weight`.

    `place` is the 1-based rank of each film's successors by descending weight.
    """
    lags = [
        F.lag("item_id", gap).over(time_order_window()) for gap in range(1, max_gap + 1)
    ]
    rank_window = Window.partitionBy("src_item").orderBy(F.desc("weight"), "dst_item")
    return (
        with_lookback_columns(log, max_gap, {"earlier": F.array(lags)})
        .select(
            F.explode("earlier").alias("src_item"), F.col("item_id").alias("dst_item")
        )
        .filter(F.col("src_item") != F.col("dst_item"))
        .groupBy("src_item", "dst_item")
        .agg(F.count("*").alias("weight"))
        .withColumn("place", F.row_number().over(rank_window))
    )


def recommend_from_latest(
    log: DataFrame, transitions: DataFrame, last_n: int, k: int = TOP_K
) -> DataFrame:
    """Recommend the `k` unseen films that most often follow each user's `last_n` latest views."""
    scores = score_item_weights(user_baskets(latest_views(log, last_n)), transitions)
    return top_k_per_user(exclude_seen(scores, log), k)


def recommend_successors(
    log: DataFrame, baskets: DataFrame, transitions: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Recommend the top `k` unseen successors of each user's `last_item` from `transitions`.

    Each film's successors (bounded by the catalogue size) are collected into one row, so the join
    has one row per user. For a user with n seen films, only the first n + k need to be checked.
    """
    last_item = F.max(F.struct("ts", "item_id"))["item_id"].alias("src_item")
    users = baskets.join(
        drop_null_rows(log).groupBy("user_id").agg(last_item), "user_id"
    )
    successors = materialize(
        transitions.groupBy("src_item")
        .agg(collect_sorted_structs("place", "dst_item", "weight").alias("next"))
        .selectExpr("src_item", "next.dst_item AS films", "next.weight AS weights")
    )
    candidates = F.slice("films", 1, F.size("item_ids") + k)
    unseen = F.slice(F.array_except(candidates, "item_ids"), 1, k)

    def attach_score(item_id: Column) -> Column:
        weight = F.element_at("weights", F.array_position("films", item_id).cast("int"))
        return F.struct(item_id.alias("item_id"), weight.alias("score"))

    return (
        salted_join(users, successors, "src_item")
        .select("user_id", "src_item", F.posexplode(F.transform(unseen, attach_score)))
        .selectExpr("user_id", "pos + 1 AS rank", "col.*", "src_item AS last_item")
    )
