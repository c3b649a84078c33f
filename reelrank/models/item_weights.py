"""Item-based recommendation from sparse film-to-film weights (src_item, dst_item, weight).

A film's score is the sum of its incoming weights from the films the user has seen.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs, count_array_elements
from reelrank.functions.arrow import (
    expand_ranges,
    flatten_values,
    search_sorted_keys,
    parent_row_indices,
)
from reelrank.models.cooccurrence import cooccurrence_rows, explode_cooccurrence_rows
from reelrank.models.retrieval import CatalogueRanker, Scorer
from reelrank.operators.interactions import USER_ITEM_KEY, explode_baskets
from reelrank.operators.ranking import TOP_K, top_k_per_user
from reelrank.session import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    repartition_by_keys,
    repartition_by_user,
    task_count,
)

# Joined weights are aggregated on the fly, so a task can process this many times its row budget.
_WEIGHTS_PER_ROW = 4


def fit_cooccurrence(baskets: DataFrame, neighbours: int = 20) -> DataFrame:
    """Return each film's top neighbours with their `rank`, weighted by the number of shared users."""
    entries = explode_cooccurrence_rows(cooccurrence_rows(baskets, neighbours))
    return entries.select(
        "src_item", "rank", "dst_item", F.col("shared_users").alias("weight")
    )


def aggregate_unseen_weights(
    baskets: DataFrame, weights: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate the weights from a user's basket to each unseen film using `agg_exprs`.

    Every destination film also gets a self-loop with a null weight, which flags it as seen in the
    same aggregation and avoids an anti-join.
    """
    self_loops = weights.select(
        F.col("dst_item").alias("src_item"), "dst_item"
    ).distinct()
    edges = broadcast_if_small(
        weights.unionByName(self_loops, allowMissingColumns=True)
    )
    fan_out = weights.groupBy("src_item").count().agg(F.avg("count")).first()[0] or 0
    n_joined = count_array_elements(baskets, "item_ids") * fan_out
    n_partitions = task_count(baskets.sparkSession, n_joined / _WEIGHTS_PER_ROW)
    return (
        explode_baskets(repartition_by_keys(baskets, n_partitions, "user_id"))
        .withColumnRenamed("item_id", "src_item")
        .join(edges.withColumnRenamed("dst_item", "item_id"), "src_item")
        .groupBy(USER_ITEM_KEY)
        .agg(F.bool_or(F.col("weight").isNull()).alias("seen"), *agg_exprs)
        .filter(~F.col("seen"))
        .drop("seen")
    )


def score_item_weights(baskets: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the `score` of every unseen film with at least one weight from the user's basket."""
    return aggregate_unseen_weights(baskets, weights, F.sum("weight").alias("score"))


def _make_weight_sum_scorer(films: pa.Table) -> Scorer:
    src_items = flatten_values(films["src_items"])
    src_order = np.argsort(src_items, kind="stable")
    src_ids, offsets, out_degrees = np.unique(
        src_items[src_order], return_index=True, return_counts=True
    )
    dst_idx = parent_row_indices(films["src_items"])[src_order]
    weights = flatten_values(films["weights"])[src_order].astype(np.float64)

    def score_batch(users: pa.RecordBatch) -> np.ndarray:
        src_idx, is_known = search_sorted_keys(src_ids, flatten_values(users["seen"]))
        fan_out = out_degrees[src_idx] * is_known
        edge_idx = expand_ranges(offsets[src_idx], fan_out)
        flat_idx = (
            np.repeat(parent_row_indices(users["seen"]) * len(films), fan_out)
            + dst_idx[edge_idx]
        )
        scores = np.full(len(users) * len(films), -np.inf)
        scores[flat_idx] = 0.0
        np.add.at(scores, flat_idx, weights[edge_idx])
        return scores.reshape(len(users), len(films))

    return score_batch


def weights_ranker(
    weights: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> Callable[[DataFrame, int], DataFrame]:
    """Return a function that maps baskets and k to each user's top k unseen films.

    Films with no weight from the user's basket are excluded. `weights` should be materialized. A
    small table is broadcast, which avoids producing a row per score; a large one is joined.
    """
    if weights.count() > max_broadcast_rows:
        return lambda baskets, k: top_k_per_user(
            score_item_weights(baskets, weights), k
        )
    catalogue = CatalogueRanker(
        weights.groupBy(F.col("dst_item").alias("item_id"))
        .agg(collect_sorted_structs("src_item", "weight").alias("edges"))
        .select("item_id", "edges.src_item", "edges.weight")
        .toDF("item_id", "src_items", "weights")
    )

    def rank(baskets: DataFrame, k: int) -> DataFrame:
        users = baskets.select("user_id", F.sort_array("item_ids").alias("seen"))
        ranked_df = catalogue.top_k(
            repartition_by_user(users), _make_weight_sum_scorer, k
        )
        return ranked_df.withColumn(
            "score", F.col("score").cast(weights.schema["weight"].dataType)
        )

    return rank


def recommend_by_weights(
    baskets: DataFrame, weights: DataFrame, k: int = TOP_K
) -> DataFrame:
    return weights_ranker(weights)(baskets, k)
