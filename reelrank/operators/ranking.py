"""Convert scores to ranked lists. Ranks are 1-based, with ties broken by ascending film id."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.interactions import USER_ITEM_KEY, seen_pairs

# Number of films per user in a submission, and per user and model in an ensemble.
TOP_K = 10
ENSEMBLE_DEPTH = 20


def resolve_top_k(k: int | Sequence[int]) -> int:
    """Return the number of films to recommend, using the first cutoff if `k` is a sequence."""
    cutoff = k if isinstance(k, int) else next(iter(k), 0)
    if not isinstance(cutoff, int) or cutoff < 1:
        raise ValueError(
            f"k must be a positive number or a list that starts with one, not {k!r}"
        )
    return cutoff


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    by: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Return the top `k` rows per group by `order_by`, with `rank` after the grouping columns.

    Spark limits each group to `k` rows per task before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)).alias("rank")
    other_cols = [column for column in df.columns if column not in (*by, "rank")]
    return df.select(*by, rank, *other_cols).filter(F.col("rank") <= k)


def top_k_per_user(
    scores: DataFrame, k: int | Sequence[int] = TOP_K, score_col: str = "score"
) -> DataFrame:
    """Return each user's top `k` films by descending `score_col`."""
    return top_k(scores, resolve_top_k(k), [F.desc(score_col), "item_id"])


def exclude_seen(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Drop the user-film pairs that appear in `log`."""
    return scores.join(seen_pairs(log), USER_ITEM_KEY, "left_anti")


def flatten_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode the rank-ordered `item_ids` and `scores` arrays into one ranked row per film."""
    other_cols = [
        column
        for column in recommendations.columns
        if column not in ("item_ids", "scores")
    ]
    return recommendations.select(
        "*", F.posexplode("item_ids").alias("place", "item_id")
    ).select(
        *other_cols,
        (F.col("place") + 1).alias("rank"),
        "item_id",
        F.get("scores", "place").alias("score"),
    )


def union_recommendations(
    recs_by_model: Mapping[str, DataFrame], depth: int = ENSEMBLE_DEPTH
) -> DataFrame:
    """Union each model's top `depth` films per user, using the `model_rankings` schema."""
    rankings = [
        recommendations.filter(F.col("rank") <= depth).select(
            "user_id",
            F.lit(model_name).alias("model_name"),
            F.col("rank").alias("list_rank"),
            "item_id",
            F.col("score").cast("double"),
        )
        for model_name, recommendations in recs_by_model.items()
    ]
    return reduce(DataFrame.unionByName, rankings)
