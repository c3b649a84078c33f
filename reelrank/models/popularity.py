"""Popularity baseline: recommend the most-watched films."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.cooccurrence import count_film_viewers
from reelrank.operators.interactions import explode_baskets
from reelrank.operators.numbering import with_row_number
from reelrank.operators.ranking import TOP_K
from reelrank.session import broadcast_if_small


def fit_popularity(baskets: DataFrame) -> DataFrame:
    """Rank films by viewer count (`n_users`), with the 1-based rank in `place`."""
    return with_row_number(
        count_film_viewers(baskets), [F.desc("n_users"), "item_id"], "place"
    )


def recommend_popular(
    baskets: DataFrame, popularity: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each user's `k` most popular unseen films.

    For a user who has seen n films these lie within the top n + k ranks, so only those are checked.
    """
    popularity = broadcast_if_small(popularity)
    candidate_ranks = F.sequence(F.lit(1).cast("bigint"), F.size("taken") + k)
    unseen_ranks = F.slice(F.array_except(candidate_ranks, "taken"), 1, k)
    return (
        explode_baskets(baskets)
        .join(popularity, "item_id", "left")
        .groupBy("user_id")
        .agg(F.collect_list("place").alias("taken"))
        .select("user_id", F.posexplode(unseen_ranks).alias("turn", "place"))
        .join(popularity, "place")
        .select(
            "user_id",
            (F.col("turn") + 1).alias("rank"),
            "item_id",
            F.col("n_users").alias("score"),
        )
    )
