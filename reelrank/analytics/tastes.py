"""User genre preferences, and the user segments and genre distances derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.analytics.pairwise import cross_join_labels
from reelrank.functions.arrays import coalesce_to_empty_array
from reelrank.functions.numbers import floor_div
from reelrank.operators.catalogue import join_attributes
from reelrank.operators.interactions import drop_null_rows
from reelrank.operators.labels import genre_lists
from reelrank.operators.numbering import encode_ids
from reelrank.operators.ranking import top_k
from reelrank.operators.skew import HOT_ROWS
from reelrank.operators.timeline import number_views
from reelrank.session import (
    broadcast_if_small,
    repartition_by_keys,
    materialize,
    task_count_for,
)


def _genre_counts(
    df: DataFrame,
    genres: DataFrame,
    group_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Count rows per group and genre, with each genre's `share` of the group.

    The row with a null genre holds the group total. If `num_partitions` is set, `df` must have a
    `part` salt column that splits skewed groups into bounded chunks for two-stage aggregation.
    """
    total_marker = F.lit(None).cast("string")
    genre = F.explode(F.array_append(coalesce_to_empty_array("genres"), total_marker))
    partition_keys = [*group_cols, "part"] if num_partitions else group_cols
    counts = (
        join_attributes(
            repartition_by_keys(df, num_partitions, *partition_keys),
            genre_lists(genres),
        )
        .withColumn("genre", genre)
        .groupBy(*partition_keys, "genre")
        .agg(F.count("*").alias("n_rows"))
    )
    if num_partitions:
        regrouped = repartition_by_keys(counts, num_partitions, *group_cols).groupBy(
            *group_cols, "genre"
        )
        counts = regrouped.agg(F.sum("n_rows").alias("n_rows"))
    group_total = F.max("n_rows").over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", F.col("n_rows") / group_total)


def user_genre_preference(interactions: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute the share of each user's interactions per genre. Shares may sum to more than 1."""
    return _genre_counts(drop_null_rows(interactions), genres, ["user_id"]).filter(
        F.col("genre").isNotNull()
    )


def preference_vectors(
    interactions: DataFrame, genres: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each user's genre share `vector` and each viewed genre's 1-based index (`place`)."""
    shares = materialize(user_genre_preference(interactions, genres))
    genre_index = broadcast_if_small(encode_ids(shares, "genre", "place"))
    share_map = F.map_from_entries(F.collect_list(F.struct("place", "share"))).alias(
        "shares"
    )
    users = shares.join(genre_index, "genre").groupBy("user_id").agg(share_map)
    indices = F.sequence(F.lit(1), F.lit(genre_index.count()))
    vector = F.transform(indices, lambda index: F.zeroifnull(F.col("shares")[index]))
    return users.select("user_id", vector.alias("vector")), genre_index


def genre_distances(interactions: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute Euclidean distances between genres over all users' shares, ranked nearest first.

    Users with both genres contribute their squared difference, and users with only one contribute
    that share squared. The squared difference is computed directly because expanding it would
    lose precision for nearly identical genres.
    """
    preferences = F.collect_list(F.struct("genre", "share")).alias("tastes")
    users = materialize(
        user_genre_preference(interactions, genres).groupBy("user_id").agg(preferences)
    )
    exploded = users.select("tastes", F.inline("tastes"))
    a = F.col("share")
    b = F.col("share_b")
    n_users = F.count("*")
    overlap_stats = (
        exploded.select("genre", a, F.inline("tastes").alias("genre_b", "share_b"))
        .groupBy(F.col("genre").alias("genre_a"), "genre_b")
        .agg(n_users, F.sum((a - b) * (a - b)), F.sum(a * a), F.sum(b * b))
        .toDF("genre_a", "genre_b", "users", "apart", "shared_a", "shared_b")
    )
    totals = exploded.groupBy("genre").agg(
        n_users.alias("users"), F.sum(a * a).alias("squares")
    )

    def sum_unmatched_squares(side: str) -> Column:
        remainder = F.greatest(
            F.col(f"squares_{side}") - F.col(f"shared_{side}"), F.lit(0)
        )
        return F.when(F.col(f"users_{side}") > F.col("users"), remainder).otherwise(0)

    pairs = (
        cross_join_labels(totals, "genre")
        .join(overlap_stats, ["genre_a", "genre_b"], "left")
        .fillna(0)
        .select(
            "genre_a",
            "genre_b",
            F.sqrt(
                F.col("apart")
                + (sum_unmatched_squares("a") + sum_unmatched_squares("b"))
            ),
        )
        .toDF("genre", "other_genre", "distance")
    )
    rank_window = Window.partitionBy("genre").orderBy(
        F.round("distance", 9), "other_genre"
    )
    return pairs.filter(F.col("genre") != F.col("other_genre")).withColumn(
        "neighbour_rank", F.row_number().over(rank_window)
    )


def user_segments(interactions: DataFrame, genres: DataFrame) -> DataFrame:
    """Segment users by their most-watched genre (null if none) and add each segment's size."""
    genre = F.col("genre")
    counts = _genre_counts(drop_null_rows(interactions), genres, ["user_id"])
    top_genres = materialize(
        top_k(counts, 1, [genre.isNull(), F.desc("n_rows"), genre]).select(
            "user_id",
            "genre",
            F.when(genre.isNull(), 0).otherwise(F.col("share")).alias("share"),
        )
    )
    segment_sizes = top_genres.groupBy(genre.alias("segment")).agg(
        F.count("*").alias("segment_users")
    )
    joined = top_genres.join(
        broadcast_if_small(segment_sizes), genre.eqNullSafe(F.col("segment"))
    )
    return joined.select("user_id", "segment", "share", "segment_users")


def preference_evolution(
    interactions: DataFrame, genres: DataFrame, n_periods: int = 5
) -> DataFrame:
    """Split each user's history into `n_periods` and compute genre percentages per period.

    Periods have equal view counts, with any remainder going to the earliest ones, as in NTILE.
    """
    position = F.col("seq_no") - 1
    base_size = floor_div(F.col("n_views"), n_periods)
    remainder = F.col("n_views") % n_periods
    period = F.when(
        position < remainder * (base_size + 1), floor_div(position, base_size + 1)
    ).otherwise(floor_div(position - remainder, F.greatest(base_size, F.lit(1))))
    views = number_views(interactions).withColumn("period_no", (period + 1).cast("int"))
    salted_views = views.withColumn("part", floor_div(position, HOT_ROWS))
    return (
        _genre_counts(
            salted_views, genres, ["user_id", "period_no"], task_count_for(interactions)
        )
        .filter(F.col("genre").isNotNull())
        .withColumn("percentage", 100 * F.col("share"))
        .drop("share")
    )
