"""Reports on genre co-occurrence in the catalogue and genre popularity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.analytics.pairwise import cross_join_labels
from reelrank.functions.calendar import period_start
from reelrank.functions.numbers import share_of_total
from reelrank.operators.catalogue import join_attributes
from reelrank.operators.interactions import drop_null_rows, deduplicate_views
from reelrank.operators.labels import genre_lists
from reelrank.operators.sessions import (
    BULK_SESSION_VIEWS,
    SESSION_GAP_SECONDS,
    with_session_size,
)
from reelrank.session import task_count_for


def _genre_pair_counts(genres: DataFrame) -> DataFrame:
    """Count films per ordered genre pair, including zero counts and self-pairs.

    `count_a` and `count_b` hold each genre's total film count.
    """
    exploded = genre_lists(genres).withColumn("genre", F.explode("genres"))
    observed_pairs = exploded.select("genre", F.explode("genres")).toDF(
        "genre_a", "genre_b"
    )
    pair_counts = observed_pairs.groupBy("genre_a", "genre_b").agg(
        F.count("*").alias("n_films")
    )
    all_pairs = cross_join_labels(exploded.groupBy("genre").count(), "genre")
    return all_pairs.join(pair_counts, ["genre_a", "genre_b"], "left").fillna(
        {"n_films": 0}
    )


def genre_cooccurrence(genres: DataFrame) -> DataFrame:
    """Count the films shared by each genre pair. Self-pairs hold the genre's total film count."""
    return (
        _genre_pair_counts(genres)
        .filter("genre_a <= genre_b")
        .select("genre_a", "genre_b", "n_films")
    )


def genre_correlation(genres: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between the 0/1 film indicators of each genre pair.

    The correlation is null if either genre applies to every film.
    """
    n = genre_lists(genres).agg(F.count("*").cast("double")).scalar()
    a, b = F.col("count_a"), F.col("count_b")
    correlation = F.try_divide(
        n * F.col("n_films") - a * b, F.sqrt((n - a) * a * (n - b) * b)
    )
    pairs = _genre_pair_counts(genres).select(
        "genre_a", "genre_b", correlation.alias("correlation")
    )
    return pairs.filter("genre_a < genre_b")


def genre_network(genres: DataFrame, min_weight: int = 1) -> DataFrame:
    """Compute each genre's degree, strength and strongest neighbour in the co-occurrence graph.

    Two genres are connected by an edge if they share at least `min_weight` films.
    """
    weight = F.col("n_films")
    is_edge = (F.col("genre_a") != F.col("genre_b")) & (weight >= min_weight)
    strongest_edge = F.min(
        F.when(is_edge, F.struct((-weight).alias("lightness"), "genre_b"))
    )
    nodes = (
        _genre_pair_counts(genres)
        .groupBy(F.col("genre_a").alias("genre"))
        .agg(
            F.count_if(is_edge).alias("degree"),
            F.sum(F.when(is_edge, weight).otherwise(0)).alias("strength"),
            strongest_edge["genre_b"].alias("strongest_partner"),
        )
    )
    rank_window = Window.orderBy(F.desc("strength"), "genre")
    return nodes.withColumn("core_rank", F.row_number().over(rank_window))


def count_rows_per_genre(
    df: DataFrame, genres: DataFrame, group_name: str, group_expr: Column
) -> DataFrame:
    """Count rows per `group_expr` and genre, pre-aggregating by film to keep the join small."""
    film_counts = df.groupBy(group_expr.alias(group_name), "item_id").count()
    return (
        film_counts.join(genre_lists(genres), "item_id")
        .withColumn("genre", F.explode("genres"))
        .groupBy(group_name, "genre")
        .agg(F.sum("count").alias("n_rows"))
    )


def genre_trends(
    interactions: DataFrame, genres: DataFrame, period: str = "year"
) -> DataFrame:
    """Compute each genre's share of views per 'year', 'quarter', 'month' or 'week'."""
    start_date = period_start(F.col("ts"), period)
    counts = count_rows_per_genre(
        drop_null_rows(interactions), genres, "period_start", start_date
    )
    return counts.withColumn("share", share_of_total("n_rows", "period_start"))


def bulk_genre_share(
    interactions: DataFrame,
    genres: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    min_bulk_views: int = BULK_SESSION_VIEWS,
) -> DataFrame:
    """Compute genre shares for 'bulk' (at least `min_bulk_views` views) and 'sporadic' sessions."""
    num_partitions = task_count_for(interactions)
    views = with_session_size(
        deduplicate_views(interactions, num_partitions), gap_seconds, num_partitions
    )
    session_kind = F.when(F.col("session_size") >= min_bulk_views, "bulk").otherwise(
        "sporadic"
    )
    counts = count_rows_per_genre(views, genres, "session_kind", session_kind)
    return counts.withColumn("share", share_of_total("n_rows", "session_kind"))


def genre_distribution(interactions: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute each genre's share of the catalogue and its share of views."""
    films = join_attributes(
        genre_lists(genres), drop_null_rows(interactions).groupBy("item_id").count()
    )
    totals = (
        films.withColumn("genre", F.explode("genres"))
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_films"), F.zeroifnull(F.sum("count")).alias("n_rows")
        )
    )
    return totals.select(
        "genre",
        "n_films",
        share_of_total("n_films").alias("film_share"),
        "n_rows",
        share_of_total("n_rows").alias("row_share"),
    )
