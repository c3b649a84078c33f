"""Genre reports: co-occurrence, viewing trends and user preferences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.analytics import clusters, genres, tastes
from reelrank.queries import sql_parts as sql
from reelrank.session import new_work_folder
from reelrank.sources.model_store import save_table
from reelrank.sources.tables import read_table

# One row per (film, genre) combination with a 0/1 flag. Films without a genre are excluded.
_FLAGS = f"""(
    SELECT item_id, genre, CAST(genre IN own AS INT) AS flag FROM (
        SELECT item_id, list(genre) AS own FROM {sql.FILM_GENRES} GROUP BY item_id
    ), unnest((SELECT list(DISTINCT genre) FROM {sql.FILM_GENRES})) labels(genre)
)"""

_GENRE_PAIRS = f"""(
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) FILTER (a.flag * b.flag = 1) AS n_films,
           if(min(a.flag) = 0 AND min(b.flag) = 0, corr(a.flag, b.flag), NULL) AS correlation
    FROM {_FLAGS} a JOIN {_FLAGS} b USING (item_id) GROUP BY ALL
)"""


def _read_log_and_genres(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_ratings"), read_table(
        spark, data_dir, "film_genres"
    )


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films shared by each pair of genres."""
    return genres.genre_cooccurrence(read_table(spark, data_dir, "film_genres"))


GENRE_COOCCURRENCE_SQL = f"""
    SELECT genre_a, genre_b, n_films FROM {_GENRE_PAIRS} WHERE genre_a <= genre_b
"""


def genre_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of genres across films."""
    return genres.genre_correlation(read_table(spark, data_dir, "film_genres"))


GENRE_CORRELATION_SQL = f"""
    SELECT genre_a, genre_b, correlation FROM {_GENRE_PAIRS} WHERE genre_a < genre_b
"""


def genre_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nodes of the genre co-occurrence graph by strength (weighted degree)."""
    return genres.genre_network(read_table(spark, data_dir, "film_genres"))


GENRE_NETWORK_SQL = f"""
    SELECT genre, count(genre_b) AS degree, CAST(coalesce(sum(n_films), 0) AS BIGINT) AS strength,
           first(genre_b ORDER BY n_films DESC, genre_b) AS strongest_partner,
           CAST(row_number() OVER (ORDER BY strength DESC, genre) AS INT) AS core_rank
    FROM (SELECT DISTINCT genre FROM {sql.FILM_GENRES})
    LEFT JOIN {_GENRE_PAIRS} ON genre = genre_a AND genre <> genre_b AND n_films > 0
    GROUP BY genre
"""


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of views per year."""
    trends = genres.genre_trends(*_read_log_and_genres(spark, data_dir))
    return trends.select(
        F.year("period_start").alias("view_year"), "genre", "n_rows", "share"
    )


GENRE_TRENDS_SQL = f"""
    SELECT CAST(year({sql.utc_timestamp()}) AS INT) AS view_year, genre, count(*) AS n_rows,
           n_rows / sum(n_rows) OVER (PARTITION BY view_year) AS share
    FROM {sql.NON_NULL_ROWS} JOIN {sql.FILM_GENRES} USING (item_id) GROUP BY view_year, genre
"""


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's share of the catalogue with its share of views."""
    return genres.genre_distribution(*_read_log_and_genres(spark, data_dir))


GENRE_DISTRIBUTION_SQL = f"""
    SELECT genre, count(DISTINCT item_id) AS n_films, n_films / sum(n_films) OVER () AS film_share,
           count(ts) AS n_rows, n_rows / nullif(sum(n_rows) OVER (), 0) AS row_share
    FROM {sql.FILM_GENRES} LEFT JOIN {sql.NON_NULL_ROWS} USING (item_id) GROUP BY genre
"""


def bulk_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genre shares between bulk sessions (ten or more views) and smaller sessions."""
    return genres.bulk_genre_share(*_read_log_and_genres(spark, data_dir))


BULK_GENRE_SHARE_SQL = f"""
    SELECT session_kind, genre, count(*) AS n_rows,
           n_rows / sum(n_rows) OVER (PARTITION BY session_kind) AS share
    FROM (SELECT item_id,
                 if(count(*) OVER (PARTITION BY user_id, session_no) >= 10, 'bulk', 'sporadic')
                     AS session_kind
          FROM {sql.numbered_sessions(sql.NUMBERED_VIEWS)}) JOIN {sql.FILM_GENRES} USING (item_id)
    GROUP BY session_kind, genre
"""


def user_genre_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each user's ratings that falls in each genre."""
    return tastes.user_genre_preference(*_read_log_and_genres(spark, data_dir))


USER_GENRE_PREFERENCE_SQL = f"""
    SELECT user_id, genre, count(*) AS n_rows, n_rows / max(total) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS total FROM {sql.NON_NULL_ROWS})
    JOIN {sql.FILM_GENRES} USING (item_id) GROUP BY user_id, genre
"""


def genre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each genre's neighbours by Euclidean distance over user preference shares."""
    return tastes.genre_distances(*_read_log_and_genres(spark, data_dir))


GENRE_DISTANCES_SQL = f"""
    WITH liked AS ({USER_GENRE_PREFERENCE_SQL}), shares AS (
        SELECT user_id, genre, coalesce(share, 0) AS share
        FROM (SELECT user_id, unnest((SELECT list(DISTINCT genre) FROM liked)) AS genre
              FROM liked GROUP BY user_id) LEFT JOIN liked USING (user_id, genre)
    )
    SELECT a.genre, b.genre AS other_genre, sqrt(sum((a.share - b.share) ** 2)) AS distance,
           CAST(row_number() OVER (PARTITION BY a.genre ORDER BY round(distance, 9), b.genre)
                AS INT) AS neighbour_rank
    FROM shares a JOIN shares b ON a.user_id = b.user_id AND a.genre <> b.genre
    GROUP BY a.genre, b.genre
"""


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by their most-watched genre."""
    return tastes.user_segments(*_read_log_and_genres(spark, data_dir))


USER_SEGMENTS_SQL = f"""
    SELECT user_id, first(genre ORDER BY n_rows DESC, genre) AS segment,
           coalesce(max(share), 0) AS share, count(*) OVER (PARTITION BY segment) AS segment_users
    FROM (SELECT DISTINCT user_id FROM {sql.NON_NULL_ROWS})
    LEFT JOIN ({USER_GENRE_PREFERENCE_SQL}) USING (user_id) GROUP BY user_id
"""


def user_taste_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group users into three clusters by genre preference and save each cluster's profile."""
    vectors, genre_positions = tastes.preference_vectors(
        *_read_log_and_genres(spark, data_dir)
    )
    assignments = clusters.assign_clusters(vectors)
    path = f"{out_dir or new_work_folder(spark, 'taste-clusters')}/profiles"
    profiles = save_table(clusters.cluster_profiles(assignments, genre_positions), path)
    return clusters.cluster_members(assignments, profiles)


def preference_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's genre distribution over five consecutive periods of their history."""
    return tastes.preference_evolution(*_read_log_and_genres(spark, data_dir))


PREFERENCE_EVOLUTION_SQL = f"""
    WITH periods AS (
        SELECT *, CAST(ntile(5) OVER (PARTITION BY user_id ORDER BY seq_no) AS INT) AS period_no
        FROM {sql.NUMBERED_VIEWS}
    )
    SELECT user_id, period_no, genre, count(*) AS n_rows, 100 * n_rows / max(total) AS percentage
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, period_no) AS total FROM periods)
    JOIN {sql.FILM_GENRES} USING (item_id) GROUP BY user_id, period_no, genre
"""
