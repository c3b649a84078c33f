"""Streaming jobs that process all available data in the rating feed and then stop.

Rerunning a job with the same `out_dir` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.queries import sql_parts as sql
from reelrank.session import new_work_folder
from reelrank.sources.tables import parquet_tables, read_table, table_path
from reelrank.streaming.feed import read_feed
from reelrank.streaming.serving import (
    FirstViewTimes,
    LatestSequences,
    ServedRecommendations,
)
from reelrank.streaming.views import GenreTrends, LiveSessions, RatingLog

_ON_TIME_VIEWS = """(
    SELECT DISTINCT user_id, item_id, ts FROM rating_feed
    WHERE COLUMNS(*) IS NOT NULL AND epoch_us(arrived_at) <= (ts + 86400) * 1000000
)"""

_LOG_AND_FEED = """(
    SELECT user_id, item_id, ts FROM train_ratings
    UNION SELECT user_id, item_id, ts FROM rating_feed
)"""


def _read_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "rating_feed"))


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each view in the feed to a table exactly once, and quarantine incomplete rows."""
    job = RatingLog(spark, out_dir or new_work_folder(spark, "rating-log"))
    return job.catch_up(_read_rating_feed(spark, data_dir))


STREAM_INGEST_RATINGS_SQL = f"""
    SELECT DISTINCT user_id, item_id, ts, CAST({sql.utc_timestamp()} AS DATE) AS view_date
    FROM rating_feed WHERE COLUMNS(*) IS NOT NULL
"""


def stream_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the feed, excluding late events, and flag bulk sessions."""
    job = LiveSessions(spark, out_dir or new_work_folder(spark, "live-sessions"))
    return job.catch_up(_read_rating_feed(spark, data_dir))


STREAM_SESSIONS_SQL = f"""
    SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_views,
           n_views >= 10 AS is_bulk
    FROM {sql.numbered_sessions(_ON_TIME_VIEWS)} GROUP BY user_id, session_no
"""


def stream_genre_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count daily views per genre from the feed, excluding late events."""
    genres = read_table(spark, data_dir, "film_genres")
    job = GenreTrends(spark, out_dir or new_work_folder(spark, "genre-trends"), genres)
    return job.catch_up(_read_rating_feed(spark, data_dir))


STREAM_GENRE_TRENDS_SQL = f"""
    SELECT CAST({sql.utc_timestamp()} AS DATE) AS view_date, genre, count(*) AS n_views,
           n_views / sum(n_views) OVER (PARTITION BY view_date) AS share
    FROM {_ON_TIME_VIEWS} JOIN {sql.FILM_GENRES} USING (item_id) GROUP BY view_date, genre
"""


def stream_first_rated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each film's first, second and last view timestamps to detect new releases."""
    job = FirstViewTimes(spark, out_dir or new_work_folder(spark, "first-rated"))
    job.initialize(read_table(spark, data_dir, "train_ratings"))
    return job.catch_up(_read_rating_feed(spark, data_dir))


STREAM_FIRST_RATED_SQL = f"""
    SELECT item_id, min(ts) AS first_ts, list_sort(list(DISTINCT ts))[2] AS second_ts,
           max(ts) AS last_ts, item_id NOT IN (SELECT item_id FROM {sql.RATING_TIMES}) AS is_new
    FROM {_LOG_AND_FEED} WHERE item_id IS NOT NULL AND ts IS NOT NULL GROUP BY item_id
"""


def stream_latest_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each user's last 50 films as scoring input for sequential models."""
    job = LatestSequences(spark, out_dir or new_work_folder(spark, "latest-sequences"))
    job.initialize(read_table(spark, data_dir, "train_ratings"))
    return job.catch_up(_read_rating_feed(spark, data_dir))


STREAM_LATEST_SEQUENCES_SQL = f"""
    SELECT user_id, list_reverse(list(item_id ORDER BY ts DESC, item_id DESC)[:50]) AS item_ids,
           CAST(least(count(*), 50) AS INT) AS seq_length, max(ts) AS last_ts
    FROM {_LOG_AND_FEED} WHERE COLUMNS(*) IS NOT NULL GROUP BY user_id
"""


def stream_refresh_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve EASE recommendations, replacing watched films with the next-ranked candidates."""
    job = ServedRecommendations(spark, out_dir or new_work_folder(spark, "served"))
    tables = parquet_tables(spark, data_dir)
    job.initialize(tables["model_rankings"], "ease", tables["train_ratings"])
    return job.catch_up(_read_rating_feed(spark, data_dir))


STREAM_REFRESH_RECOMMENDATIONS_SQL = sql.top_k_per_group(
    f"""SELECT user_id, item_id, list_rank FROM {sql.BEST_RANKS}
        ANTI JOIN {_LOG_AND_FEED} USING (user_id, item_id) WHERE model_name = 'ease'""",
    "list_rank, item_id",
)
