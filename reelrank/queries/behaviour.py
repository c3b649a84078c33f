"""Reports on user activity and film popularity over time."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.analytics import activity, films
from reelrank.queries import sql_parts as sql
from reelrank.session import new_work_folder
from reelrank.sources.model_store import save_table
from reelrank.sources.tables import parquet_tables, read_table

_ACTIVITY = f"(SELECT count(*) AS activity FROM {sql.NON_NULL_ROWS} GROUP BY user_id)"
_MONTH = f"CAST(date_trunc('month', {sql.utc_timestamp()}) AS DATE)"


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by number of interactions, with the cumulative share of users."""
    return activity.user_activity_histogram(
        read_table(spark, data_dir, "train_ratings")
    )


USER_ACTIVITY_HISTOGRAM_SQL = f"""
    SELECT activity, count(*) AS n_users, max(share) AS cumulative_share
    FROM (SELECT *, cume_dist() OVER (ORDER BY activity) AS share FROM {_ACTIVITY})
    GROUP BY activity
"""


def user_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact activity thresholds for the top 10%, 20% and 30% of users."""
    return activity.user_activity_percentiles(
        read_table(spark, data_dir, "train_ratings")
    )


USER_ACTIVITY_PERCENTILES_SQL = f"""
    SELECT unnest([10, 20, 30]) AS top_percent,
           unnest(quantile_cont(activity, [0.9, 0.8, 0.7])) AS cutoff
    FROM {_ACTIVITY}
"""


def approx_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the activity thresholds for the most active users, per year and overall."""
    return activity.approx_activity_percentiles(
        read_table(spark, data_dir, "train_ratings")
    )


def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily interactions for a deterministic random sample of ten users."""
    return activity.daily_user_activity(read_table(spark, data_dir, "train_ratings"))


DAILY_USER_ACTIVITY_SQL = f"""
    SELECT user_id, CAST({sql.utc_timestamp()} AS DATE) AS activity_date, count(*) AS n_rows
    FROM {sql.NON_NULL_ROWS} GROUP BY user_id, activity_date
    QUALIFY dense_rank() OVER (ORDER BY md5('42:' || user_id), user_id) <= 10
"""


def interaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the time between each user's consecutive interactions by order of magnitude."""
    return activity.interaction_gaps(read_table(spark, data_dir, "train_ratings"))


INTERACTION_GAPS_SQL = f"""
    SELECT CAST(if(gap = 0, 0, length(CAST(gap AS TEXT))) AS INT) AS gap_digits,
           count(*) AS n_gaps, n_gaps / sum(n_gaps) OVER () AS share
    FROM (SELECT ts - lag(ts) OVER (PARTITION BY user_id ORDER BY seq_no) AS gap
          FROM {sql.NUMBERED_VIEWS})
    WHERE gap IS NOT NULL GROUP BY gap_digits
"""


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by number of interactions; over 30 minutes of inactivity ends a session."""
    return activity.session_lengths(read_table(spark, data_dir, "train_ratings"))


SESSION_LENGTHS_SQL = f"""
    SELECT session_size, count(*) AS n_sessions, n_sessions / sum(n_sessions) OVER () AS share
    FROM (SELECT count(*) AS session_size FROM {sql.numbered_sessions(sql.NUMBERED_VIEWS)}
          GROUP BY user_id, session_no)
    GROUP BY session_size
"""


def top_items_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly interactions for the five most-watched films overall."""
    tables = parquet_tables(spark, data_dir)
    return films.top_items_monthly(tables["train_ratings"], tables["film_titles"])


TOP_ITEMS_MONTHLY_SQL = f"""
    SELECT item_id, {_MONTH} AS month_start, item_rank, title, count(*) AS n_rows
    FROM {sql.NON_NULL_ROWS} JOIN (
        SELECT item_id,
               CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) AS INT) AS item_rank
        FROM {sql.NON_NULL_ROWS} GROUP BY item_id QUALIFY item_rank <= 5
    ) USING (item_id) LEFT JOIN film_titles USING (item_id)
    GROUP BY ALL
"""


def release_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions by months since release, for films released after the log's first year."""
    tables = parquet_tables(spark, data_dir)
    return films.release_decay(tables["train_ratings"], tables["film_years"])


RELEASE_DECAY_SQL = f"""
    SELECT CAST(date_diff('month', {sql.utc_timestamp("first_ts")}, {sql.utc_timestamp()}) AS INT)
               AS months_since_release,
           count(*) AS n_rows, count(DISTINCT item_id) AS n_films,
           n_rows / sum(n_rows) OVER () AS share
    FROM (SELECT *, min(ts) OVER (PARTITION BY item_id) AS first_ts, min(ts) OVER () AS log_start
          FROM {sql.NON_NULL_ROWS}) JOIN film_years USING (item_id)
    WHERE release_year <= 2261 AND release_year > year({sql.utc_timestamp("log_start")})
    GROUP BY months_since_release
"""


def item_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a film had at least three times its mean monthly viewer count."""
    return films.item_bursts(read_table(spark, data_dir, "train_ratings"))


ITEM_BURSTS_SQL = f"""
    SELECT *, avg(n_users) OVER film AS mean_users, n_users / mean_users AS burst_ratio
    FROM (SELECT item_id, {_MONTH} AS month_start, count(DISTINCT user_id) AS n_users
          FROM {sql.NON_NULL_ROWS} GROUP BY ALL)
    WINDOW film AS (PARTITION BY item_id)
    QUALIFY n_users * count(*) OVER film >= 3 * sum(n_users) OVER film
"""


def approx_film_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each film's distinct viewers, per year and overall, from stored yearly sketches."""
    sketches = films.audience_sketches(read_table(spark, data_dir, "train_ratings"))
    path = f"{out_dir or new_work_folder(spark, 'audience')}/sketches"
    return films.estimate_audience(save_table(sketches, path))
