"""Model inputs built from the ratings: interaction matrix, splits, sequences and negatives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import interactions, negatives, sequences, splits
from reelrank.operators.labels import STANDARD_GENRES
from reelrank.operators.timeline import number_views
from reelrank.queries import sql_parts as sql
from reelrank.sources.tables import parquet_tables, read_table


def filter_users_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the ratings of users with 45 to 334 rows, excluding the least and most active users."""
    ratings = read_table(spark, data_dir, "train_ratings")
    return interactions.filter_users_by_activity(ratings, at_least=45, below=335)


FILTER_USERS_BY_ACTIVITY_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_rows FROM {sql.NON_NULL_ROWS}
    QUALIFY user_rows >= 45 AND user_rows < 335
"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse user-item interaction matrix, with one row per user."""
    return interactions.interaction_matrix(read_table(spark, data_dir, "train_ratings"))


INTERACTION_MATRIX_SQL = """
    SELECT user_id, CAST(count(*) AS INT) AS n_films,
           list(item_id ORDER BY item_id) AS item_ids, list(n ORDER BY item_id) AS counts
    FROM (SELECT user_id, item_id, count(*) AS n FROM train_ratings GROUP BY ALL)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id
"""


def split_by_ratio(
    spark: SparkSession, data_dir: str, ratios: Sequence[float] = splits.DEFAULT_RATIOS
) -> DataFrame:
    """Split each user's views chronologically, by default 80% train, 10% valid and 10% test."""
    return splits.split_by_ratio(
        number_views(read_table(spark, data_dir, "train_ratings")), ratios
    )


SPLIT_BY_RATIO_SQL = f"""
    SELECT user_id, seq_no, item_id, ts, {sql.split_name("greatest(1, n // 10)")} AS split
    FROM {sql.NUMBERED_VIEWS}
"""


def split_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's last view for test and the one before it for validation."""
    views = number_views(read_table(spark, data_dir, "train_ratings"))
    return splits.split_leave_one_out(views).drop("seq_no")


SPLIT_LEAVE_ONE_OUT_SQL = f"""
    SELECT user_id, item_id, ts, {sql.split_name("1")} AS split FROM {sql.NUMBERED_VIEWS}
"""


def sequence_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next-item training examples, pairing each view with up to 50 preceding films."""
    return sequences.sequence_examples(read_table(spark, data_dir, "train_ratings"))


SEQUENCE_EXAMPLES_SQL = f"""
    SELECT user_id, ts, item_id AS target_id,
           list(item_id) OVER (PARTITION BY user_id ORDER BY seq_no
                               ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS history,
           CAST(least(seq_no - 1, 50) AS INT) AS history_length
    FROM {sql.NUMBERED_VIEWS} QUALIFY seq_no > 1
"""


def latest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last 50 films in order, as scoring input for sequential models."""
    return sequences.latest_sequences(read_table(spark, data_dir, "train_ratings"))


LATEST_SEQUENCES_SQL = f"""
    SELECT user_id, list(item_id ORDER BY seq_no) AS item_ids,
           CAST(count(*) AS INT) AS seq_length, max(ts) AS last_ts
    FROM {sql.NUMBERED_VIEWS} WHERE seq_no > n - 50 GROUP BY user_id
"""


def sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last 50 films with the genre flags and release year at each position."""
    tables = parquet_tables(spark, data_dir)
    return sequences.sequence_features(
        tables["train_ratings"], tables["film_genres"], tables["film_years"]
    )


SEQUENCE_FEATURES_SQL = f"""
    SELECT user_id, list(item_id ORDER BY seq_no) AS item_ids,
           list(array_to_string([if(g IN own, 1, 0) FOR g IN {list(STANDARD_GENRES)}], '')
                ORDER BY seq_no) AS genre_flags,
           list(coalesce(release_year, 0) ORDER BY seq_no) AS release_years
    FROM {sql.NUMBERED_VIEWS} LEFT JOIN film_years USING (item_id)
    LEFT JOIN (SELECT item_id, list(genre) AS own FROM {sql.FILM_GENRES} GROUP BY ALL)
        USING (item_id)
    WHERE seq_no > n - 50 GROUP BY user_id
"""


def masked_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly mask 20% of each user's latest sequence and return the masked films as labels."""
    latest = sequences.latest_sequences(read_table(spark, data_dir, "train_ratings"))
    return sequences.masked_sequences(latest)


def sample_negatives_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample five unseen films as negatives for each positive user-item pair."""
    return negatives.sample_negatives_uniform(
        read_table(spark, data_dir, "train_ratings"), draws=5
    )


def sample_negatives_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one unseen film per positive pair, weighted by popularity for harder negatives."""
    ratings = read_table(spark, data_dir, "train_ratings")
    return negatives.sample_negatives_popularity(ratings).drop("draw_no")


def labelled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positive and a negative example per seen film.

    Each example has year, genre, director and writer features.
    """
    tables = parquet_tables(spark, data_dir)
    return negatives.labelled_feature_rows(tables["train_ratings"], tables)
