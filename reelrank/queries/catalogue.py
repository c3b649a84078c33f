"""Film features: cleaned metadata, estimated release times and features derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalogue, labels, release
from reelrank.operators.interactions import VIEW_KEY, drop_null_rows
from reelrank.operators.splits import TRAIN
from reelrank.plans.experiment import Evaluation
from reelrank.queries import sql_parts as sql
from reelrank.sources.tables import parquet_tables, read_table


def impute_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing release years by extracting the year from the title."""
    tables = parquet_tables(spark, data_dir)
    return catalogue.impute_year(tables["film_titles"], tables["film_years"])


IMPUTE_YEAR_SQL = r"""
    SELECT item_id, coalesce(y.release_year, written) AS release_year,
           CASE WHEN y.release_year IS NOT NULL THEN 'given' WHEN written IS NOT NULL THEN 'title'
                ELSE 'missing' END AS year_source
    FROM (SELECT item_id,
                 TRY_CAST(regexp_extract(title, '(?s).*\(([0-9]{4})([^0-9]|$)', 1) AS INT)
                     AS written
          FROM film_titles)
    LEFT JOIN film_years y USING (item_id)
"""


def fill_missing_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing director and writer ids with the sentinel values that models expect."""
    return catalogue.fill_missing_people(parquet_tables(spark, data_dir))


FILL_MISSING_PEOPLE_SQL = f"""
    SELECT DISTINCT item_id,
           coalesce(d.director_id, -999) AS director_id, coalesce(w.writer_id, -999) AS writer_id,
           coalesce(d.director_id, 0) AS director_token, coalesce(w.writer_id, 0) AS writer_token
    FROM film_titles LEFT JOIN {sql.credits("director")} d USING (item_id)
    LEFT JOIN {sql.credits("writer")} w USING (item_id)
"""


def film_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film, with genres and credits as arrays so that joins do not fan out."""
    return catalogue.film_profiles(parquet_tables(spark, data_dir))


FILM_PROFILES_SQL = f"""
    SELECT item_id, title, release_year,
           list_sort(ARRAY(SELECT genre FROM {sql.FILM_GENRES} g WHERE g.item_id = t.item_id))
               AS genres,
           list_sort(ARRAY(SELECT DISTINCT director_id FROM {sql.credits("director")} d
                           WHERE d.item_id = t.item_id)) AS director_ids,
           list_sort(ARRAY(SELECT DISTINCT writer_id FROM {sql.credits("writer")} w
                           WHERE w.item_id = t.item_id)) AS writer_ids
    FROM film_titles t LEFT JOIN film_years USING (item_id)
"""


def genre_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode genres with zero-based ids, ordered by each genre's lowest item_id."""
    return labels.label_ids(
        read_table(spark, data_dir, "film_genres"), "genre", "item_id"
    )


GENRE_LABEL_IDS_SQL = f"""
    SELECT genre, CAST(row_number() OVER (ORDER BY min(item_id), genre) - 1 AS INT) AS genre_id,
           min(item_id) AS first_item_id
    FROM {sql.FILM_GENRES} GROUP BY genre
"""


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode the standard genres as 0/1 columns, one row per film that has a genre."""
    genres = read_table(spark, data_dir, "film_genres")
    return labels.multi_hot(genres, "item_id", "genre", labels.STANDARD_GENRES)


MULTI_HOT_SQL = "SELECT item_id, {flags} FROM {genres} GROUP BY item_id".format(
    flags=", ".join(
        f"max(if(genre = '{g}', 1, 0)) AS \"{g}\"" for g in labels.STANDARD_GENRES
    ),
    genres=sql.FILM_GENRES,
)


def release_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate release time as a film's first view, or second if the first is before its year."""
    tables = parquet_tables(spark, data_dir)
    films = catalogue.join_attributes(tables["film_titles"], tables["film_years"])
    return release.release_anchor(films, tables["train_ratings"])


RELEASE_ANCHOR_SQL = f"""
    SELECT item_id, release_year, first_ts, second_ts, coalesce(later_rows, 0) AS later_rows,
           coalesce(year({sql.utc_timestamp("first_ts")}) < release_year, false) AS replaced,
           if(replaced, second_ts, first_ts) AS anchor_ts
    FROM film_titles LEFT JOIN {sql.PLAUSIBLE_YEARS} USING (item_id)
    LEFT JOIN {sql.RATING_TIMES} USING (item_id)
"""


def after_first_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the interactions at each film's earliest timestamp, which are often previews."""
    return release.after_first_interaction(read_table(spark, data_dir, "train_ratings"))


AFTER_FIRST_INTERACTION_SQL = """
    SELECT * FROM train_ratings WHERE item_id IS NOT NULL
    QUALIFY ts > min(ts) OVER (PARTITION BY item_id)
"""


def interaction_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the release year's start and end dates, and the time since them, to each interaction."""
    tables = parquet_tables(spark, data_dir)
    return release.time_features(tables["train_ratings"], tables["film_years"])


INTERACTION_TIME_FEATURES_SQL = f"""
    SELECT user_id, item_id, ts, {sql.utc_timestamp()} AS rated_at, release_year,
           make_date(release_year, 1, 1) AS year_start, make_date(release_year, 12, 31) AS year_end,
           CAST(year(rated_at) - release_year AS INT) AS year_diff,
           CAST(floor((ts - epoch(year_end)) / 86400) AS BIGINT) AS days_after_year_end
    FROM train_ratings LEFT JOIN {sql.PLAUSIBLE_YEARS} USING (item_id)
"""


def recent_release_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag interactions that occur within 90 days of the film's first interaction."""
    return release.flag_recent_release(read_table(spark, data_dir, "train_ratings"))


RECENT_RELEASE_FLAG_SQL = f"""
    SELECT user_id, item_id, ts, (ts - first_ts) // 86400 AS days_since_first,
           if(days_since_first <= 90, 1, 0) AS recent_release
    FROM train_ratings LEFT JOIN {sql.RATING_TIMES} USING (item_id)
"""


def point_in_time_release_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the interactions and add release features from the training data as of each row."""
    tables = parquet_tables(spark, data_dir)
    pairs = Evaluation().split_log(drop_null_rows(tables["train_ratings"]))
    history = release.ReleaseHistory(
        pairs.filter(F.col("split") == TRAIN), tables["film_years"]
    )
    return history.as_of(pairs).select(
        *VIEW_KEY, "split", "anchor_ts", release.RECENT_FLAG
    )


POINT_IN_TIME_RELEASE_FEATURES_SQL = f"""
    WITH pairs AS (
        SELECT user_id, item_id, ts, {sql.split_name("greatest(1, n // 10)")} AS split
        FROM {sql.NUMBERED_FIRST_VIEWS}
    ), firsts AS (
        SELECT *, min(ts) FILTER (split = 'train') OVER (PARTITION BY item_id ORDER BY ts) AS first
        FROM pairs
    ), known AS (
        SELECT *, min(ts) FILTER (split = 'train' AND ts > first)
                      OVER (PARTITION BY item_id ORDER BY ts) AS second
        FROM firsts
    )
    SELECT user_id, item_id, ts, split,
           if(year({sql.utc_timestamp("first")}) < release_year, second, first) AS anchor_ts,
           CASE year({sql.utc_timestamp()}) - release_year
               WHEN 0 THEN if((ts - anchor_ts) // 86400 <= 90, 1, 0)
               WHEN 1 THEN if(dayofyear({sql.utc_timestamp()}) <= 90, 1, 0)
               ELSE 0 END AS recent_release
    FROM known LEFT JOIN {sql.PLAUSIBLE_YEARS} USING (item_id)
"""
