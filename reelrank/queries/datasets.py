"""Jobs that validate and profile the input tables and prepare training datasets from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.analytics import summaries
from reelrank.operators.catalogue import join_attributes
from reelrank.operators.interactions import VIEW_KEY
from reelrank.operators.labels import genre_lists
from reelrank.plans.ingest import validate_tables
from reelrank.plans.prepare import prepare_dataset
from reelrank.plans.training_dataset import Fields, load_dataset, select_fields
from reelrank.queries import sql_parts as sql
from reelrank.session import hint_if_small, new_work_folder
from reelrank.sources.atomic import (
    atomic_path,
    scan_atomic,
    type_interaction_columns,
    type_item_columns,
    write_atomic,
)
from reelrank.sources.delimited import write_input_folder
from reelrank.sources.files import publishing
from reelrank.sources.tables import FILM_TABLES, TRAINING_TABLES, parquet_tables


def validate_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count and quarantine the interaction and film rows that fail data quality checks."""
    folder = out_dir or new_work_folder(spark, "validation")
    return validate_tables(parquet_tables(spark, data_dir), f"{folder}/quarantine")


VALIDATE_INPUTS_SQL = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{table}' AS table_name, 'null_value' AS check_name,
                       count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL)
                       AS n_rows FROM {table}
                UNION ALL SELECT '{table}', 'repeated_row',
                       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
                FROM {table}
                UNION ALL SELECT '{table}', 'unknown_film', count(item_id)
                FROM {table} ANTI JOIN film_titles USING (item_id)"""
            for table in TRAINING_TABLES
            if table != "film_titles"
        ),
        *(f"""SELECT 'film_{role}s', 'bad_person_id',
                       count({role}) - (SELECT count(*) FROM {sql.credits(role)})
                FROM film_{role}s""" for role in ("director", "writer")),
        """SELECT 'film_years', 'bad_year', count(*) FROM film_years
           WHERE release_year NOT BETWEEN 1678 AND 2261""",
        f"""SELECT 'train_ratings', 'before_release', count(*)
            FROM train_ratings JOIN {sql.PLAUSIBLE_YEARS} USING (item_id)
            WHERE year({sql.utc_timestamp()}) < release_year""",
    ]
)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input table's shape, plus the log's user count, mean activity and sparsity."""
    return summaries.dataset_summary(parquet_tables(spark, data_dir))


DATASET_SUMMARY_SQL = f"""
    SELECT 'train_ratings' AS table_name, count(*) AS n_rows, 3 AS n_columns,
           count(DISTINCT item_id) AS n_films, count(DISTINCT user_id) AS n_users,
           count(user_id) / nullif(n_users, 0) AS mean_activity,
           1 - (SELECT count(*) FROM {sql.SEEN_PAIRS}) / nullif(n_users * n_films, 0) AS sparsity
    FROM train_ratings
""" + "".join(
    f""" UNION ALL SELECT '{name}', count(*), 2, count(DISTINCT item_id), NULL, NULL, NULL
         FROM {name}"""
    for name in FILM_TABLES
)


def missing_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films missing a year, director, writer or genre, and the interactions affected."""
    return summaries.null_profile(parquet_tables(spark, data_dir))


MISSING_ATTRIBUTE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{attribute}' AS attribute, count(DISTINCT t.item_id) AS films_missing,
               films_missing / (SELECT nullif(count(*), 0) FROM film_titles) AS share_missing,
               count(r.item_id) AS ratings_affected
        FROM film_titles t LEFT JOIN train_ratings r ON t.item_id = r.item_id
        WHERE t.item_id NOT IN (SELECT item_id FROM {table} WHERE {column} IS NOT NULL)"""
    for attribute, (table, column) in summaries.ATTRIBUTES.items()
)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training set with the public and private test sets by size and user overlap."""
    tables = parquet_tables(spark, data_dir)
    test_sets = {
        board: tables["heldout_ratings"].filter(F.col("board") == board)
        for board in ("public", "private")
    }
    return summaries.split_summary({"train": tables["train_ratings"], **test_sets})


SPLIT_SUMMARY_SQL = """
    WITH pairs AS (
        SELECT * FROM (SELECT 'train' AS part, user_id, item_id FROM train_ratings
                       UNION ALL SELECT board, user_id, item_id FROM heldout_ratings
                       WHERE board IN ('public', 'private'))
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    ), users AS (SELECT list(DISTINCT part) AS parts FROM pairs GROUP BY user_id)
    SELECT split, (SELECT count(*) FROM pairs WHERE part = split) AS n_rows,
           (SELECT count(*) FROM users WHERE split IN parts) AS n_users,
           (SELECT count(*) FROM pairs WHERE part = 'train')
               / (SELECT nullif(count(*), 0) FROM pairs WHERE part = split) AS train_ratio,
           (SELECT count(*) FROM users WHERE split IN parts AND 'train' NOT IN parts)
               AS users_not_in_train,
           (SELECT count(*) FROM users WHERE split NOT IN parts AND 'train' IN parts)
               AS train_users_missing,
           (SELECT count(*) FROM users WHERE len(parts) = 3) AS users_in_all
    FROM (VALUES ('train'), ('public'), ('private')) names(split)
"""


def _run_dataset_recipe(
    spark: SparkSession, data_dir: str, folder: str, recipe: str, dataset: str
) -> None:
    write_input_folder(
        parquet_tables(spark, data_dir), TRAINING_TABLES, f"{folder}/input"
    )
    prepare_dataset(spark, recipe, dataset, f"{folder}/input", folder)


def prepare_item_feature_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 'features' dataset and return its items with the genre flags concatenated."""
    folder = out_dir or new_work_folder(spark, "item-features")
    _run_dataset_recipe(spark, data_dir, folder, "item_features", "features")
    items = scan_atomic(spark, atomic_path(folder, "features", "item"), multiline=True)
    id_cols = ["item_id", "director_id", "writer_id"]
    flag_cols = [f"flag_{i}" for i in range(len(items.columns) - len(id_cols) - 1)]
    return items.toDF(*id_cols, *flag_cols, "release_year").select(
        *(F.col(name).cast("bigint") for name in id_cols),
        F.nullif(F.concat_ws("", *flag_cols), F.lit("")).alias("genre_flags"),
        F.col("release_year").cast("int"),
    )


PREPARE_ITEM_FEATURE_DATASET_SQL = f"""
    WITH films AS (
        SELECT item_id, list(genre) AS own,
               (SELECT list_sort(list(DISTINCT genre)) FROM {sql.FILM_GENRES}) AS labels
        FROM {sql.FILM_GENRES} GROUP BY item_id
    )
    SELECT item_id, director_id, writer_id,
           array_to_string([CAST(g IN own AS INT) FOR g IN labels], '') AS genre_flags, release_year
    FROM film_titles LEFT JOIN {sql.credits("director")} USING (item_id)
    LEFT JOIN {sql.credits("writer")} USING (item_id)
    LEFT JOIN films USING (item_id) LEFT JOIN film_years USING (item_id)
"""


def prepare_recent_release_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 'recent' dataset and return its interactions with the recent-release flag."""
    folder = out_dir or new_work_folder(spark, "recent-release")
    _run_dataset_recipe(spark, data_dir, folder, "recent_release", "recent")
    fields = Fields(inter=["user_id", "item_id", "timestamp", "recent_release"])
    interactions = select_fields(spark, folder, "recent", "inter", fields)
    return interactions.withColumn(
        "recent_release", F.col("recent_release").cast("int")
    )


PREPARE_RECENT_RELEASE_DATASET_SQL = f"""
    WITH films AS (
        SELECT item_id, release_year,
               if(year({sql.utc_timestamp("first_ts")}) < release_year, second_ts, first_ts) AS anchor
        FROM film_years JOIN {sql.RATING_TIMES} USING (item_id)
    )
    SELECT user_id, item_id, ts,
           CASE WHEN year({sql.utc_timestamp()}) = release_year AND ts - anchor < 91 * 86400 THEN 1
                WHEN year({sql.utc_timestamp()}) - 1 = release_year AND dayofyear({sql.utc_timestamp()}) <= 90 THEN 1
                ELSE 0 END AS recent_release
    FROM train_ratings LEFT JOIN films USING (item_id)
"""


def prepare_title_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 'titled' dataset and return its films with title tokens, year and credits."""
    folder = out_dir or new_work_folder(spark, "title-features")
    _run_dataset_recipe(spark, data_dir, folder, "title_features", "titled")
    credit_types = dict.fromkeys(["director_id", "writer_id"], "array<bigint>")
    column_types = {
        "item_id": "bigint",
        "title": "array<string>",
        "year": "int",
        **credit_types,
    }
    path = atomic_path(folder, "titled", "item")
    items = scan_atomic(spark, path, list(column_types), column_types, multiline=True)
    return items.toDF(
        "item_id", "title_words", "release_year", "director_ids", "writer_ids"
    )


def _people_sql(role: str) -> str:
    return f"""(SELECT item_id, list_sort(list(DISTINCT {role}_id)) AS {role}_ids
                FROM {sql.credits(role)} GROUP BY item_id)"""


PREPARE_TITLE_DATASET_SQL = rf"""
    WITH titles AS (
        SELECT item_id, lower(regexp_replace(title, '\([0-9]{{4}}[-0-9]*\)', ' ', 'g')) AS undated,
               [n FOR n IN regexp_extract_all(title, '\(([0-9]+)', 1) IF len(n) = 4][-1] AS written
        FROM film_titles
    )
    SELECT item_id, nullif(regexp_extract_all(undated, '[\pL\pM\pN]+'), []) AS title_words,
           coalesce(release_year, CAST(written AS INT)) AS release_year, director_ids, writer_ids
    FROM titles LEFT JOIN film_years USING (item_id)
    LEFT JOIN {_people_sql("director")} USING (item_id)
    LEFT JOIN {_people_sql("writer")} USING (item_id)
"""


def load_training_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and reload atomic files, returning interactions with dense indexes and original ids."""
    folder = out_dir or new_work_folder(spark, "dataset")
    tables = parquet_tables(spark, data_dir)
    genres = genre_lists(tables["film_genres"].filter(F.col("genre") != ""))
    items = join_attributes(tables["film_titles"], genres)
    with publishing(spark, f"{folder}/films") as staging:
        write_atomic(
            type_interaction_columns(tables["train_ratings"]), f"{staging}/films.inter"
        )
        write_atomic(type_item_columns(items), f"{staging}/films.item")
    dataset = load_dataset(
        spark, folder, "films", f"{folder}/ids", Fields(item=["item_id", "genres"])
    )
    return (
        dataset.decoded()
        .join(hint_if_small(dataset.items), "item_idx", "left")
        .select(
            "user_idx",
            "item_idx",
            *VIEW_KEY,
            F.array_join("genres", ",").alias("genres"),
        )
    )


LOAD_TRAINING_DATASET_SQL = f"""
    WITH films AS (
        SELECT item_id, row_number() OVER (ORDER BY item_id) AS item_idx
        FROM (SELECT item_id FROM {sql.NON_NULL_ROWS} UNION SELECT item_id FROM film_titles)
    ), labels AS (
        SELECT item_id, string_agg(genre, ',' ORDER BY genre) AS genres
        FROM {sql.FILM_GENRES} SEMI JOIN film_titles USING (item_id) WHERE genre <> '' GROUP BY ALL
    )
    SELECT dense_rank() OVER (ORDER BY user_id) AS user_idx, item_idx, user_id, item_id, ts, genres
    FROM {sql.NON_NULL_ROWS} JOIN films USING (item_id) LEFT JOIN labels USING (item_id)
"""
