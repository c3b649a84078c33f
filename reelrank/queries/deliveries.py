"""Jobs that ingest uploaded files and new interactions, and incrementally update stored tables."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.ingest import (
    RatingIngest,
    load_delivered_folders,
    scan_item_attributes,
)
from reelrank.plans.merges import CooccurrenceCounts, TitleCatalogue, ViewingHistory
from reelrank.queries import sql_parts as sql
from reelrank.session import new_work_folder
from reelrank.sources.deliveries import (
    LINE_END,
    DelimitedFileTables,
    write_lines_as_files,
)
from reelrank.sources.tables import read_table


def _unpack_uploads(spark: SparkSession, data_dir: str, folder: str) -> str:
    write_lines_as_files(
        read_table(spark, data_dir, "upload_lines"), f"{folder}/delivered"
    )
    return f"{folder}/delivered"


def load_input_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each uploaded CSV and TSV file as a table, and report its columns and line counts."""
    folder = out_dir or new_work_folder(spark, "input-folders")
    file_tables = DelimitedFileTables(
        spark, _unpack_uploads(spark, data_dir, folder), LINE_END
    )
    return load_delivered_folders(file_tables, folder)


def ingest_rating_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded rating files into a typed interaction log and quarantine malformed lines."""
    folder = out_dir or new_work_folder(spark, "rating-files")
    ingest = RatingIngest(spark, folder)
    ingest.load(_unpack_uploads(spark, data_dir, folder), LINE_END)
    return ingest.outcomes()


INGEST_RATING_FILES_SQL = """
    WITH lines AS (
        SELECT batch_id, line_text, string_split(line_text, ',') AS fields,
               len(fields) = 3 AND list_bool_and(
                   [regexp_full_match(f, ' *[0-9]{1,18} *|"[0-9]{1,18}"') FOR f IN fields]
               ) AS accepted,
               CASE WHEN accepted THEN [TRY_CAST(trim(f, ' "') AS BIGINT) FOR f IN fields] END AS v
        FROM upload_lines WHERE file_name = 'train_ratings.csv' AND line_no > 1 AND line_text <> ''
    )
    SELECT batch_id, accepted, v[1] AS user_id, v[2] AS item_id, v[3] AS ts,
           CASE WHEN NOT accepted THEN line_text END AS rejected_line
    FROM lines
"""


def item_attribute_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the uploaded film-to-attributes JSON into one row per film and attribute."""
    folder = out_dir or new_work_folder(spark, "item-attributes")
    upload_folder = _unpack_uploads(spark, data_dir, folder)
    return scan_item_attributes(spark, upload_folder, f"{folder}/quarantine", LINE_END)


def merge_title_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded titles into the stored catalogue, keeping the latest valid line per film."""
    catalogue = TitleCatalogue(spark, out_dir or new_work_folder(spark, "titles"))
    catalogue.initialize(read_table(spark, data_dir, "film_titles"))
    catalogue.merge(read_table(spark, data_dir, "upload_lines"))
    return catalogue.read()


MERGE_TITLE_UPDATES_SQL = r"""
    WITH winners AS (
        SELECT CAST(split_part(line_text, chr(9), 1) AS BIGINT) AS item_id, batch_id,
               line_text[strpos(line_text, chr(9)) + 1:] AS field,
               CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END AS fresh
        FROM upload_lines
        WHERE file_name = 'titles.tsv' AND line_no > 1
          AND regexp_full_match(line_text, '[0-9]{1,18}\t([^\t"][^\t]*|"([^"]|"")+")')
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY batch_id DESC, line_no DESC) = 1
    )
    SELECT item_id, coalesce(fresh, t.title) AS title,
           CASE WHEN t.title IS NULL THEN 'inserted' WHEN fresh <> t.title THEN 'updated'
                ELSE 'unchanged' END AS change_type,
           batch_id
    FROM film_titles t FULL JOIN winners USING (item_id)
"""


def merge_new_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the viewing history from the training ratings, then upsert the rating feed."""
    history = ViewingHistory(
        spark, out_dir or new_work_folder(spark, "viewing-history")
    )
    history.initialize(read_table(spark, data_dir, "train_ratings"))
    history.merge(read_table(spark, data_dir, "rating_feed"))
    return history.read()


MERGE_NEW_RATINGS_SQL = """
    SELECT user_id, item_id, min(ts) AS first_ts, max(ts) AS last_ts,
           CASE WHEN count(logged) = 0 THEN 'inserted'
                WHEN min(ts) < min(logged) OR max(ts) > max(logged) THEN 'updated'
                ELSE 'unchanged' END AS change_type
    FROM (SELECT user_id, item_id, ts, ts AS logged FROM train_ratings
          UNION ALL SELECT user_id, item_id, ts, NULL FROM rating_feed)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, item_id
"""


def update_cooccurrence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stored co-occurrence counts from the feed and return pairs whose count increased."""
    counts = CooccurrenceCounts(
        spark, out_dir or new_work_folder(spark, "cooccurrence-counts")
    )
    counts.initialize(read_table(spark, data_dir, "train_ratings"))
    counts.update(read_table(spark, data_dir, "rating_feed"))
    return counts.growth()


UPDATE_COOCCURRENCE_SQL = f"""
    WITH pairs AS (
        SELECT user_id, item_id, bool_or(logged) AS logged
        FROM (SELECT *, true AS logged FROM {sql.SEEN_PAIRS}
              UNION ALL SELECT user_id, item_id, false FROM rating_feed)
        GROUP BY ALL
    )
    SELECT a.item_id AS item_a, b.item_id AS item_b,
           count(*) FILTER (a.logged AND b.logged) AS users_before, count(*) AS users_after
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id <= b.item_id
    GROUP BY ALL HAVING users_after > users_before
"""
