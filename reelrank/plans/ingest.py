"""Ingest delivered files and validate tables, quarantining invalid records."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import ID_DIGITS, matches_fully, parse_id
from reelrank.operators.interactions import VIEW_KEY
from reelrank.operators.validation import count_failures, find_failing_rows
from reelrank.session import broadcast_if_small
from reelrank.sources.deliveries import FILE_KEY, DelimitedFileTables, read_text_lines
from reelrank.sources.files import publishing
from reelrank.sources.model_store import read_parts, save_table
from reelrank.sources.tables import SCHEMAS, TRAINING_TABLES, Tables, require_tables

RATINGS_FILE = "train_ratings.csv"
ATTRIBUTES_FILE = "item_attributes.json"

# Three numeric fields, each either unquoted with optional spaces or double-quoted with none.
_RATING_LINE_PATTERN = ",".join([f'(?: *+{ID_DIGITS} *+|"{ID_DIGITS}")'] * 3)

# A single flat JSON object with no trailing text, which Spark's parser would silently ignore.
_JSON_OBJECT_PATTERN = r'\s*+\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}\s*+'


def load_delivered_folders(
    source_tables: DelimitedFileTables, folder: str
) -> DataFrame:
    """Save and return a report on the source tables, and quarantine their ragged lines."""
    report = save_table(source_tables.report(), f"{folder}/report")
    save_table(source_tables.ragged_lines(report), f"{folder}/quarantine")
    return report


def _read_batch_lines(
    spark: SparkSession, input_dir: str, file_name: str, line_sep: str | None
) -> DataFrame:
    """Read the non-empty lines of the file named exactly `file_name` in every batch."""
    lines = read_text_lines(spark, input_dir, [file_name], line_sep)
    return lines.filter((F.col("file_name") == file_name) & (F.col("line_text") != ""))


def _parse_rating(line: Column) -> Column:
    parsed = F.from_csv(F.replace(line, F.lit(" ")), SCHEMAS["train_ratings"])
    return F.when(matches_fully(line, _RATING_LINE_PATTERN), parsed)


class RatingIngest:
    """Incrementally ingests rating batches into `log` and `quarantine` tables under `folder`.

    Each load appends one directory to each table, with one partition per new batch.
    """

    _SCHEMAS = {"quarantine": "rejected_line string", "log": SCHEMAS["train_ratings"]}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self, table_name: str) -> DataFrame:
        schema = f"batch_id bigint, {self._SCHEMAS[table_name]}"
        return read_parts(self.spark, f"{self.folder}/{table_name}", schema)

    def load(self, input_dir: str, line_sep: str | None = None) -> None:
        """Append the rating files under `input_dir`, skipping batches already in each table."""
        line = F.col("line_text")
        load_partition = f"load={uuid.uuid4()}"
        lines = _read_batch_lines(self.spark, input_dir, RATINGS_FILE, line_sep)
        parsed = lines.filter(~F.col("is_first")).withColumn("row", _parse_rating(line))
        accepted = parsed.filter("row IS NOT NULL").select("batch_id", "row.*")
        rejected = parsed.filter("row IS NULL").select(
            "batch_id", line.alias("rejected_line")
        )
        for table_name, df in {"quarantine": rejected, "log": accepted}.items():
            loaded_batches = broadcast_if_small(
                self.read(table_name).select("batch_id").distinct()
            )
            new_rows = df.join(loaded_batches, "batch_id", "left_anti")
            with publishing(
                self.spark, f"{self.folder}/{table_name}/{load_partition}"
            ) as staging_dir:
                new_rows.write.partitionBy("batch_id").parquet(staging_dir)

    def outcomes(self) -> DataFrame:
        """Return each ingested line with an `accepted` flag and its parsed values or raw text."""
        accepted = self.read("log").withColumn("accepted", F.lit(True))
        rejected = self.read("quarantine").withColumn("accepted", F.lit(False))
        return accepted.unionByName(rejected, allowMissingColumns=True).select(
            "batch_id", "accepted", *VIEW_KEY, "rejected_line"
        )


def scan_item_attributes(
    spark: SparkSession,
    input_dir: str,
    quarantine_path: str,
    line_sep: str | None = None,
) -> DataFrame:
    """Count `mentions` per (item_id, attribute_id) in the JSON files under `input_dir`.

    Each line must be one object mapping film ids to integer arrays, or the whole line is
    quarantined.
    """
    line = F.col("line_text")
    attribute_map = F.from_json(
        line, "map<string, array<bigint>>", {"allowSingleQuotes": "false"}
    )
    lines = _read_batch_lines(spark, input_dir, ATTRIBUTES_FILE, line_sep)
    parsed = lines.select(
        *FILE_KEY,
        line,
        F.when(matches_fully(line, _JSON_OBJECT_PATTERN), attribute_map).alias("lists"),
    )
    save_table(parsed.filter("lists IS NULL").drop("lists"), quarantine_path)
    return (
        parsed.select(F.explode("lists"))
        .select(
            parse_id(F.col("key")).alias("item_id"),
            F.explode("value").alias("attribute_id"),
        )
        .dropna()
        .groupBy("item_id", "attribute_id")
        .agg(F.count("*").alias("mentions"))
    )


def validate_tables(tables: Tables, quarantine_path: str) -> DataFrame:
    """Raise on a schema mismatch; otherwise quarantine failing rows and count them per check."""
    require_tables(tables, TRAINING_TABLES)
    return count_failures(
        tables, save_table(find_failing_rows(tables), quarantine_path)
    )
