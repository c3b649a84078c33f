"""Persisted tables that are initialized once and then updated incrementally from new batches.

Each table is a plain Parquet folder. A merge joins the table with the batch and writes the result
to a new folder, which then replaces the old one. An interrupted merge therefore leaves the table
unchanged, and merges are idempotent. Every merge rewrites the whole table, so these jobs are best
suited to large, infrequent batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import is_quoted, parse_id, unquote
from reelrank.models.cooccurrence import incremental_pair_counts, pair_counts
from reelrank.operators.interactions import (
    USER_ITEM_KEY,
    drop_null_rows,
    seen_pairs,
    user_baskets,
)
from reelrank.session import materialize
from reelrank.sources.files import find_last_complete
from reelrank.sources.model_store import (
    load_model,
    load_table,
    save_model,
    initialize_table,
    save_table,
)

TITLES_FILE = "titles.tsv"

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_FILM_PAIR_KEY = ["item_a", "item_b"]


def _parse_title_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of title files into item_id and title, with null for invalid fields."""
    fields = F.split("line_text", "\t", 2)
    raw_title = F.get(fields, 1)
    is_unquoted = ~raw_title.startswith('"') & ~raw_title.contains("\t")
    title = F.when(is_unquoted, raw_title).when(
        is_quoted(raw_title), unquote(raw_title)
    )
    is_data_line = (F.col("line_no") > 1) & (F.col("line_text") != "")
    return lines.filter((F.col("file_name") == TITLES_FILE) & is_data_line).withColumns(
        {"item_id": parse_id(F.get(fields, 0)), "title": F.nullif(title, F.lit(""))}
    )


class TitleCatalogue:
    """Film titles, versioned by source batch and line so batches can be merged in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/titles"
        self.quarantine = f"{folder}/quarantine"

    def initialize(self, titles: DataFrame) -> None:
        null_lineage = dict.fromkeys(
            ["batch_id", "line_no"], F.lit(None).cast("bigint")
        )
        rows = titles.select("item_id", "title", F.col("title").alias("original_title"))
        initialize_table(self.spark, self.path, lambda: rows.withColumns(null_lineage))

    def merge(self, lines: DataFrame) -> None:
        """Upsert titles from the title files in `lines`, keeping the latest valid line per film."""
        parsed = _parse_title_lines(lines)
        is_valid = F.col("item_id").isNotNull() & F.col("title").isNotNull()
        rejected = parsed.filter(~is_valid).select("batch_id", "line_no", "line_text")
        if find_last_complete(self.spark, self.quarantine):
            rejected = rejected.union(
                load_table(self.spark, self.quarantine)
            ).distinct()
        save_table(rejected, self.quarantine)

        versioned_title = F.struct("batch_id", "line_no", "title")
        updates = (
            parsed.filter(is_valid)
            .groupBy("item_id")
            .agg(F.max(versioned_title).alias("new"))
        )
        joined = load_table(self.spark, self.path).join(updates, "item_id", "full")
        merged = joined.withColumn("winner", F.greatest("new", versioned_title))
        save_table(merged.select("item_id", "original_title", "winner.*"), self.path)

    def read(self) -> DataFrame:
        """Return item_id, title, change_type relative to the initial catalogue, and batch_id."""
        original = F.col("original_title")
        change_type = F.when(original.isNull(), INSERTED).when(
            original != F.col("title"), UPDATED
        )
        return load_table(self.spark, self.path).select(
            "item_id",
            "title",
            change_type.otherwise(UNCHANGED).alias("change_type"),
            "batch_id",
        )


def _time_ranges(interactions: DataFrame, min_col: str, max_col: str) -> DataFrame:
    return (
        drop_null_rows(interactions)
        .groupBy(USER_ITEM_KEY)
        .agg(F.min("ts").alias(min_col), F.max("ts").alias(max_col))
    )


class ViewingHistory:
    """One row per user and film, with first_ts, last_ts and the row's most recent change_type."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.path = spark, f"{folder}/pairs"

    def initialize(self, interactions: DataFrame) -> None:
        ranges = _time_ranges(interactions, "first_ts", "last_ts")
        initialize_table(
            self.spark,
            self.path,
            lambda: ranges.withColumn("change_type", F.lit(UNCHANGED)),
        )

    def merge(self, interactions: DataFrame) -> None:
        """Upsert `interactions`, extending stored time ranges and inserting new user-item pairs."""
        is_extended = (F.col("earliest") < F.col("first_ts")) | (
            F.col("latest") > F.col("last_ts")
        )
        change_type = F.when(F.col("first_ts").isNull(), INSERTED).when(
            is_extended, UPDATED
        )
        joined = self.read().join(
            _time_ranges(interactions, "earliest", "latest"), USER_ITEM_KEY, "full"
        )
        merged = joined.select(
            *USER_ITEM_KEY,
            F.least("first_ts", "earliest").alias("first_ts"),
            F.greatest("last_ts", "latest").alias("last_ts"),
            change_type.otherwise(F.col("change_type")).alias("change_type"),
        )
        save_table(merged, self.path)

    def read(self) -> DataFrame:
        return load_table(self.spark, self.path)


class CooccurrenceCounts:
    """User counts per film pair, plus the user-item pairs needed to update them incrementally.

    The two tables are replaced together, so an interrupted update cannot leave them out of sync.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/cooccurrence"

    def initialize(self, interactions: DataFrame) -> None:
        if not find_last_complete(self.spark, self.path):
            counts = pair_counts(materialize(user_baskets(interactions))).select(
                "*", "n_users"
            )
            initial_counts = counts.toDF(*_FILM_PAIR_KEY, "users_before", "users_after")
            save_model(
                {"seen": seen_pairs(interactions), "counts": initial_counts}, self.path
            )

    def update(self, interactions: DataFrame) -> None:
        """Store the new user-item pairs in `interactions` and increment the affected counts."""
        stored = load_model(self.spark, self.path)
        new_pairs = materialize(
            seen_pairs(interactions).join(stored["seen"], USER_ITEM_KEY, "left_anti")
        )
        if new_pairs.isEmpty():
            return
        joined = stored["counts"].join(
            incremental_pair_counts(stored["seen"], new_pairs), _FILM_PAIR_KEY, "full"
        )
        counts = joined.select(
            *_FILM_PAIR_KEY,
            F.zeroifnull("users_before").alias("users_before"),
            (F.zeroifnull("users_after") + F.zeroifnull("n_users")).alias(
                "users_after"
            ),
        )
        save_model(
            {"seen": stored["seen"].union(new_pairs), "counts": counts}, self.path
        )

    def growth(self) -> DataFrame:
        """Return the film pairs whose count has increased, with the initial and current counts."""
        return load_model(self.spark, self.path)["counts"].filter(
            "users_after > users_before"
        )

    def read(self) -> DataFrame:
        """Return the current `n_users` for every film pair with item_a <= item_b."""
        counts = load_model(self.spark, self.path)["counts"]
        return counts.select(*_FILM_PAIR_KEY, F.col("users_after").alias("n_users"))

    def seen(self) -> DataFrame:
        """Return the (user_id, item_id) pairs that the current counts were computed from."""
        return load_model(self.spark, self.path)["seen"]
