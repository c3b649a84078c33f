"""Line-by-line ingestion of raw text deliveries, so malformed lines are never lost or altered.

A delivery root contains one folder per batch, e.g. `ROOT/3/titles.tsv`. A file may also be a folder
of part files ordered by name, and either level may use Hive-style partition naming, e.g.
`ROOT/batch_id=3/file_name=titles.tsv/part-00000.txt`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.functions.text import split_fields, unquote
from reelrank.session import broadcast_if_small, materialize
from reelrank.sources.delimited import SEPARATORS, require_single_file
from reelrank.sources.files import publishing, url_depth
from reelrank.sources.tables import SchemaError

FILE_KEY = ["batch_id", "file_name"]

# Line terminator used by `write_lines_as_files`. Carriage returns remain part of the line text.
LINE_END = "\n"

_BLOCK_KEY = ["url", "block_start"]
_MAX_BROADCAST_PIECES = 100_000


def write_lines_as_files(lines_df: DataFrame, root: str) -> None:
    """Write (batch_id, file_name, line_no, line_text) rows as text files under `root`.

    Large files are split into consecutive part files, so no single task writes a whole one. If a
    file's line 1 is missing, an empty placeholder is inserted so data is not mistaken for a header.
    """
    first_lines_df = lines_df.groupBy(FILE_KEY).agg(F.min("line_no").alias("line_no"))
    placeholders_df = first_lines_df.filter(F.col("line_no") > 1).withColumns(
        {"line_no": F.lit(1), "line_text": F.lit("")}
    )
    sorted_df = (
        lines_df.unionByName(placeholders_df)
        .orderBy(*FILE_KEY, "line_no")
        .drop("line_no")
    )
    with publishing(lines_df.sparkSession, root) as staging:
        sorted_df.write.partitionBy(*FILE_KEY).text(staging, lineSep=LINE_END)


def _url_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _url_component(url: Column, depth: int, column: str) -> Column:
    """Extract one component of a file URL, stripping any `column=` partition prefix."""
    component = _url_decode(F.split_part(url, F.lit("/"), F.lit(depth)))
    partition_value = _url_decode(F.substr(component, F.lit(len(column) + 2)))
    return F.when(component.startswith(f"{column}="), partition_value).otherwise(
        component
    )


def _pieces(lines_df: DataFrame, root_depth: int) -> DataFrame:
    """Return each input split's file key, and the file's first and header line IDs if in it."""
    url, line_id = F.col("url"), F.col("line_id")
    part_name = F.split_part(url, F.lit("/"), F.lit(root_depth + 3))

    def keep_in_earliest_split(column: str) -> Column:
        split_key = F.struct(_BLOCK_KEY)
        earliest_split = F.min(F.when(F.col(column).isNotNull(), split_key)).over(
            Window.partitionBy(FILE_KEY)
        )
        return F.when(split_key == earliest_split, F.col(column))

    return (
        lines_df.groupBy(_BLOCK_KEY)
        .agg(
            F.min(line_id).alias("first"),
            F.min(F.when(F.col("line_text") != "", line_id)).alias("header"),
        )
        .withColumn(
            "batch_id",
            _url_component(url, root_depth + 1, "batch_id").try_cast("bigint"),
        )
        .withColumn("file_name", _url_component(url, root_depth + 2, "file_name"))
        .withColumn(
            "file_name", F.when(part_name.rlike("^(part-|$)"), F.col("file_name"))
        )
        .withColumns(
            {column: keep_in_earliest_split(column) for column in ("first", "header")}
        )
    )


def read_text_lines(
    spark: SparkSession,
    root: str,
    extensions: Sequence[str],
    line_end: str | None = None,
) -> DataFrame:
    """Read the lines of files with one of the plain ASCII `extensions`, skipping all other files.

    Returns batch_id, file_name, line_text, `is_first` for a file's line 1 and `is_header` for
    its first non-empty line. `line_end` defaults to any of LF, CR and CRLF.
    """

    def matches_any_extension(predicate: Callable[[str], Column]) -> Column:
        return reduce(or_, map(predicate, extensions))

    url = F.col("_metadata.file_path")
    # Line IDs depend on how the scan is partitioned, so materialize them before they are used.
    lines_df = materialize(
        spark.read.text(root, lineSep=line_end, recursiveFileLookup=True)
        .filter(matches_any_extension(url.contains))
        .select(
            url, "_metadata.file_block_start", F.monotonically_increasing_id(), "value"
        )
        .toDF(*_BLOCK_KEY, "line_id", "line_text")
    )
    splits_df = broadcast_if_small(
        _pieces(lines_df, url_depth(spark, root)), _MAX_BROADCAST_PIECES
    )
    is_delivery_file = F.col("batch_id").isNotNull() & matches_any_extension(
        F.col("file_name").endswith
    )
    return lines_df.join(splits_df.filter(is_delivery_file), _BLOCK_KEY).select(
        *FILE_KEY,
        "line_text",
        F.col("line_id").eqNullSafe(F.col("first")).alias("is_first"),
        F.col("line_id").eqNullSafe(F.col("header")).alias("is_header"),
    )


@dataclass(frozen=True)
class DelimitedFileTables:
    """Exposes the CSV and TSV files of every batch under `root` as tables named after their stems.

    A file's first non-empty line is its header. A later line with a different field count is
    ragged: it is excluded from the table and returned by `ragged_lines`.
    """

    spark: SparkSession
    root: str
    line_end: str | None = None

    @cached_property
    def _records(self) -> DataFrame:
        file_name = F.col("file_name")
        line = F.col("line_text")
        fields_per_format = [
            F.when(file_name.endswith(extension), split_fields(line, separator))
            for extension, separator in SEPARATORS.items()
        ]
        return (
            read_text_lines(self.spark, self.root, list(SEPARATORS), self.line_end)
            .filter(~file_name.contains("/") & (line != ""))
            .withColumn("fields", F.coalesce(*fields_per_format))
        )

    def report(self) -> DataFrame:
        """Summarize each file: table name, columns, valid and ragged counts, and name collision."""
        header = F.when(F.col("is_header"), F.col("fields"))
        width_counts_df = (
            self._records.groupBy(
                *FILE_KEY, header.alias("header"), F.size("fields").alias("width")
            )
            .count()
            .withColumn("names", F.max("header").over(Window.partitionBy(FILE_KEY)))
        )
        is_data = F.col("header").isNull()
        has_header_width = F.col("width") == F.size("names")
        file_stats_df = width_counts_df.groupBy(*FILE_KEY, "names").agg(
            F.sum(
                F.when(is_data & has_header_width, F.col("count")).otherwise(0)
            ).alias("n_rows"),
            F.sum(
                F.when(is_data & ~has_header_width, F.col("count")).otherwise(0)
            ).alias("n_ragged"),
        )
        stem = F.left("file_name", F.length("file_name") - 4)
        return file_stats_df.select(
            *FILE_KEY,
            stem.alias("table_name"),
            F.transform("names", unquote).alias("column_names"),
            "n_rows",
            "n_ragged",
            (F.count("*").over(Window.partitionBy("batch_id", stem)) > 1).alias(
                "name_clash"
            ),
        )

    def ragged_lines(self, report_df: DataFrame) -> DataFrame:
        """Return the lines that `report_df` counts as ragged, with their batch ID and file name."""
        widths_df = broadcast_if_small(
            report_df.select(*FILE_KEY, F.size("column_names").alias("width"))
        )
        records_df = self._records.join(widths_df, FILE_KEY)
        return records_df.filter(F.size("fields") != F.col("width")).select(
            *FILE_KEY, "line_text"
        )

    def table(self, batch_id: int, name: str, schema: str | None = None) -> DataFrame:
        """Return a table with string columns named by its header, or `schema` applied by position.

        A field that cannot be cast to its declared type becomes null. A table name that two files
        in the batch share raises `TableNameCollisionError`.
        """
        file_names = [name + extension for extension in SEPARATORS]
        records_df = self._records.filter(
            (F.col("batch_id") == batch_id) & F.col("file_name").isin(file_names)
        ).withColumn("fields", F.transform("fields", unquote))
        headers = dict(
            records_df.filter("is_header").select("file_name", "fields").take(2)
        )
        if not headers:
            raise SchemaError(f"batch {batch_id} has no table {name}")
        header = headers[require_single_file(name, list(headers))]
        columns = [(column, "string") for column in header]
        if schema:
            columns = [
                (field.name, field.dataType) for field in StructType.fromDDL(schema)
            ]
        if len(columns) != len(header):
            raise SchemaError(
                f"table {name} has {len(header)} columns, not {len(columns)}"
            )
        valid_df = records_df.filter(
            ~F.col("is_header") & (F.size("fields") == len(header))
        )
        return valid_df.select(
            [
                F.col("fields")[index].try_cast(data_type).alias(column)
                for index, (column, data_type) in enumerate(columns)
            ]
        )
