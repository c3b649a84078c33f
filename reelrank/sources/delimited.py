"""Readers and writers for CSV and TSV files with a header, and for input folders of such files."""

from collections import ChainMap, defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import map_concurrently
from reelrank.sources.files import list_names, publishing
from reelrank.sources.tables import (
    SCHEMAS,
    LazyTables,
    SchemaError,
    Tables,
    parquet_tables,
)

SEPARATORS = {".csv": ",", ".tsv": "\t"}

# Maps each table name to its file name in an input folder.
INPUT_FILES = {
    "train_ratings": "train_ratings.csv",
    "film_titles": "titles.tsv",
    "film_years": "years.tsv",
    "film_directors": "directors.tsv",
    "film_writers": "writers.tsv",
    "film_genres": "genres.tsv",
}

# Escape quotes by doubling them, treat backslashes as literals, and preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With any null marker other than the empty string, Spark reads an empty field as null and a
# quoted empty field as ''. This marker is a Unicode non-character.
_UNUSED_NULL_MARKER = "\uffff"


class TableNameCollisionError(ValueError):
    """Raised when two files in one folder map to the same table name."""


def write_delimited(df: DataFrame, path: str, separator: str) -> None:
    """Write a folder of part files, each with a header. Nulls are written as empty fields."""
    if len({name.lower() for name in df.columns}) == len(df.columns):
        df.write.csv(path, sep=separator, header=True, **_CSV_OPTIONS)
    else:
        _write_with_duplicate_columns(df, path, separator)


def _write_with_duplicate_columns(df: DataFrame, path: str, separator: str) -> None:
    """Write the header as data, since Spark rejects duplicate columns like 'Drama' and 'drama'."""
    options = {"sep": separator, **_CSV_OPTIONS}
    header = F.to_csv(F.struct([F.lit(name) for name in df.columns]), options)
    renamed_df = df.toDF(*(f"field_{index}" for index in range(len(df.columns))))
    # The lower 33 bits of this ID are the row number within the partition.
    is_first_in_partition = F.monotonically_increasing_id() % 2**33 == 0
    line = F.concat_ws(
        "\n", F.when(is_first_in_partition, header), F.to_csv(F.struct("*"), options)
    )
    header_df = df.sparkSession.range(1, numPartitions=1).select(header)
    header_df.union(renamed_df.select(line)).write.option("maxRecordsPerFile", 0).text(
        path
    )


def read_header(spark: SparkSession, path: str, separator: str) -> list[str]:
    """Return the column names exactly as written, without Spark's renaming of duplicates."""
    header_row = spark.read.csv(
        path, sep=separator, multiLine=True, **_CSV_OPTIONS
    ).first()
    return [name or "" for name in header_row or ()]


def scan_delimited(
    spark: SparkSession,
    path: str,
    separator: str,
    schema: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a delimited file, or a folder of part files, with a header.

    `schema` is applied by position, and a malformed line fails the job. Without a schema, column
    names come from the header and types are inferred in an extra pass.
    `multiline` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep=separator,
        header=True,
        inferSchema=schema is None,
        multiLine=multiline,
        mode="FAILFAST",
        nullValue=_UNUSED_NULL_MARKER,
        **_CSV_OPTIONS,
    )


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    return scan_delimited(spark, path, SEPARATORS[".csv"], schema)


def scan_tsv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    return scan_delimited(spark, path, SEPARATORS[".tsv"], schema)


def split_file_name(file_name: str) -> tuple[str, str | None]:
    """Return a file's table name and separator. The separator is None unless it is CSV or TSV."""
    stem, dot, extension = file_name.rpartition(".")
    return stem, SEPARATORS.get(dot + extension)


def require_single_file(table_name: str, file_names: list[str]) -> str:
    if len(file_names) > 1:
        raise TableNameCollisionError(
            f"table {table_name} could be any of {', '.join(sorted(file_names))}"
        )
    return file_names[0]


def load_directory(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, str] | None = None,
    multiline: Iterable[str] = (),
) -> Tables:
    """Lazily load each `.csv` and `.tsv` directly in `folder` as a table named after its stem.

    `schemas` and `multiline` set the `scan_delimited` options per table name. Accessing a table
    name that two files share raises `TableNameCollisionError`.
    """
    schemas, multiline = schemas or {}, set(multiline)
    files_by_table = defaultdict(list)
    for file_name in list_names(spark, folder):
        stem, separator = split_file_name(file_name)
        if separator:
            files_by_table[stem].append(file_name)

    def open_table(name: str) -> DataFrame:
        file_name = require_single_file(name, files_by_table[name])
        path = f"{folder}/{file_name}"
        separator = split_file_name(file_name)[1]
        df = scan_delimited(
            spark, path, separator, schemas.get(name), name in multiline
        )
        if name in schemas and len(read_header(spark, path, separator)) != len(
            df.columns
        ):
            raise SchemaError(f"{file_name} must have the columns {schemas[name]}")
        return df

    return LazyTables(files_by_table, open_table)


def read_input_folder(spark: SparkSession, folder: str) -> Tables:
    """Load the rating log and film tables in `folder`, applying their schemas by position.

    A table with no text file falls back to `NAME.parquet`.
    """
    stems = {
        name: split_file_name(file_name)[0] for name, file_name in INPUT_FILES.items()
    }
    tables_by_stem = load_directory(
        spark,
        folder,
        schemas={stem: SCHEMAS[name] for name, stem in stems.items()},
        multiline=[stem for name, stem in stems.items() if name != "train_ratings"],
    )
    available_names = [name for name, stem in stems.items() if stem in tables_by_stem]
    text_tables = LazyTables(available_names, lambda name: tables_by_stem[stems[name]])
    return ChainMap(text_tables, parquet_tables(spark, folder))


def write_input_folder(tables: Tables, names: Iterable[str], folder: str) -> None:
    """Export the named tables in the layout that `read_input_folder` expects."""
    tables_by_file = {INPUT_FILES[name]: tables[name] for name in names}
    spark = next(iter(tables_by_file.values())).sparkSession
    with publishing(spark, folder) as staging:

        def write_file(file_name: str) -> None:
            _, separator = split_file_name(file_name)
            write_delimited(
                tables_by_file[file_name], f"{staging}/{file_name}", separator
            )

        map_concurrently(spark, write_file, list(tables_by_file))
