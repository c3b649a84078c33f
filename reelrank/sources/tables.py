"""Input table schemas, schema validation, and lazy loading of tables from a folder."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.sources.files import list_names

Tables = Mapping[str, DataFrame]

SCHEMAS = {
    "train_ratings": "user_id bigint, item_id bigint, ts bigint",
    "rating_feed": (
        "delivery_id bigint, user_id bigint, item_id bigint, ts bigint, arrived_at timestamp"
    ),
    "heldout_ratings": "user_id bigint, item_id bigint, ts bigint, board string",
    "model_rankings": (
        "user_id bigint, model_name string, list_rank int, item_id bigint, score double"
    ),
    "user_vectors": "user_id bigint, embedding array<float>",
    "film_vectors": "item_id bigint, embedding array<float>",
    "upload_lines": "batch_id bigint, file_name string, line_no bigint, line_text string",
    "film_titles": "item_id bigint, title string",
    "film_years": "item_id bigint, release_year int",
    "film_directors": "item_id bigint, director string",
    "film_writers": "item_id bigint, writer string",
    "film_genres": "item_id bigint, genre string",
}

FILM_TABLES = (
    "film_titles",
    "film_years",
    "film_directors",
    "film_writers",
    "film_genres",
)
TRAINING_TABLES = ("train_ratings", *FILM_TABLES)


class SchemaError(ValueError):
    """Raised when an input is missing a table or column, or has a column of the wrong type."""


class MissingTableError(SchemaError, KeyError):
    """Raised when a requested table does not exist."""


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames that are loaded on first access."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise MissingTableError(f"table {name} is missing")
        if self._tables[name] is None:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `folder/name.parquet`, which may be a single file or a folder of part files."""
    return spark.read.parquet(table_path(folder, name))


def parquet_tables(spark: SparkSession, folder: str) -> Tables:
    """Lazily load every `name.parquet` in `folder`, keyed by table name."""
    file_names = [
        name for name in list_names(spark, folder) if name.endswith(".parquet")
    ]
    names = [name.removesuffix(".parquet") for name in file_names]
    return LazyTables(names, lambda name: read_table(spark, folder, name))


def require_columns(
    actual: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    missing = sorted(set(required) - set(actual))
    if missing:
        raise SchemaError(f"{source_name} lacks {', '.join(missing)}")


def require_tables(tables: Tables, names: Iterable[str]) -> None:
    """Raise `SchemaError` unless each named table exists with its declared columns and types."""
    for name in names:
        if name not in tables:
            raise SchemaError(f"table {name} is missing")
        expected_schema = StructType.fromDDL(SCHEMAS[name])
        actual_types = dict(tables[name].dtypes)
        require_columns(actual_types, expected_schema.names, f"table {name}")
        for field in expected_schema:
            expected_type = field.dataType.simpleString()
            if actual_types[field.name] != expected_type:
                raise SchemaError(
                    f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
                )
