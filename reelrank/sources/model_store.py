"""Storage for models and reports as atomically published Parquet tables."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from reelrank.session import map_concurrently
from reelrank.sources.files import (
    exists,
    find_last_complete,
    list_names,
    publishing,
    read_text,
    write_text,
)
from reelrank.sources.tables import LazyTables, Tables

_CONFIG_FILE = "_config.json"


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Publish `rows` at `path`, replacing any existing table, and return the stored copy."""
    with publishing(rows.sparkSession, path) as staging:
        rows.write.parquet(staging)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def initialize_table(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> None:
    """Publish a table's initial contents, unless a complete version already exists."""
    if not find_last_complete(spark, path):
        save_table(build_df(), path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the last complete `save_table` output, or raise `FileNotFoundError` if there is none."""
    return spark.read.parquet(_require_last_complete(spark, path))


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` columns of all part files under `path`, or no rows if it does not exist."""
    struct_type = StructType.fromDDL(schema)
    if not exists(spark, path):
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.read.schema(struct_type).parquet(path).select(struct_type.names)


def write_observed(rows: DataFrame, path: str, *aggregates: Column) -> list:
    """Write `rows` and return the values of `aggregates`, computed in the same pass."""
    observation = Observation()
    metric_names = [f"value_{index}" for index in range(len(aggregates))]
    metrics = (
        aggregate.alias(name) for aggregate, name in zip(aggregates, metric_names)
    )
    rows.observe(observation, *metrics).write.parquet(path)
    return [observation.get.get(name) for name in metric_names]


def write_tables(tables: Tables, folder: str) -> None:
    """Write the named tables into `folder` concurrently."""
    spark = next(iter(tables.values())).sparkSession
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
    )


def save_model(
    tables: Tables, folder: str, config: Mapping[str, object] | None = None
) -> None:
    """Atomically publish a model's named tables together with its optional `config`."""
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, folder) as staging:
        write_tables(tables, staging)
        if config:
            write_text(spark, f"{staging}/{_CONFIG_FILE}", json.dumps(config))


def _require_last_complete(spark: SparkSession, path: str) -> str:
    if not (saved_path := find_last_complete(spark, path)):
        raise FileNotFoundError(f"nothing complete is saved in {path}")
    return saved_path


def load_model(spark: SparkSession, folder: str) -> Tables:
    """Load the last complete `save_model` output, or raise `FileNotFoundError` if there is none."""
    saved_path = _require_last_complete(spark, folder)
    table_names = [
        name for name in list_names(spark, saved_path) if not name.startswith("_")
    ]
    return LazyTables(
        table_names, lambda name: spark.read.parquet(f"{saved_path}/{name}")
    )


def load_config(spark: SparkSession, folder: str) -> dict:
    """Load the last complete model's configuration, or raise `FileNotFoundError` if it has none."""
    if not exists(
        spark, path := f"{_require_last_complete(spark, folder)}/{_CONFIG_FILE}"
    ):
        raise FileNotFoundError(f"the model in {folder} has no configuration")
    return json.loads(read_text(spark, path))
