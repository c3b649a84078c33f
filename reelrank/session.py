"""Spark session setup and helpers for checkpointing, broadcasting and partitioning."""

import atexit
import gc
import shutil
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs cycle through more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# A table is broadcast only if its measured size is within both limits.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Target number of rows for one task to sort or aggregate in memory.
TASK_ROWS = 500_000

_Result = TypeVar("_Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SETTINGS`, which do not affect query results."""
    builder = SparkSession.builder.appName("reelrank")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def _create_local_folder() -> str:
    """Create a temp folder for local mode. Checkpoints are deleted at exit; outputs are kept."""
    folder = Path(tempfile.mkdtemp(prefix="reelrank-"))

    @atexit.register
    def remove_checkpoints() -> None:
        for checkpoint in folder.glob("*/rdd-*"):
            shutil.rmtree(checkpoint, ignore_errors=True)

    return str(folder)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or _create_local_folder())
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or shared_folder(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and immediately delete the shuffle files in its lineage."""
    checkpointed_df, rdd = materialize(df), df.rdd
    # Spark only cleans dependencies it has already resolved; listing partitions resolves them.
    rdd.getNumPartitions()
    rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def checkpoint_folder(checkpointed_df: DataFrame) -> str:
    """Return the checkpoint path of a DataFrame returned directly by `materialize`."""
    return checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()


def release_unused(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so that Spark deletes unused shuffle files.

    Spark only cleans them up after a GC, which a driver loop that just submits jobs rarely causes.
    """
    gc.collect()
    spark._jvm.System.gc()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, for iterative self-joins. The files are not deleted.

    A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its
    inputs' estimates. With repeated self-joins, the number of digits in the estimate grows
    exponentially until planning takes longer than execution.
    """
    folder = new_work_folder(df.sparkSession, "pass")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate size as 8 bytes per value, including nested ones, plus string and binary lengths."""
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=NumericType()):
            payload_bytes = 8 * F.array_size(value)
        case ArrayType(elementType=element_type):
            zero = F.lit(0).cast("bigint")
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case StructType():
            payload_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case _:
            return F.lit(8)
    return 8 + F.zeroifnull(payload_bytes).cast("bigint")


def estimate_table_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count of `df` and its estimated in-memory size in bytes."""
    df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return tuple(df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())


def is_small(materialized_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    n_rows, n_bytes = estimate_table_size(materialized_df)
    return n_rows <= max_rows and n_bytes <= MAX_BROADCAST_BYTES


def hint_if_small(
    materialized_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to an already materialized DataFrame if it is within the size limits."""
    return (
        F.broadcast(materialized_df)
        if is_small(materialized_df, max_rows)
        else materialized_df
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is within the size limits.

    Spark estimates an aggregate of the ratings to be about as large as its input, and would shuffle
    all the ratings to join it back. Above the limits, the join remains a regular shuffle join.
    """
    return hint_if_small(materialize(df), max_rows)


def _default_partition_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count(spark: SparkSession, n_rows: float) -> int:
    """Return a task count that uses all cores and averages at most `TASK_ROWS` rows per task."""
    return max(spark.sparkContext.defaultParallelism, ceil(n_rows / TASK_ROWS))


def task_count_for(materialized_df: DataFrame) -> int:
    """Return the `task_count` for a DataFrame that is cheap to count."""
    return task_count(materialized_df.sparkSession, materialized_df.count())


def repartition_by_keys(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Hash-partition `df` by `keys` into `tasks` partitions, or return it unchanged if unset.

    Use this before an aggregation or window on the same keys. Spark sizes partitions by compressed
    bytes, which can leave each task holding millions of narrow rows.
    """
    return df.repartition(tasks, *keys) if tasks else df


@contextmanager
def state_partitions(spark: SparkSession, at_least: int) -> Iterator[None]:
    """Use `at_least` or more state store partitions for streams first started in this block.

    A streaming query reads this count only from the session config and keeps it across restarts.
    """
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, max(int(original_value), at_least))
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def repartition_by_user(users: DataFrame) -> DataFrame:
    """Repartition one-row-per-user input across all cores ahead of expensive per-user work.

    Unlike round-robin, hash partitioning by user ID is deterministic across task retries, and lets
    Spark skip the shuffle when the input has just been grouped by user.
    """
    return users.repartition(_default_partition_count(users.sparkSession), "user_id")


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int | None = None
) -> DataFrame:
    """Write `df` to the shared folder bucketed by `key`, so joins and groupings skip a shuffle."""
    spark = df.sparkSession
    table_name = f"reelrank_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(num_buckets or _default_partition_count(spark), max_buckets)
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name, format="parquet", path=new_work_folder(spark, "buckets")
    )
    bucketed_df = spark.table(table_name)
    # The plan retains the bucket spec, and dropping an external table does not delete its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def map_concurrently(
    spark: SparkSession, job: Callable[[str], _Result], names: Collection[str]
) -> dict[str, _Result]:
    """Run `job` concurrently for each name, so that short stages can use otherwise idle cores."""
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run `jobs` concurrently and return their results in order."""
    jobs_by_name = {str(i): job for i, job in enumerate(jobs)}
    return list(
        map_concurrently(
            spark, lambda name: jobs_by_name[name](), jobs_by_name
        ).values()
    )
