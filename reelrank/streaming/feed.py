"""The streaming source for the feed, and the base class for jobs that consume it."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.sources.files import publishing
from reelrank.sources.model_store import read_parts
from reelrank.sources.tables import SCHEMAS

FEED_SCHEMA = SCHEMAS["rating_feed"]


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in the folder `path`, or the single file at `path`."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob matching only that name.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


class FeedJob(ABC):
    """Base class for jobs that run one query per output table, with checkpoints, under `folder`.

    On restart, Spark replays the unfinished micro-batch from the preceding state with the same
    batch ID, so both sink types provide exactly-once output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, feed_df: DataFrame) -> list[DataStreamWriter]: ...

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )

    def appended(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to the table `name` using Spark's Parquet sink."""
        return (
            self._writer(name, df)
            .format("parquet")
            .option("path", f"{self.folder}/{name}")
        )

    def by_batch(
        self,
        name: str,
        df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataStreamWriter:
        """Publish each micro-batch's new or changed rows, summarized, to `name`/batch=ID."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with publishing(
                self.spark, f"{self.folder}/{name}/batch={batch_id}"
            ) as staging:
                summarize(batch_df).write.parquet(staging)

        return self._writer(name, df).outputMode("update").foreachBatch(write_batch)

    def table(self, name: str, schema: str) -> DataFrame:
        """Read all rows written to the table `name` so far."""
        return read_parts(self.spark, f"{self.folder}/{name}", schema)

    def start(self, feed_df: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the queries on any stream with the feed schema, with a trigger like `processingTime`."""
        writers = self.writers(feed_df)
        return [
            (writer.trigger(**trigger) if trigger else writer).start()
            for writer in writers
        ]

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        queries = self.start(feed_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()
