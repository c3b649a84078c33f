"""Streaming jobs that bootstrap from the stored log and upsert one compact row per film or user."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.functions.arrays import coalesce_to_empty_array, count_array_elements
from reelrank.operators.ballots import first_places, ordered_lists
from reelrank.operators.interactions import (
    USER_ITEM_KEY,
    drop_null_rows,
    all_not_null,
    user_baskets,
)
from reelrank.operators.ranking import TOP_K, top_k
from reelrank.operators.release import film_rating_times
from reelrank.operators.sequences import (
    MAX_SEQUENCE_LENGTH,
    latest_steps,
    steps_to_sequences,
)
from reelrank.session import repartition_by_keys, state_partitions, task_count
from reelrank.sources.model_store import initialize_table
from reelrank.streaming.extremes import track_first_and_last_rows
from reelrank.streaming.feed import FeedJob


class _UpsertJob(FeedJob):
    """Maintains a table keyed by `key` as an `initial` snapshot plus full-row upserts in `changes`.

    The snapshot is loaded into the state store as a second stream during the first micro-batch. If
    `unpacked` names an array column, it is exploded into one row per element. The resulting row
    count determines the number of tasks.
    """

    key: str
    schema: str
    unpacked: str | None = None

    @abstractmethod
    def changes(self, initial_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        """Return the stream of changed rows."""

    def writers(self, feed_df: DataFrame) -> list[DataStreamWriter]:
        initial_df = self.spark.readStream.schema(self.schema).parquet(
            f"{self.folder}/initial"
        )
        return [
            self.by_batch(
                "changes", self.changes(initial_df, feed_df).select(initial_df.columns)
            )
        ]

    def _tasks(self) -> int:
        initial_df = self.table("initial", self.schema)
        n_rows = (
            count_array_elements(initial_df, self.unpacked)
            if self.unpacked
            else initial_df.count()
        )
        return task_count(self.spark, n_rows)

    def start(self, feed_df: DataFrame, **trigger: object) -> list[StreamingQuery]:
        with state_partitions(self.spark, self._tasks()):
            return super().start(feed_df, **trigger)

    def latest(self) -> DataFrame:
        initial_df = self.table("initial", self.schema).withColumn("batch", F.lit(-1))
        versions_df = initial_df.union(
            self.table("changes", f"{self.schema}, batch bigint")
        )
        versions_df = repartition_by_keys(versions_df, self._tasks(), self.key)
        return top_k(versions_df, 1, [F.desc("batch")], [self.key]).drop(
            "rank", "batch"
        )


class FirstViewTimes(_UpsertJob):
    """Tracks each film's first, second and last view time, and flags films seen only in the feed."""

    key = "item_id"
    schema = "item_id bigint, first_ts bigint, second_ts bigint, last_ts bigint"

    def initialize(self, log_df: DataFrame) -> None:
        initialize_table(
            self.spark, f"{self.folder}/initial", lambda: film_rating_times(log_df)
        )

    def changes(self, initial_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        ts_columns = ["first_ts", "second_ts", "last_ts"]
        initial_times_df = initial_df.select("item_id", F.explode(F.array(ts_columns)))
        times_df = (
            feed_df.select("item_id", "ts")
            .union(initial_times_df)
            .filter(all_not_null("item_id", "ts"))
        )
        ts_exprs = F.get("ts", 0), F.get("ts", 1), F.array_max("ts")
        return track_first_and_last_rows(times_df, "item_id", 2, 1).withColumns(
            dict(zip(ts_columns, ts_exprs))
        )

    def read(self) -> DataFrame:
        existing_films_df = self.table("initial", "item_id bigint").withColumn(
            "is_new", F.lit(False)
        )
        return (
            self.latest()
            .join(existing_films_df, "item_id", "left")
            .fillna({"is_new": True})
        )


class LatestSequences(_UpsertJob):
    """Tracks each user's most recent films, ordered by event time even when views arrive late."""

    key = "user_id"
    schema = "user_id bigint, steps array<struct<ts: bigint, item_id: bigint>>"
    unpacked = "steps"

    def __init__(
        self, spark: SparkSession, folder: str, max_length: int = MAX_SEQUENCE_LENGTH
    ):
        super().__init__(spark, folder)
        self.max_length = max_length

    def initialize(self, log_df: DataFrame) -> None:
        initialize_table(
            self.spark,
            f"{self.folder}/initial",
            lambda: latest_steps(log_df, self.max_length),
        )

    def changes(self, initial_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        views_df = initial_df.select("user_id", F.inline("steps")).unionByName(
            drop_null_rows(feed_df)
        )
        latest_df = track_first_and_last_rows(views_df, "user_id", 0, self.max_length)
        return latest_df.withColumn("steps", F.arrays_zip("ts", "item_id"))

    def read(self) -> DataFrame:
        return steps_to_sequences(self.latest())


def _filter_unseen_entries() -> Column:
    seen_item_ids = coalesce_to_empty_array("item_ids")
    return F.filter(
        "entries", lambda entry: ~F.array_contains(seen_item_ids, entry["item_id"])
    )


class ServedRecommendations(_UpsertJob):
    """Maintains one model's recommendation lists, removing a film as soon as the user watches it.

    Every unseen film in a list is stored, so the top k can be backfilled from lower ranks.
    """

    key = "user_id"
    schema = "model_name string, user_id bigint, entries array<struct<list_rank: int, item_id: bigint>>"
    unpacked = "entries"

    def __init__(self, spark: SparkSession, folder: str, k: int = TOP_K):
        super().__init__(spark, folder)
        self.k = k

    def initialize(
        self, rankings_df: DataFrame, model_name: str, log_df: DataFrame
    ) -> None:
        lists_df = ordered_lists(rankings_df.filter(F.col("model_name") == model_name))
        unseen_df = lists_df.join(user_baskets(log_df), "user_id", "left").withColumn(
            "entries", _filter_unseen_entries()
        )
        initialize_table(
            self.spark, f"{self.folder}/initial", lambda: unseen_df.drop("item_ids")
        )

    def changes(self, initial_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        recommended_df = initial_df.select(
            "user_id", "model_name", F.explode("entries").alias("entry")
        )
        watched_df = feed_df.select(USER_ITEM_KEY).filter(all_not_null(*USER_ITEM_KEY))
        return (
            recommended_df.unionByName(watched_df, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.max("model_name").alias("model_name"),
                F.sort_array(F.collect_set("entry")).alias("entries"),
                F.collect_set("item_id").alias("item_ids"),
            )
            .filter(F.arrays_overlap("entries.item_id", "item_ids"))
            .withColumn("entries", _filter_unseen_entries())
        )

    def read(self) -> DataFrame:
        return first_places(self.latest(), self.k).drop("model_name")
