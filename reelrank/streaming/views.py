"""Streaming jobs over the feed's deduplicated views: the rating log, sessions and genre trends."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelrank.analytics.genres import count_rows_per_genre
from reelrank.functions.calendar import SECONDS_PER_DAY, utc_date
from reelrank.functions.numbers import floor_div, share_of_total
from reelrank.operators.interactions import VIEW_KEY, deduplicate_views, all_not_null
from reelrank.operators.sessions import (
    BULK_SESSION_VIEWS,
    SESSION_GAP_SECONDS,
    merge_spans,
    sessionize,
)
from reelrank.sources.model_store import save_table
from reelrank.streaming.feed import FeedJob


class RatingLog(FeedJob):
    """Appends deduplicated views, however late they arrive, and quarantines rows with null keys."""

    def writers(self, feed_df: DataFrame) -> list[DataStreamWriter]:
        views_df = deduplicate_views(feed_df).withColumn(
            "view_date", utc_date(F.col("ts"))
        )
        invalid_df = feed_df.filter(~all_not_null(*VIEW_KEY))
        return [
            self.appended("views", views_df),
            self.appended("quarantine", invalid_df),
        ]

    def read(self) -> DataFrame:
        return self.table(
            "views", "user_id bigint, item_id bigint, ts bigint, view_date date"
        )


class _LateEventFilterJob(FeedJob):
    """Routes rows that arrived more than `max_delay` seconds after their event time to `late`.

    Lateness depends only on the row itself, so the result is independent of micro-batch boundaries.
    Each batch appends a summary of its new views to `summaries`, and `catch_up` saves the merged
    result.
    """

    result_table: str

    def __init__(self, spark: SparkSession, folder: str, max_delay: int):
        super().__init__(spark, folder)
        self.max_delay = max_delay

    @abstractmethod
    def summarize(self, views_df: DataFrame) -> DataFrame: ...

    def writers(self, feed_df: DataFrame) -> list[DataStreamWriter]:
        arrival_seconds_ceil = -floor_div(-F.unix_micros("arrived_at"), 1_000_000)
        is_late = arrival_seconds_ceil - self.max_delay > F.col("ts")
        valid_df = feed_df.filter(all_not_null(*VIEW_KEY))
        summary_writer = self.by_batch(
            "summaries", deduplicate_views(valid_df.filter(~is_late)), self.summarize
        )
        return [summary_writer, self.appended("late", valid_df.filter(is_late))]

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        return save_table(
            super().catch_up(feed_df), f"{self.folder}/{self.result_table}"
        )


class LiveSessions(_LateEventFilterJob):
    """Maintains each user's sessions, including open ones. A delayed view can merge two sessions."""

    result_table = "sessions"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        bulk_views: int = BULK_SESSION_VIEWS,
        max_delay: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, folder, max_delay)
        self.gap_seconds = gap_seconds
        self.bulk_views = bulk_views

    def summarize(self, views_df: DataFrame) -> DataFrame:
        return sessionize(views_df, self.gap_seconds)

    def read(self) -> DataFrame:
        schema = "user_id bigint, start_ts bigint, end_ts bigint, n_views bigint"
        sessions_df = merge_spans(self.table("summaries", schema), self.gap_seconds)
        return sessions_df.withColumn("is_bulk", F.col("n_views") >= self.bulk_views)


class GenreTrends(_LateEventFilterJob):
    """Maintains daily view counts per genre."""

    result_table = "counts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        genres: DataFrame,
        max_delay: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, folder, max_delay)
        self.genres = genres

    def summarize(self, views_df: DataFrame) -> DataFrame:
        return count_rows_per_genre(
            views_df, self.genres, "view_date", utc_date(F.col("ts"))
        )

    def read(self) -> DataFrame:
        batch_counts_df = self.table(
            "summaries", "view_date date, genre string, n_rows bigint"
        )
        daily_counts_df = batch_counts_df.groupBy("view_date", "genre").agg(
            F.sum("n_rows").alias("n_views")
        )
        return daily_counts_df.withColumn(
            "share", share_of_total("n_views", "view_date")
        )
