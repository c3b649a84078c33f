"""Build ordered film sequences for training and scoring sequential models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs
from reelrank.functions.numbers import deterministic_randint, deterministic_uniform
from reelrank.operators.interactions import drop_null_rows
from reelrank.operators.labels import STANDARD_GENRES, genre_lists, label_flags
from reelrank.operators.ranking import top_k
from reelrank.operators.skew import HOT_ROWS, salted_join
from reelrank.operators.timeline import with_lookback_columns, time_order_window
from reelrank.session import repartition_by_keys, materialize, task_count_for

MAX_SEQUENCE_LENGTH = 50


def sequence_examples(
    log: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH, slice_rows: int = HOT_ROWS
) -> DataFrame:
    """Build next-item examples with a history of up to `max_length` preceding films.

    Every view except a user's first is used as a target.
    """
    history = F.collect_list("item_id").over(
        time_order_window().rowsBetween(-max_length, -1)
    )
    examples = with_lookback_columns(
        log, max_length, {"history": history}, slice_rows
    ).select(
        "user_id",
        "ts",
        F.col("item_id").alias("target_id"),
        "history",
        F.size("history").alias("history_length"),
    )
    return examples.filter(F.col("history_length") > 0)


def latest_views(log: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Return each user's latest `max_length` distinct views.

    To handle skewed users, a partial top-k is first taken per salt bucket, one bucket per task.
    """
    num_tasks = task_count_for(log)
    latest_first = [F.desc("ts"), F.desc("item_id")]
    salted = drop_null_rows(log).withColumn(
        "part", deterministic_randint(num_tasks, 0, "ts", "item_id")
    )
    views = repartition_by_keys(salted, num_tasks, "user_id", "part").distinct()
    partial_top_k = top_k(views, max_length, latest_first, by=["user_id", "part"]).drop(
        "part", "rank"
    )
    return top_k(
        repartition_by_keys(partial_top_k, num_tasks, "user_id"),
        max_length,
        latest_first,
    ).drop("rank")


def latest_steps(log: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Collect each user's latest views into `steps`, an array of (ts, item_id), oldest first."""
    steps = collect_sorted_structs("ts", "item_id").alias("steps")
    return latest_views(log, max_length).groupBy("user_id").agg(steps)


def steps_to_sequences(user_steps: DataFrame) -> DataFrame:
    return user_steps.select(
        "user_id",
        F.col("steps.item_id").alias("item_ids"),
        F.size("steps").alias("seq_length"),
        F.array_max("steps.ts").alias("last_ts"),
    )


def latest_sequences(
    log: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return each user's latest `item_ids` (oldest first), with `seq_length` and `last_ts`."""
    return steps_to_sequences(latest_steps(log, max_length))


def pad_sequences(
    sequences: DataFrame, length: int, pad_value: int | None = None
) -> DataFrame:
    """Right-pad `item_ids` to `length` for models that require fixed-length input."""
    padding = F.array_repeat(
        F.lit(pad_value).cast("bigint"), length - F.size("item_ids")
    )
    return sequences.withColumn("item_ids", F.concat("item_ids", padding))


def sequence_features(
    log: DataFrame,
    genres: DataFrame,
    years: DataFrame,
    selected_genres: Sequence[str] = STANDARD_GENRES,
    max_length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the latest sequences with a genre flag string and release year for each position.

    Missing years default to 0. Small film tables are broadcast; larger ones need a shuffle join,
    after which the views are repartitioned by user.
    """
    flag_string = F.concat_ws("", *label_flags(F.col("genres"), selected_genres))
    genre_flags = genre_lists(genres).select("item_id", flag_string.alias("flags"))
    views = latest_views(log, max_length)
    for attributes in (genre_flags, years):
        views = salted_join(views, materialize(attributes), "item_id", how="left")
    views = views.fillna({"flags": "0" * len(selected_genres), "release_year": 0})
    steps = collect_sorted_structs("ts", "item_id", "flags", "release_year").alias(
        "steps"
    )
    return (
        repartition_by_keys(views, task_count_for(log), "user_id")
        .groupBy("user_id")
        .agg(steps)
        .select(
            "user_id",
            F.col("steps.item_id").alias("item_ids"),
            F.col("steps.flags").alias("genre_flags"),
            F.col("steps.release_year").alias("release_years"),
        )
    )


def masked_sequences(
    sequences: DataFrame, mask_prob: float = 0.2, seed: int = 42
) -> DataFrame:
    """Mask each item with probability `mask_prob`, recording the masked positions and ids."""
    positions = F.transform("item_ids", lambda _, index: index + 1)
    masked_positions = F.filter(
        positions, lambda pos: deterministic_uniform(seed, "user_id", pos) < mask_prob
    )
    masked_ids = F.transform(
        "item_ids",
        lambda item_id, index: F.when(
            ~F.array_contains("label_places", index + 1), item_id
        ),
    )
    labels = F.transform("label_places", lambda pos: F.element_at("item_ids", pos))
    return sequences.withColumn("label_places", masked_positions).select(
        "user_id",
        "item_ids",
        masked_ids.alias("masked_ids"),
        "label_places",
        labels.alias("label_ids"),
    )
