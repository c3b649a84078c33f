"""Tests that splitting a skewed user's rows across partitions does not change results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.operators import skew
from reelrank.operators.interactions import deduplicate_views, user_activity
from reelrank.operators.numbering import decode_ids, encode_ids, with_offset
from reelrank.operators.sequences import sequence_examples
from reelrank.operators.sessions import sessionize, with_session_size
from reelrank.operators.skew import salted_join
from reelrank.operators.timeline import (
    with_lookback_columns,
    number_views,
    time_order_window,
)
from reelrank.queries import catalogue, datasets, examples
from tests.support import (
    assert_rows_equal,
    view_histories_by_user,
    make_ratings_df,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def log(spark, awkward):
    return make_ratings_df(spark, awkward["train_ratings"])


@pytest.mark.parametrize("slice_rows", [1, 40])
def test_view_numbering_is_correct_across_slices(awkward, log, slice_rows):
    expected = [
        (user, seq_no, film, ts, len(views))
        for user, views in view_histories_by_user(awkward["train_ratings"]).items()
        for seq_no, (ts, film) in enumerate(views, 1)
    ]
    assert_rows_equal(number_views(log, slice_rows), expected)


@pytest.mark.parametrize("slice_rows, length", [(1, 50), (40, 50), (40, 3), (5, 1)])
def test_history_lookback_crosses_slice_boundaries(awkward, log, slice_rows, length):
    expected = [
        (user, ts, film, [f for _, f in views[:index][-length:]], min(index, length))
        for user, views in view_histories_by_user(awkward["train_ratings"]).items()
        for index, (ts, film) in enumerate(views)
        if index
    ]
    assert_rows_equal(sequence_examples(log, length, slice_rows), expected)


def test_window_partition_size_is_bounded_for_skewed_user(spark):
    skewed_df = make_ratings_df(spark, [(7, n % 5, 600 * n) for n in range(3_000)])
    numbered_df = with_lookback_columns(
        skewed_df,
        2,
        {"place": F.row_number().over(time_order_window())},
        slice_rows=100,
    )
    assert numbered_df.count() == 3_000
    assert numbered_df.agg(F.max("place")).first()[0] <= 100 + 6 + 2


@pytest.mark.parametrize("per_second", [500, 1_000_000])
def test_view_burst_is_split_across_partitions_and_numbered_correctly(
    spark, per_second
):
    skewed_df = spark.range(1_000_000).selectExpr(
        "7L AS user_id",
        f"3 * (id % {per_second}) AS item_id",
        f"id DIV {per_second} AS ts",
    )
    numbered_df = number_views(
        skewed_df.union(skewed_df.filter("item_id % 1000 = 0")), slice_rows=100_000
    )
    is_correct = F.expr(
        f"seq_no = ts * {per_second} + item_id / 3 + 1 AND n_views = 1000000"
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(is_correct))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats)
        == sum(row[2] for row in partition_stats)
        == 1_000_000
    )
    assert (
        len(partition_stats) > 2 and max(row[1] for row in partition_stats) <= 600_000
    )


@pytest.mark.parametrize(
    "how, size", [("inner", "activity"), ("left", "activity"), ("left", None)]
)
def test_salted_join_matches_unsalted_join(log, how, size):
    activity_df = user_activity(log)
    joined_df = salted_join(
        log, activity_df, "user_id", size, how, hot_rows=20, max_broadcast_rows=0
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        log.join(activity_df, "user_id", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 1_600, numPartitions=16).select(
        F.lit(7).alias("key")
    )
    key_counts_df = spark.createDataFrame([(7, 1_600)], "key int, size int")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(
            duplicates_df,
            key_counts_df,
            "key",
            "size",
            hot_rows=100,
            max_broadcast_rows=0,
        )
        rows_per_partition = Counter(
            collect_sorted_rows(joined_df.select(F.spark_partition_id()))
        )
    assert (
        sum(rows_per_partition.values()) == 1_600
        and max(rows_per_partition.values()) <= 800
    )


@pytest.mark.parametrize(
    "job",
    [
        catalogue.interaction_time_features,
        catalogue.point_in_time_release_features,
        datasets.load_training_dataset,
        examples.labelled_feature_rows,
    ],
)
def test_film_joins_are_salted_when_broadcast_is_disabled(
    spark, awkward_dir, monkeypatch, job
):
    expected = collect_sorted_rows(job(spark, awkward_dir))
    hot_key_counts = []
    monkeypatch.setattr(salted_join, "__defaults__", (None, "inner", 20, 0))
    monkeypatch.setattr(
        skew,
        "broadcast_if_small",
        lambda hot_keys_df: hot_key_counts.append(hot_keys_df.count()) or hot_keys_df,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(job(spark, awkward_dir)) == expected
    assert hot_key_counts and all(hot_key_counts)


def test_gap_equal_to_timeout_does_not_split_session(spark):
    views_df = deduplicate_views(
        make_ratings_df(spark, [(1, 0, ts) for ts in (-1800, 0, 1800, 3601, 3601)])
    )
    assert collect_sorted_rows(sessionize(views_df)) == [
        (1, -1800, 1800, 3),
        (1, 3601, 3601, 1),
    ]
    assert [row[-1] for row in collect_sorted_rows(with_session_size(views_df))] == [
        3,
        3,
        3,
        1,
    ]


def test_offsets_accumulate_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        offsets_df = with_offset(spark.range(500), [F.desc("id")], F.col("id"))
        assert collect_sorted_rows(offsets_df) == [
            (n, sum(range(n + 1, 500))) for n in range(500)
        ]


def test_id_encoding_round_trips_and_drops_padding(spark):
    ratings_df = make_ratings_df(spark, [(user, 1, 1) for user in (5, 0, None, -2, 5)])
    id_mapping_df = encode_ids(ratings_df, "user_id", "idx")
    assert collect_sorted_rows(id_mapping_df) == [(-2, 1), (0, 2), (5, 3)]
    decoded_df = decode_ids(spark.range(3).toDF("idx"), {"idx": id_mapping_df})
    assert collect_sorted_rows(decoded_df) == [(1, -2), (2, 0)]
