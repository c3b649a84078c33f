"""Tests that jobs add partitions as input grows and avoid shuffling unnecessary rows."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reelrank import session
from reelrank.functions.arrow import from_matrix
from reelrank.models import cooccurrence
from reelrank.models.ease import ease_ranker, fit_ease
from reelrank.models.item_weights import score_item_weights
from reelrank.models.retrieval import CatalogueRanker
from reelrank.models.transitions import fit_transitions, recommend_successors
from reelrank.operators import metrics
from reelrank.operators.interactions import user_baskets
from reelrank.operators.timeline import with_lookback_columns
from reelrank.plans.experiment import Evaluation
from reelrank.queries import all_jobs
from reelrank.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    make_ratings_df,
    collect_sorted_rows,
    settings,
    get_reference_sql,
)

NUM_TASKS = 7


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large(spark, sample_dir, monkeypatch):
    """Return a table reader that lowers `TASK_ROWS` so the table needs `NUM_TASKS` tasks."""

    def read(table_name):
        df = read_table(spark, sample_dir, table_name)
        monkeypatch.setattr(session, "TASK_ROWS", df.count() / (NUM_TASKS - 0.5))
        return df

    return read


@pytest.fixture
def checked_shuffles(spark, sample_dir, plan_of):
    """Return a runner that validates a job against its reference SQL.

    The runner returns the `user_shuffle_partition_counts` of the job's plan.
    """

    def run(job_name):
        job = all_jobs()[job_name]
        result_df = job(spark, sample_dir)
        partition_counts = user_shuffle_partition_counts(plan_of(result_df))
        assert_matches_sql(result_df, get_reference_sql(job), sample_dir)
        return partition_counts

    return run


def user_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle whose keys include `user_id`."""
    return [
        int(n)
        for n in re.findall(r"Exchange hashpartitioning\(.*user_id.*, (\d+)\), ", plan)
    ]


def test_user_rows_are_not_exploded_before_successor_join(large, plan_of):
    ratings_df = large("train_ratings")
    transitions_df = session.materialize(fit_transitions(ratings_df))
    plan = plan_of(
        recommend_successors(ratings_df, user_baskets(ratings_df), transitions_df)
    )
    assert "Generate" not in plan[plan.index("Join") :]


def test_split_partitions_scale_with_input_size(large):
    assert (
        Evaluation().split_log(large("train_ratings")).rdd.getNumPartitions()
        == NUM_TASKS
    )


def test_item_weight_scoring_partitions_scale_with_matched_weights(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    weights_df = spark.range(8).selectExpr(
        "id % 2 AS src_item", "id + 2 AS dst_item", "1 AS weight"
    )
    for n_users in (30, 60):
        baskets_df = spark.range(n_users).selectExpr(
            "id AS user_id", "array(0L, 1L) AS item_ids"
        )
        scores_df = score_item_weights(baskets_df, weights_df)
        assert (
            user_shuffle_partition_counts(plan_of(scores_df)) == [n_users // 5]
            and scores_df.count() == 8 * n_users
        )


def test_lookback_partitions_scale_with_input_size(large, plan_of):
    assert user_shuffle_partition_counts(
        plan_of(with_lookback_columns(large("train_ratings"), 1, {}))
    ) == [NUM_TASKS]


def test_session_lengths_partitions_scale_with_input_size(large, checked_shuffles):
    large("train_ratings")
    assert checked_shuffles("session_lengths") == [NUM_TASKS] * 3


def test_session_size_partitions_scale_with_input_size(large, checked_shuffles):
    large("train_ratings")
    assert set(checked_shuffles("bulk_genre_share")) == {NUM_TASKS}


def test_preference_evolution_partitions_scale_with_input_size(
    large, checked_shuffles, monkeypatch
):
    large("train_ratings")
    monkeypatch.setattr("reelrank.analytics.tastes.HOT_ROWS", 7)
    assert checked_shuffles("preference_evolution") == [NUM_TASKS] * 3


def test_blockwise_ease_ranking_sends_one_int_array_per_user(spark, monkeypatch):
    ratings_df = make_ratings_df(
        spark,
        [(user, 2**40 + (user + n) % 9, n) for user in range(6) for n in range(3)],
    )
    model = session.materialize(fit_ease(ratings_df))
    history_df = ratings_df.union(make_ratings_df(spark, [(9, -1, 0)]))
    expected = collect_sorted_rows(ease_ranker(model)(history_df, 4))
    captured_dtypes = []

    class BlockwiseRankerSpy(CatalogueRanker):
        def __init__(self, catalogue, n_bytes):
            super().__init__(catalogue, n_bytes // 3, n_bytes)

        def top_k(self, users, *args, **kwargs):
            captured_dtypes.extend(users.dtypes)
            return super().top_k(users, *args, **kwargs)

    monkeypatch.setattr("reelrank.models.ease.CatalogueRanker", BlockwiseRankerSpy)
    assert collect_sorted_rows(ease_ranker(model)(history_df, 4)) == expected
    assert expected[-4:] == [(9, index + 1, 2**40 + index, 0.0) for index in range(4)]
    assert captured_dtypes == [("user_id", "bigint"), ("seen", "array<int>")]


def test_cooccurrence_counting_uses_bounded_memory():
    baskets = pa.chunked_array(
        [from_matrix(np.arange(100_000).reshape(-1, 50) % 1_000)] * 5
    )
    tracemalloc.start()
    try:
        rows = cooccurrence._compute_shard_rows(
            baskets, baskets, lambda films: films >= 0, None
        )
        n_pairs, (_, peak_bytes) = (
            sum(row.counts.sum() for row in rows),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert n_pairs == 500_000 * 50 and peak_bytes < 500_000 * 32


def test_latest_sequences_partitions_scale_with_input_size(large, checked_shuffles):
    large("train_ratings")
    assert checked_shuffles("latest_sequences") == [NUM_TASKS] * 2


def test_masked_sequences_partitions_scale_with_input_size(
    spark, sample_dir, large, plan_of
):
    job = all_jobs()["masked_sequences"]
    expected = collect_sorted_rows(job(spark, sample_dir))
    large("train_ratings")
    masked_df = job(spark, sample_dir)
    assert (
        user_shuffle_partition_counts(plan_of(masked_df)) == [NUM_TASKS] * 2
        and collect_sorted_rows(masked_df) == expected
    )


def test_sequence_features_partitions_scale_with_input_size(large, checked_shuffles):
    large("train_ratings")
    assert checked_shuffles("sequence_features") == [NUM_TASKS] * 2


@pytest.mark.parametrize("films_are_few", [True, False])
def test_film_attribute_join_preserves_sequence_partition_count(
    spark, large, checked_shuffles, monkeypatch, films_are_few
):
    large("train_ratings")
    monkeypatch.setattr("reelrank.operators.skew.is_small", lambda *_: films_are_few)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_counts = checked_shuffles("sequence_features")
    assert (
        set(partition_counts) == {NUM_TASKS}
        and (len(partition_counts) == 2) == films_are_few
    )


def test_initial_stream_sequences_partitions_scale_with_input_size(
    spark, sample_dir, large, out
):
    large("train_ratings")
    job = all_jobs()["stream_latest_sequences"]
    assert_matches_sql(job(spark, sample_dir, out), get_reference_sql(job), sample_dir)
    assert len(list(Path(out).glob("**/initial/part-*"))) == NUM_TASKS
