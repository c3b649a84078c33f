"""Test that query plans retain the properties needed to scale to large datasets."""

import re

import pytest

from reelrank.operators.ranking import top_k_per_user
from reelrank.queries import behaviour, catalogue, examples
from reelrank.session import (
    broadcast_if_small,
    is_small,
    materialize,
    shared_folder,
    materialize_as_parquet,
    new_work_folder,
)
from tests.support import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_top_k_applies_window_group_limit_before_shuffle(spark, plan_of):
    scores_df = spark.range(99).selectExpr(
        "id % 2 AS user_id", "id AS item_id", "-id AS score"
    )
    plan = plan_of(top_k_per_user(scores_df))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (catalogue.recent_release_flag, 0),
        (catalogue.interaction_time_features, 0),
        (examples.filter_users_by_activity, 0),
        (examples.sample_negatives_uniform, 1),
        (examples.sequence_examples, 1),
        (examples.split_by_ratio, 1),
        (behaviour.user_activity_histogram, 2),
    ],
)
def test_final_plan_has_expected_shuffle_count(
    spark, sample_dir, plan_of, job, shuffles
):
    assert (
        plan_of(job(spark, sample_dir)).count("Exchange hashpartitioning") == shuffles
    )


def test_broadcasts_only_tables_within_row_limit(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        within_limit_plan, over_limit_plan = (
            plan_of(
                spark.range(9).join(broadcast_if_small(spark.range(5), limit), "id")
            )
            for limit in (5, 4)
        )
    assert (
        "BroadcastHashJoin" in within_limit_plan and "Broadcast" not in over_limit_plan
    )


def test_is_small_accounts_for_array_size(spark):
    def make_array_df(length):
        return spark.range(70).selectExpr(
            f"array_repeat(struct(repeat('x', 1000)), {length})"
        )

    assert is_small(make_array_df(10)) and not is_small(make_array_df(1_000))


def test_work_folders_are_unique_and_under_shared_root(spark):
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    assert root in shared_folder(spark) and new_work_folder(spark, "x").startswith(root)
    assert new_work_folder(spark, "x") != new_work_folder(spark, "x")
    assert materialize(spark.range(3)).count() == 3


def test_size_estimates_do_not_compound_across_iterations(spark, plan_of):
    df = spark.range(3)
    for _ in range(6):
        df = materialize_as_parquet(df.join(df, "id").join(df, "id"))
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B", plan_of(df, "cost"))
    assert sorted(row.id for row in df.collect()) == [0, 1, 2]
