"""Tests for ensemble voting and ranking metrics on inputs small enough to verify by hand."""

import pytest
from reelrank.operators.metrics import evaluate, select_best
from reelrank.operators.ranking import flatten_recommendations, union_recommendations
from tests.support import assert_rows_equal, make_ratings_df, collect_sorted_rows, table


def make_ranked_df(spark, item_ids, scores=None):
    schema = "user_id bigint, item_ids array<bigint>, scores array<double>"
    return flatten_recommendations(
        spark.createDataFrame([(1, item_ids, scores)], schema)
    )


@pytest.fixture(scope="module")
def rankings(spark):
    rankings_by_model = {
        "a": make_ranked_df(spark, [10, 20, 30], [1.5e308, 0.0, -1.5e308]),
        "b": make_ranked_df(spark, [20, 40, 10], [0.1, 0.1, 0.1]),
    }
    return union_recommendations(rankings_by_model)


def test_metrics_score_user_without_recommendations_as_zero(spark):
    heldout_df = make_ratings_df(
        spark, [(1, film, 0) for film in (10, 10, 30, 50, 60)] + [(2, 10, None)]
    )
    metrics_df = evaluate(make_ranked_df(spark, [20, 10, 40, 30]), heldout_df, k=3)
    assert_rows_equal(metrics_df, [(2, 1 / 8, 1 / 6, 1 / 6, 1 / 4)])


@pytest.mark.parametrize(
    "scores, tried, chosen",
    [
        ([1, 2, 2, 1, 9], 4, 1),
        ([3, 1, 4, 1, 5], 5, 4),
        ([0, 0, 0, 0], 3, 0),
        ([7], 1, 0),
    ],
)
def test_early_stopping(spark, scores, tried, chosen):
    trials_df = spark.createDataFrame(list(enumerate(scores)), "turn int, score int")
    expected = [(trial, scores[trial], trial == chosen) for trial in range(tried)]
    assert (
        collect_sorted_rows(select_best(trials_df, "turn", "score", patience=2))
        == expected
    )
