"""Test end-to-end runs: configurations, prepared features, comparisons, ensembles and test sets."""

import tomllib
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from reelrank.models.recommenders import make_recommender
from reelrank.plans.experiment import run_experiment
from reelrank.plans.holdout import write_test_sets
from reelrank.sources.tables import read_table
from tests.datasets import make_clustered_tables, write_tables
from tests.support import (
    brute_force_top_k_unseen,
    ordered_films_by_user,
    make_ratings_df,
    mean_recall,
    collect_sorted_rows,
)

CLUSTERED_TABLES = make_clustered_tables()
LAST_FILM_BY_USER = {
    u: {history[-1]}
    for u, history in ordered_films_by_user(CLUSTERED_TABLES["train_ratings"]).items()
    if len(history) > 1
}
ONE_STEP_PARAMS = {"size": 2, "epochs": 1, "steps": 1}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return write_tables(CLUSTERED_TABLES, tmp_path_factory.mktemp("planted"))


@pytest.mark.parametrize("name", ["ease", "ease_neighbours", "admmslim", "transitions"])
def test_count_based_models_predict_next_film(spark, out, name):
    ratings_df = make_ratings_df(spark, CLUSTERED_TABLES["train_ratings"])
    recs_df = run_experiment(make_recommender(name), ratings_df, out).test_lists
    assert mean_recall(collect_sorted_rows(recs_df), LAST_FILM_BY_USER) > 0.8


def dense_reference_recommendations(histories):
    """Yield (model name, recommendations) for the three compared models by scoring every film."""
    films = sorted({film for history in histories.values() for film in history})
    x = np.array(
        [[film in history for film in films] for history in histories.values()], float
    )
    inverse = np.linalg.inv(x.T @ x + 250 * np.eye(len(films)))
    transition_counts = Counter(
        pair for history in histories.values() for pair in pairwise(history)
    )
    scores = {
        "ease": (x - x @ (inverse / inverse.diagonal())).round(9),
        "popularity": [x.sum(axis=0)] * len(histories),
        "transitions": [
            [transition_counts[history[-1], film] for film in films]
            for history in histories.values()
        ],
    }
    for name, score_matrix in scores.items():
        ranked = (
            brute_force_top_k_unseen(u, dict(zip(films, user_scores)), histories[u])
            for u, user_scores in zip(histories, score_matrix)
        )
        yield name, [row for recs in ranked for row in recs]


def test_holdout_contains_last_film_and_uniform_sample_of_earlier_films(spark, out):
    history_lengths = {0: 1, 1: 2, 2: 3, 3: 203, 4: 204} | dict.fromkeys(
        range(5, 1_005), 5
    )
    views = [
        (user, -step, step // 2)
        for user, n in history_lengths.items()
        for step in range(n)
    ]
    ratings_df = make_ratings_df(
        spark, [*views, (2, 0, 99), (2, 7, None), (None, 0, 0)]
    )
    rows = collect_sorted_rows(write_test_sets(ratings_df, out))
    assert sorted((user, film, ts) for user, _, film, ts, *_ in rows) == sorted(views)

    held_out = [row for row in rows if row[4] != "train"]
    split_sizes = Counter((row[0], row[4]) for row in held_out)
    assert split_sizes == {
        (u, split): 1 + (u == 4)
        for u in range(2, 1_005)
        for split in ("public", "private")
    }
    assert [row[:2] for row in held_out if row[5] == "next"] == list(
        history_lengths.items()
    )[2:]
    assert all((row[4] == "train") == (row[5] is None) for row in rows)
    position_counts = Counter((row[1], row[4]) for row in held_out if row[0] >= 5)
    assert all(
        n == pytest.approx(500 if position == 5 else 125, abs=50)
        for (position, _), n in position_counts.items()
    )

    expected_summary = [("private", 1_004, 1_003), ("public", 1_004, 1_003)]
    assert (
        collect_sorted_rows(read_table(spark, out, "summary"))[:2] == expected_summary
    )
    assert read_table(spark, out, "train_ratings").count() == len(views) - len(held_out)
    assert collect_sorted_rows(write_test_sets(ratings_df.repartition(3), out)) == rows
