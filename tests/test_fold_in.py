"""Test fold-in, which solves for user vectors while holding film vectors fixed."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from reelrank.models import blocks
from reelrank.models.learned import examples
from reelrank.models.learned.fold_in import FoldIn
from reelrank.models.recommenders import make_recommender
from reelrank.plans.experiment import fit_whole_log
from reelrank.plans.saved_run import recommend_from_run
from reelrank.queries import recommendations
from reelrank.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    brute_force_top_k_unseen,
    ordered_films_by_user,
    make_ratings_df,
    mean_recall,
    collect_sorted_rows,
    seen_films_by_user,
    read_latest_submission,
    table,
    usable,
)

FILM_VECTORS = (
    np.random.default_rng(0).normal(size=(12, 3)).astype(np.float32).astype(float)
)


@pytest.fixture
def films(spark):
    return table(spark, "film_vectors", enumerate(FILM_VECTORS.tolist()))


def test_fold_in_matches_gradient_descent(spark, films):
    # Each user has exactly one unseen film, so every negative sample is that film.
    views = [
        (user, film, None) for user in range(3) for film in range(12) if film != user
    ]
    views += [views[0], (0, 99, 1), (0, None, 1), (None, 0, 1), (7, 99, 1)]
    views += [(8, film, 1) for film in range(12)]
    actual = collect_sorted_rows(
        FoldIn(l2=2).vectors(make_ratings_df(spark, views), films)
    )
    assert [(user, converged) for user, _, converged in actual] == [
        (0, True),
        (1, True),
        (2, True),
    ]
    for user, embedding, _ in actual:
        pair_diffs = np.delete(FILM_VECTORS, user, axis=0) - FILM_VECTORS[user]
        vector = np.zeros(3)
        for _ in range(2_000):
            vector -= 0.02 * (
                2 * vector - 1 / (1 + np.exp(pair_diffs @ vector)) @ pair_diffs
            )
        assert embedding == pytest.approx(vector, abs=1e-7)


@pytest.mark.parametrize("scale", [0, 1e-3, 1, 300])
def test_solver_converges_across_scales_and_reports_status(scale):
    pair_diffs = np.random.default_rng(1).normal(0.3, 1, (200, 16)) * scale
    assert FoldIn().solve(pair_diffs)[1]
    assert FoldIn(iterations=1).solve(pair_diffs)[1] == (scale == 0)


def test_vectors_are_independent_of_partitioning_and_block_size(
    spark, films, monkeypatch
):
    ratings_df = make_ratings_df(
        spark, [(user, user * step % 12, 0) for user in range(9) for step in range(5)]
    )
    expected = collect_sorted_rows(FoldIn().vectors(ratings_df, films))
    monkeypatch.setattr(blocks, "MAX_BLOCK_ENTRIES", 50)
    monkeypatch.setattr(examples, "MAX_SHARED_NODES", 0)
    assert (
        len(expected) == 9
        and collect_sorted_rows(FoldIn().vectors(ratings_df.repartition(3), films))
        == expected
    )


def test_users_without_vectors_get_top_k_unseen_films(spark, awkward, awkward_dir, out):
    recs_df = recommendations.new_user_submission(spark, awkward_dir, out)
    seen = seen_films_by_user(
        [*awkward["train_ratings"], *(row[1:4] for row in awkward["rating_feed"])]
    )
    film_vectors = usable(awkward["film_vectors"])
    user_vectors = usable(awkward["user_vectors"])
    fold_in_rows = collect_sorted_rows(spark.read.parquet(f"{out}/new_users"))
    expected = []
    eligible_users = {
        user
        for user, history in seen.items()
        if 0 < len(history & set(film_vectors)) < len(film_vectors)
    }
    assert fold_in_rows and {row[0] for row in fold_in_rows} == eligible_users - set(
        user_vectors
    )
    for user, vector, converged in fold_in_rows:
        assert converged
        scores = dict(zip(film_vectors, np.array([*film_vectors.values()]) @ vector))
        expected += brute_force_top_k_unseen(user, scores, seen[user])
    assert_rows_equal(recs_df, expected)
    assert set(read_latest_submission(out)) == eligible_users - set(user_vectors)


def test_empty_tables_have_no_new_users(spark, empty_dir):
    assert recommendations.new_user_submission(spark, empty_dir).collect() == []


def test_saved_run_fold_in_outperforms_popularity_for_new_users(
    spark, larger_dir, tmp_path, out
):
    films_by_user = ordered_films_by_user(
        read_table(spark, larger_dir, "train_ratings").collect()
    )
    new_users = {
        user: films_by_user.pop(user)
        for user in sorted(films_by_user)[::4]
        if len(films_by_user[user]) >= 10
    }
    held_out = {
        user: set(history[-(len(history) // 10) :])
        for user, history in new_users.items()
    }
    observed = {
        user: set(history) - held_out[user] for user, history in new_users.items()
    }
    train_df, new_views_df = (
        make_ratings_df(
            spark,
            (
                (user, film, 0)
                for user, history in histories.items()
                for film in history
            ),
        )
        for histories in (films_by_user, observed)
    )
    fit_whole_log(
        replace(make_recommender("bpr"), epochs=6), train_df, f"{tmp_path}/run"
    )
    recs = recommend_from_run(
        f"{tmp_path}/run", new_views_df, out, fold_in=True
    ).collect()
    popularity = Counter(film for history in films_by_user.values() for film in history)
    baseline_recs = [
        row
        for user, history in observed.items()
        for row in brute_force_top_k_unseen(user, popularity, history)
    ]
    assert len(recs) == 10 * len(new_users)
    assert mean_recall(recs, held_out) > 3 * mean_recall(baseline_recs, held_out)


def test_fold_in_raises_for_unsupported_model():
    with pytest.raises(ValueError, match="cannot fold in"):
        make_recommender("fm").fold_in({}, None)
