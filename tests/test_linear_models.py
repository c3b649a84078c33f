"""Test co-occurrence counts and linear autoencoders against dense NumPy references."""

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest

from reelrank.models import blocks, cholesky, cooccurrence, ease
from reelrank.models.ease import fit_ease, fit_ease_from_counts
from reelrank.models.item_weights import weights_ranker
from reelrank.models.neighbourhood import (
    fit_admm_slim,
    fit_ease_neighbours,
    neighbour_pair_counts,
)
from reelrank.models.transitions import fit_transitions, recommend_from_latest
from reelrank.operators.interactions import user_baskets
from reelrank.plans.saved_run import load_run
from reelrank.queries import recommendations
from reelrank.session import materialize
from tests.support import (
    assert_rows_equal,
    brute_force_top_k_unseen,
    make_ratings_df,
    collect_sorted_rows,
    seen_films_by_user,
    settings,
    read_latest_submission,
)


@dataclass
class DenseReference:
    seen: dict

    def __post_init__(self):
        self.films = sorted(set().union(*self.seen.values()))
        self.x = np.array(
            [[f in history for f in self.films] for history in self.seen.values()],
            float,
        )
        self.gram = self.x.T @ self.x

    def neighbours(self, target, k):
        order = np.argsort(-self.gram[target], kind="stable")
        return [
            other for other in order if other != target and self.gram[target, other]
        ][:k]

    def ease(self, l2):
        inverse = np.linalg.inv(self.gram + l2 * np.eye(len(self.films)))
        return np.eye(len(self.films)) - inverse / inverse.diagonal()


@pytest.fixture(scope="module")
def rows(awkward):
    return [*awkward["train_ratings"], (8_000, 12_345, 0)]


@pytest.fixture(scope="module")
def dense(rows):
    return DenseReference(seen_films_by_user(rows))


@pytest.fixture(scope="module")
def baskets(spark, rows):
    return materialize(user_baskets(make_ratings_df(spark, rows)))


@pytest.mark.parametrize(
    "chunk_pairs, held_counts", [(10**6, 10**6), (450, 10**6), (10, 10**6), (60, 99)]
)
@pytest.mark.parametrize("neighbours", [None, 4])
def test_counts_do_not_depend_on_sharding(
    spark, baskets, dense, monkeypatch, chunk_pairs, held_counts, neighbours
):
    monkeypatch.setattr(cooccurrence, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(cooccurrence, "MAX_HELD_COUNTS", held_counts)
    expected = []
    for source, counts in enumerate(dense.gram.astype(int)):
        dst_indices = (
            dense.neighbours(source, neighbours) if neighbours else counts.nonzero()[0]
        )
        films = [dense.films[index] for index in dst_indices]
        expected.append(
            (dense.films[source], counts[source], films, counts[dst_indices].tolist())
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_rows_equal(
            cooccurrence.cooccurrence_rows(baskets, neighbours, chunk_pairs), expected
        )


@pytest.mark.parametrize(
    "chunk_pairs, held_counts", [(10**6, 10**6), (60, 10**6), (450, 40)]
)
def test_masked_product_returns_exactly_the_mask_entries(
    spark, baskets, dense, monkeypatch, chunk_pairs, held_counts
):
    monkeypatch.setattr(cooccurrence, "MAX_HELD_COUNTS", held_counts)
    expected = []
    for source, counts in list(enumerate(dense.gram.astype(int)))[::2]:
        dst_indices = sorted([source, *dense.neighbours(source, 30)[::7]])
        films = [dense.films[index] for index in dst_indices]
        expected.append(
            (dense.films[source], counts[source], films, counts[dst_indices].tolist())
        )
    mask_df = spark.createDataFrame(
        [row[::2] for row in expected], ["src_item", "dst_items"]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_rows_equal(
            cooccurrence.cooccurrence_rows(baskets, None, chunk_pairs, mask_df),
            expected,
        )


def test_only_pairs_that_share_a_neighbourhood_are_counted(baskets, dense):
    neighbours_df = materialize(cooccurrence.cooccurrence_rows(baskets, 3))
    pair_counts_df = cooccurrence.explode_cooccurrence_rows(
        neighbour_pair_counts(baskets, neighbours_df)
    )
    neighbourhoods = [dense.neighbours(target, 3) for target in range(len(dense.films))]
    pairs = {
        (a, b) for neighbours in neighbourhoods for a in neighbours for b in neighbours
    }
    assert len(pairs) < np.count_nonzero(dense.gram) / 10
    expected = [
        (dense.films[a], dense.films[b], int(dense.gram[a, b])) for a, b in pairs
    ]
    assert_rows_equal(
        pair_counts_df.select("src_item", "dst_item", "shared_users"), expected
    )


def test_viewer_sampling_approximates_counts_for_popular_films(spark):
    rng = random.Random(3)
    rows = [
        (u, f, 0)
        for u in range(3_000)
        for f in range(40)
        if rng.random() < 0.8 - f / 60
    ]
    rows += [(0, 99, None), (None, 1, 0), (1, None, 0)]
    dense = DenseReference(seen_films_by_user(rows))
    actual = collect_sorted_rows(
        cooccurrence.approx_item_neighbours(
            make_ratings_df(spark, rows), 10, viewers=300
        )
    )
    index_of = dense.films.index
    exact_counts = np.array(
        [
            dense.gram[index_of(source), index_of(other)]
            for source, _, other, _ in actual
        ]
    )
    estimates = np.array([row[3] for row in actual])
    optimal_total = sum(
        counts[dense.neighbours(n, 10)].sum() for n, counts in enumerate(dense.gram)
    )
    assert [row[:2] for row in actual] == [
        (f, rank) for f in dense.films for rank in range(1, 11)
    ]
    assert exact_counts.sum() >= 0.98 * optimal_total
    assert 0 < np.abs(estimates / exact_counts - 1).max() < 0.2
    assert list(estimates[-10:]) == [1.0] * 10


@pytest.mark.parametrize("tile_side", [100, 21, 9])
def test_tiled_ease_matches_closed_form(spark, rows, dense, tile_side):
    model = collect_sorted_rows(
        fit_ease(make_ratings_df(spark, rows), l2=5.0, max_tile_side=tile_side)
    )
    assert [row[:2] for row in model] == [
        (film, index) for index, film in enumerate(dense.films)
    ]
    weights = [np.frombuffer(row[2], "<f8") for row in model]
    np.testing.assert_allclose(weights, dense.ease(5.0).T, atol=1e-12)


def test_cholesky_factor_and_inverse_tiles_are_materialized_once(spark, monkeypatch):
    noise = np.random.default_rng(0).normal(size=(210, 210))
    matrix = noise @ noise.T + np.eye(210)
    materialized_tiles = []
    grid = matrix.reshape(3, 70, 3, 70).swapaxes(1, 2)
    tiles = cholesky.tiles_to_table(
        (a, b, grid[a, b]) for a in range(3) for b in range(a, 3)
    )

    def record_and_materialize(panel_df):
        materialized_tiles.extend(collect_sorted_rows(panel_df.select("row", "col")))
        return materialize(panel_df)

    monkeypatch.setattr(cholesky, "materialize", record_and_materialize)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        panels = cholesky.factorize(spark.createDataFrame(tiles), 3).toArrow()
    assert materialized_tiles == [(row, col) for row in range(3) for col in range(3)]
    lower = np.linalg.cholesky(matrix)
    for row, col, tile in cholesky.table_to_tiles(panels):
        expected_matrix = lower.T if col > row else np.linalg.inv(lower)
        np.testing.assert_allclose(
            tile, expected_matrix.reshape(3, 70, 3, 70)[row, :, col], atol=1e-10
        )


def test_ease_submission(spark, awkward, awkward_dir, out):
    dense = DenseReference(seen_films_by_user(awkward["train_ratings"]))
    scores = (dense.x @ dense.ease(250.0)).round(9)
    recs_by_user = {
        user: brute_force_top_k_unseen(user, dict(zip(dense.films, user_scores)), films)
        for (user, films), user_scores in zip(dense.seen.items(), scores)
    }
    assert_rows_equal(
        recommendations.ease_submission(spark, awkward_dir, out),
        sum(recs_by_user.values(), []),
    )
    assert read_latest_submission(out) == {
        user: [row[2] for row in recs] for user, recs in recs_by_user.items() if recs
    }


def test_ease_from_stored_counts_matches_closed_form(baskets, dense):
    counts_df = materialize(cooccurrence.pair_counts(baskets))
    model = collect_sorted_rows(
        fit_ease_from_counts(counts_df, l2=5.0, max_tile_side=21)
    )
    assert [row[:2] for row in model] == [
        (film, index) for index, film in enumerate(dense.films)
    ]
    weights = [np.frombuffer(row[2], "<f8") for row in model]
    np.testing.assert_allclose(weights, dense.ease(5.0).T, atol=1e-12)


def test_ease_refresh_matches_full_refit_and_reuses_saved_state(
    spark, awkward, awkward_dir, empty_dir, out
):
    dense = DenseReference(
        seen_films_by_user(
            [*awkward["train_ratings"], *(r[1:4] for r in awkward["rating_feed"])]
        )
    )
    expected = []
    for (user, films), user_scores in zip(
        dense.seen.items(), (dense.x @ dense.ease(250.0)).round(9)
    ):
        expected += brute_force_top_k_unseen(
            user, dict(zip(dense.films, user_scores)), films
        )
    for data_dir in (awkward_dir, empty_dir):
        assert_rows_equal(
            recommendations.refresh_ease_submission(spark, data_dir, out), expected
        )
    assert load_run(spark, out)[0] == "ease"
    assert recommendations.refresh_ease_submission(spark, empty_dir).collect() == []


def test_ease_scores_accumulate_across_sparse_product_chunks(monkeypatch):
    monkeypatch.setattr(blocks, "_PAIRS_AT_ONCE", 3)
    weights = np.random.default_rng(0).normal(size=(4, 9))
    seen = [[], [8, 0, 3, 5, 1], [2], [], list(range(9)), []]
    score = ease._make_weight_sum_scorer(
        pa.table({"weights": [row.tobytes() for row in weights]})
    )
    users = pa.record_batch({"positions": seen})
    np.testing.assert_allclose(
        score(users), [weights[:, positions].sum(axis=1) for positions in seen]
    )
    assert score(users[:1]).tolist() == [[0.0] * 4]


def iter_neighbour_regressions(dense, neighbours):
    for target, film in enumerate(dense.films):
        if indices := dense.neighbours(target, neighbours):
            keys = [(film, dense.films[index]) for index in indices]
            yield keys, dense.gram[np.ix_(indices, indices)], dense.gram[
                indices, target
            ]


@pytest.mark.parametrize("neighbours", [6, 100])
def test_neighbour_weights_match_per_film_ridge_solution(baskets, dense, neighbours):
    expected = [
        (*key, float(weight))
        for keys, gram, target_counts in iter_neighbour_regressions(dense, neighbours)
        for key, weight in zip(
            keys, np.linalg.solve(gram + 5 * np.eye(len(keys)), target_counts)
        )
    ]
    assert_rows_equal(fit_ease_neighbours(baskets, 5.0, neighbours), expected)


def test_admm_slim_weights_match_coordinate_descent(baskets, dense):
    l1, l2, expected = 3.0, 10.0, []
    for keys, gram, target_counts in iter_neighbour_regressions(dense, 12):
        weights = np.zeros(len(keys))
        for index in list(range(len(keys))) * 300:
            gradient = (
                gram[index] @ weights + l2 * weights[index] - target_counts[index] + l1
            )
            weights[index] = max(
                0.0, weights[index] - gradient / (gram[index, index] + l2)
            )
        expected += [(*key, float(weight), True) for key, weight in zip(keys, weights)]
    assert 0 < sum(row[2] == 0 for row in expected) < len(expected)
    assert_rows_equal(fit_admm_slim(baskets, l1, l2, neighbours=12), expected)
    early_stopped_df = fit_admm_slim(baskets, l1, l2, neighbours=12, iterations=2)
    assert not early_stopped_df.filter("NOT converged").isEmpty()


def test_sparse_linear_jobs_write_convergence_report_and_submission(
    spark, awkward, awkward_dir, out
):
    weights = collect_sorted_rows(
        recommendations.sparse_linear_weights(spark, awkward_dir, out)
    )
    assert collect_sorted_rows(spark.read.parquet(f"{out}/unconverged")) == []
    ridge_weights = collect_sorted_rows(
        recommendations.ease_neighbour_weights(spark, awkward_dir)
    )
    assert [row[:2] for row in ridge_weights] == [row[:2] for row in weights]
    seen = seen_films_by_user(awkward["train_ratings"])
    recs = collect_sorted_rows(
        recommendations.sparse_linear_submission(spark, awkward_dir, out)
    )
    assert sum(map(len, read_latest_submission(out).values())) == len(recs) > 0
    for user, _, film, score in recs:
        assert film not in seen[user]
        contributions = [
            weight for dst, src, weight in weights if dst == film and src in seen[user]
        ]
        assert score == pytest.approx(sum(contributions))


@pytest.mark.parametrize("max_broadcast_rows", [10**6, 0])
def test_broadcast_and_joined_weights_produce_same_scores(
    spark, baskets, dense, max_broadcast_rows
):
    rng = random.Random(4)
    edges = [
        (i, j, rng.randint(-2, 3))
        for i in dense.films[2:]
        for j in rng.sample(dense.films, 2)
    ]
    expected = []
    for user, films in dense.seen.items():
        contributions = [(j, weight) for i, j, weight in edges if i in films]
        scores = {
            film: sum(w for j, w in contributions if j == film)
            for film, _ in contributions
        }
        expected += brute_force_top_k_unseen(user, scores, films)
    weights_df = spark.createDataFrame(
        edges, "src_item bigint, dst_item bigint, weight bigint"
    )
    assert_rows_equal(
        weights_ranker(weights_df, max_broadcast_rows)(baskets, 10), expected
    )


def test_transitions_can_skip_views(spark):
    ratings_df = make_ratings_df(
        spark, [(1, film, ts) for ts, film in enumerate([10, 20, 20, 30])]
    )
    assert collect_sorted_rows(fit_transitions(ratings_df, max_gap=2)) == [
        (10, 20, 2, 1),
        (20, 30, 2, 1),
    ]


def test_transition_scores_are_summed_over_last_n_films(spark):
    histories = {1: [10, 30], 2: [20, 30], 3: [20, 40], 4: [10, 50], 9: [50, 10, 20]}
    ratings_df = make_ratings_df(
        spark,
        [(u, f, ts) for u, films in histories.items() for ts, f in enumerate(films)],
    )
    recs_df = recommend_from_latest(ratings_df, fit_transitions(ratings_df), last_n=2)
    assert collect_sorted_rows(recs_df.filter("user_id = 9")) == [
        (9, 1, 30, 2),
        (9, 2, 40, 1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        recommendations.ease_submission,
        recommendations.ease_neighbour_weights,
        recommendations.sparse_linear_weights,
        recommendations.approx_item_neighbours,
    ],
)
def test_empty_input_returns_empty_model(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []
