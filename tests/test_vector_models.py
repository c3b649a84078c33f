"""Tests for ranking and graph propagation with saved embeddings, against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from reelrank.functions.arrow import to_rows
from reelrank.models import graph, inner_products
from reelrank.models.inner_products import FilmNormBuckets, InnerProductSearch
from reelrank.models.retrieval import CatalogueRanker, top_k_per_row, with_seen_items
from reelrank.models.vector_index import approx_recommendations, build_index
from reelrank.models.vectors import dot_product, filter_valid_vectors
from reelrank.operators.interactions import user_baskets
from reelrank.queries import recommendations
from reelrank.session import materialize
from reelrank.sources.model_store import load_model, save_model
from reelrank.sources.tables import parquet_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    brute_force_top_k_unseen,
    view_histories_by_user,
    collect_sorted_rows,
    seen_films_by_user,
    usable,
)

SCORES = st.sampled_from([-1.0, 0.0, 1.0, 2.5, -np.inf, np.nan])


@settings(deadline=None, database=None)
@given(
    arrays(float, array_shapes(min_dims=2, max_dims=2), elements=SCORES),
    st.integers(1, 8),
)
def test_top_k_per_row_matches_full_sort(scores, k):
    expected = [
        (row, column, rank)
        for row, row_scores in enumerate(scores)
        for _, rank, column, _ in brute_force_top_k_unseen(
            row,
            dict(enumerate(row_scores)),
            np.flatnonzero(~np.isfinite(row_scores)),
            k,
        )
    ]
    assert list(zip(*top_k_per_row(scores, k))) == expected


def load_vector_inputs(spark, data_dir):
    tables = parquet_tables(spark, data_dir)
    users_df = filter_valid_vectors(tables["user_vectors"])
    films_df = filter_valid_vectors(tables["film_vectors"])
    return users_df, films_df, tables["train_ratings"]


def test_ranking_matches_sql_when_catalogue_is_too_large_to_broadcast(
    spark, awkward_dir
):
    users_df, films_df, ratings_df = load_vector_inputs(spark, awkward_dir)
    top_k_df = CatalogueRanker(films_df, block_bytes=7_000).top_k(
        with_seen_items(users_df, ratings_df), dot_product, 10
    )
    assert_matches_sql(
        top_k_df, recommendations.SAVED_MODEL_SUBMISSION_SQL, awkward_dir
    )


@pytest.mark.parametrize("block_bytes", [10**6, 4_000])
def test_norm_pruning_preserves_top_k(spark, awkward_dir, monkeypatch, block_bytes):
    monkeypatch.setattr(inner_products, "BAND_FILMS", 3)
    users_df, films_df, ratings_df = load_vector_inputs(spark, awkward_dir)
    top_k_df = InnerProductSearch(films_df, block_bytes).top_k(
        with_seen_items(users_df, ratings_df), 10
    )
    assert_matches_sql(
        top_k_df, recommendations.SAVED_MODEL_SUBMISSION_SQL, awkward_dir
    )


def test_search_prunes_low_norm_blocks_and_buckets(spark):
    rng = np.random.default_rng(0)
    user_vectors, film_vectors = rng.normal(size=(50, 8)), rng.normal(size=(4_000, 8))
    film_vectors *= rng.lognormal(0, 0.4, (4_000, 1))
    seen = np.argsort(-user_vectors @ film_vectors.T)[:, :6:2].tolist()
    films = pa.table({"item_id": range(4_000), "embedding": film_vectors.tolist()})
    users = pa.table(
        {"user_id": range(50), "embedding": user_vectors.tolist(), "seen": seen}
    )
    rankings = (
        brute_force_top_k_unseen(
            u, dict(enumerate(film_vectors @ user_vectors[u])), seen[u]
        )
        for u in range(50)
    )
    expected = [row for ranking in rankings for row in ranking]

    (batch,) = users.append_column("floor", pa.nulls(50, pa.float64())).to_batches()
    result, n_scores = FilmNormBuckets(films).search(batch, 10)
    assert result["item_id"].to_pylist() == [row[2] for row in expected]
    assert n_scores < 50 * 4_000 / 2

    search = InnerProductSearch(spark.createDataFrame(films), block_bytes=32_000)
    users = spark.createDataFrame(users)
    visits_df = search.visits(users, search.first_lists(users, 10), 10)
    assert 0 < sum(row.blocks for row in visits_df.collect()) < 50 * 9 / 2
    assert_rows_equal(search.top_k(users, 10), expected)


@pytest.mark.parametrize(
    "tables, options, least_recall",
    [
        ("sample_dir", {}, 0.97),
        ("sample_dir", {"block_bytes": 500_000}, 0.97),
        ("awkward_dir", {"probes": 1}, 0.5),
    ],
)
def test_approximate_index_meets_minimum_recall(
    spark, request, out, tables, options, least_recall
):
    users_df, films_df, ratings_df = load_vector_inputs(
        spark, request.getfixturevalue(tables)
    )
    save_model(build_index(films_df), out)
    approx_rows = collect_sorted_rows(
        approx_recommendations(users_df, load_model(spark, out), ratings_df, **options)
    )
    (film_ids, film_vectors), seen, hits = (
        zip(*collect_sorted_rows(films_df)),
        seen_films_by_user(ratings_df.collect()),
        0,
    )
    for user, user_vector in collect_sorted_rows(users_df):
        scores = dict(zip(film_ids, np.array(film_vectors) @ user_vector))
        exact_top_k = brute_force_top_k_unseen(user, scores, seen.get(user, ()))
        user_rows = [row for row in approx_rows if row[0] == user]
        reranked = brute_force_top_k_unseen(
            user, {row[2]: scores[row[2]] for row in user_rows}, seen.get(user, ())
        )
        assert [row[:3] for row in user_rows] == [row[:3] for row in reranked] and len(
            user_rows
        ) == len(exact_top_k)
        assert [row[3] for row in user_rows] == pytest.approx(
            [row[3] for row in reranked]
        )
        hits += sum(row[3] >= exact_top_k[-1][3] - 1e-9 for row in user_rows)
    assert hits >= least_recall * len(approx_rows) > 0


def test_default_sequence_model_weights_films_by_recency(spark, awkward, awkward_dir):
    vectors = usable(awkward["film_vectors"])
    ratings = awkward["train_ratings"]
    expected = []
    for user, views in view_histories_by_user(ratings).items():
        if recent_vectors := [
            vectors[film] for _, film in views[-50:] if film in vectors
        ]:
            weighted_mean = np.average(
                recent_vectors, axis=0, weights=range(1, len(recent_vectors) + 1)
            )
            scores = {
                film: round(weighted_mean @ vector, 9)
                for film, vector in vectors.items()
            }
            expected += brute_force_top_k_unseen(
                user, scores, seen_films_by_user(ratings)[user]
            )
    assert_rows_equal(
        recommendations.score_sequences_with_model(spark, awkward_dir), expected
    )


def test_sequence_scoring_accepts_custom_model(spark, awkward, awkward_dir):
    def make_id_distance_scorer(films):
        film_ids = films["item_id"].to_numpy().astype(float)
        return lambda users: -np.abs(
            [film_ids - history[-1] for history in to_rows(users["item_ids"])]
        )

    vectors = usable(awkward["film_vectors"])
    histories = view_histories_by_user(awkward["train_ratings"])
    rows = collect_sorted_rows(
        recommendations.score_sequences_with_model(
            spark, awkward_dir, make_id_distance_scorer
        )
    )
    assert rows
    for user, _, film, score in rows:
        last_film = [
            seen_film for _, seen_film in histories[user] if seen_film in vectors
        ][-1]
        assert score == pytest.approx(-abs(film - last_film))


def test_edges_are_tiled_by_user_block_and_film_slice(spark, monkeypatch):
    monkeypatch.setattr(graph, "TILE_SIDE", 100)
    ratings_df = spark.range(200 * 300).selectExpr(
        "id % 200 AS user_id", "id DIV 200 AS item_id"
    )
    edges_df = graph.InteractionGraph(materialize(user_baskets(ratings_df))).edges.rows
    tiles_df = (
        edges_df.selectExpr("block", "size(item_ids) AS films")
        .groupBy("block", "films")
        .count()
    )
    sizes = [row[1:] for row in tiles_df.collect()]
    assert (
        len(sizes) == 2 * 3
        and np.max(sizes) < 130
        and np.prod(sizes, axis=1).sum() == 200 * 300
    )


@pytest.mark.parametrize("side", [1_000, 9])
def test_propagation_matches_dense_matrix_powers(
    spark, awkward, awkward_dir, monkeypatch, side
):
    monkeypatch.setattr(graph, "TILE_SIDE", side)
    users = usable(awkward["user_vectors"])
    films = usable(awkward["film_vectors"])
    nodes = [("film", film) for film in sorted(films)] + [
        ("user", user) for user in sorted(users)
    ]
    adjacency = np.zeros((len(nodes), len(nodes)))
    for user, film, _ in awkward["train_ratings"]:
        if user in users and film in films:
            user_index = nodes.index(("user", user))
            film_index = nodes.index(("film", film))
            adjacency[user_index, film_index] = adjacency[film_index, user_index] = 1
    degrees = adjacency.sum(axis=1)
    norm_adjacency = adjacency / np.sqrt(np.maximum(np.outer(degrees, degrees), 1))
    layer0 = np.array(
        [{"user": users, "film": films}[kind][key] for kind, key in nodes]
    )

    rows = collect_sorted_rows(recommendations.graph_propagation(spark, awkward_dir))
    assert 0 in degrees and [row[:3] for row in rows] == [
        (*n, d) for n, d in zip(nodes, degrees)
    ]
    expected = (
        layer0 + norm_adjacency @ layer0 + norm_adjacency @ norm_adjacency @ layer0
    ) / 3
    np.testing.assert_allclose([row[3] for row in rows], expected, atol=1e-12)


@pytest.mark.parametrize(
    "job",
    [
        recommendations.approx_vector_recommendations,
        recommendations.score_sequences_with_model,
        recommendations.graph_propagation,
    ],
)
def test_empty_vector_tables_return_no_rows(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []


def test_search_prunes_scores_before_partial_sort(monkeypatch):
    rng = np.random.default_rng(0)
    original_partition = np.partition
    input_sizes = []
    user_vectors = rng.normal(size=(50, 64))
    film_vectors = rng.normal(size=(4_000, 64))
    films = pa.table({"item_id": range(4_000), "embedding": film_vectors.tolist()})
    filter_columns = {"seen": [[3]] * 50, "floor": pa.nulls(50, pa.float64())}
    users = pa.record_batch(
        {"user_id": range(50), "embedding": user_vectors.tolist(), **filter_columns}
    )

    def spy_partition(scores, kth):
        input_sizes.append(scores.size)
        return original_partition(scores, kth)

    monkeypatch.setattr(np, "partition", spy_partition)
    result, n_scores = FilmNormBuckets(films).search(users, 10)
    rankings = (
        brute_force_top_k_unseen(
            u, dict(enumerate(film_vectors @ user_vectors[u])), [3]
        )
        for u in range(50)
    )
    assert result["item_id"].to_pylist() == [
        row[2] for ranking in rankings for row in ranking
    ]
    assert sum(input_sizes) < n_scores / 4
