import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.cosines import NeighbourSearch
from reelrank.llm.neighbours import RecallError, _NNDescent, find_embedding_duplicates
from reelrank.sources.tables import read_table
from tests.llm.support import least_reachable, with_clashing_columns
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = least_reachable(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = adjacency.sum(axis=1)
    return sorted(
        (n, degree, roots[n], roots[n] == n) for n, degree in zip(roots, degrees)
    )


@pytest.fixture(scope="module")
def planted():
    """Noisy pairs, a cluster far larger than a neighbour list, exact duplicates and a transitive chain."""
    rng = np.random.default_rng(0)
    base = rng.standard_normal((500, 16))
    pairs = base[:150] + 0.35 * rng.standard_normal((150, 16))
    cluster = base[200] + 0.2 * rng.standard_normal((120, 16))
    angles = np.linspace(0, 2, 20)[:, None]
    chain = np.cos(angles) * base[300] + np.sin(angles) * base[302]
    vectors = np.vstack([base, pairs, cluster, cluster[[0] * 40], chain])
    ids = rng.permutation(len(vectors)) * 10**10
    return [(int(ids[n]), vector.tolist(), n % 2) for n, vector in enumerate(vectors)]


def test_synthetic_clusters_match_brute_force(spark, planted):
    search = NeighbourSearch(cell_size=64, tile_size=40, target_recall=1)
    result = find_embedding_duplicates(
        spark.createDataFrame(planted, EMBEDDINGS_SCHEMA), search
    )
    assert result.recall == 1 and collect_sorted_rows(
        result.vectors
    ) == brute_force_clusters(planted)


def test_nn_descent_recovers_edges_missed_by_lsh(spark, monkeypatch):
    rows = make_unaudited_rows(
        np.vstack(make_near_threshold_pairs(np.random.default_rng(4), 300, size=16))
    )
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    search = NeighbourSearch(cell_size=4, max_tables=3, audit_every=1)
    assert find_embedding_duplicates(df, search).recall > 0.95
    monkeypatch.setattr(_NNDescent, "descend", lambda _, graph: graph)
    with pytest.raises(RecallError, match="recall is 0.[0-8]"):
        find_embedding_duplicates(df, search)


def test_threshold_is_inclusive_and_ties_beyond_max_neighbours_are_counted(spark):
    leaves = [
        (n + 1, [3.0, *(4.0 * (n == dim) for dim in range(6))], 0) for n in range(6)
    ]
    df = spark.createDataFrame([(0, [1.0, *[0.0] * 6], 0), *leaves], EMBEDDINGS_SCHEMA)
    result = find_embedding_duplicates(
        df, NeighbourSearch(0.6, neighbours=1, max_neighbours=2)
    )
    assert collect_sorted_rows(result.vectors) == [
        (0, 6, 0, True),
        *((n, 1, 0, False) for n in range(1, 7)),
    ]


def test_large_cluster_counts_are_exact_without_materialising_all_pairs(spark):
    vectors = 1 + 0.01 * np.random.default_rng(3).standard_normal((700, 8))
    df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors.tolist())], EMBEDDINGS_SCHEMA
    )
    result = find_embedding_duplicates(df, NeighbourSearch(tile_size=300))
    assert collect_sorted_rows(result.vectors) == [
        (n, 699, 0, n == 0) for n in range(700)
    ]
    assert 700 * 10 < result.links.count() <= 700 * 40


def test_audit_reports_low_recall_for_truncated_search(spark, planted):
    search = NeighbourSearch(neighbours=2, max_tables=1, cell_size=2, min_recall=0)
    result = find_embedding_duplicates(
        spark.createDataFrame(planted, EMBEDDINGS_SCHEMA), search
    )
    assert 0 < result.recall < 0.9
    assert all(
        row[1] <= exact[1]
        for row, exact in zip(
            collect_sorted_rows(result.vectors), brute_force_clusters(planted)
        )
    )


def make_near_threshold_pairs(rng, n_pairs, size=64):
    """Return two arrays of unit vectors with a row-wise cosine similarity of 0.931."""
    base, orthogonal = np.linalg.qr(rng.standard_normal((n_pairs, size, 2)))[
        0
    ].transpose(2, 0, 1)
    return base, 0.931 * base + np.sqrt(1 - 0.931**2) * orthogonal


def make_unaudited_rows(vectors):
    """Build rows with a single label and odd ids, which the default recall audit skips."""
    return [(2 * n + 1, vector.tolist(), 0) for n, vector in enumerate(vectors)]


@pytest.mark.parametrize("size", [1, 2_000, 300_000, 10**7, 10**9])
def test_lsh_miss_probability_is_bounded_for_any_label_size(size):
    n_bits, n_tables = NeighbourSearch().bits_and_tables(size)
    assert (1 - (1 - np.arccos(0.93) / np.pi) ** n_bits) ** n_tables <= 1e-6


def test_finds_isolated_pairs_across_many_lsh_buckets(spark):
    rows = make_unaudited_rows(
        np.vstack(make_near_threshold_pairs(np.random.default_rng(1), 600))
    )
    # Use as many hyperplanes as the defaults would for a label with 100,000 vectors.
    search = NeighbourSearch(cell_size=1)
    result = find_embedding_duplicates(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), search
    )
    assert collect_sorted_rows(result.vectors) == brute_force_clusters(rows)


def test_finds_bridge_edges_between_dense_clusters_when_buckets_exceed_tile_size(spark):
    rng = np.random.default_rng(2)
    left, right = make_near_threshold_pairs(rng, 20)
    centroids = np.vstack([1.2 * left - 0.2 * right, 1.2 * right - 0.2 * left]).repeat(
        12, axis=0
    )
    clusters = centroids + 1e-4 * rng.standard_normal(centroids.shape)
    rows = make_unaudited_rows(np.vstack([clusters, left, right]))
    search = NeighbourSearch(neighbours=2, max_neighbours=4, tile_size=40)
    result = find_embedding_duplicates(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), search
    )
    assert collect_sorted_rows(result.vectors) == brute_force_clusters(rows)


def test_recall_is_none_when_audit_finds_no_edges(spark):
    rows = [(0, [1.0, 0.0], 0), (20, [0.0, 1.0], 0)]
    assert (
        find_embedding_duplicates(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)).recall
        is None
    )


def test_invalid_vectors_have_no_neighbours(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(0, [1.0, 1.0], 0), (1, [1e300, 1e300], 0), (2, [1e-300, 1e-300], 0)]
    rows += [
        (0, [1.0, 1.0], 0),
        (3, [1.0, 1.0], None),
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], 1),
    ]
    rows += [(6, [1.0, 1.0, 0.0], 0), (None, [1.0, 1.0], 0)]
    df = with_clashing_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "kept", "vector"
    )
    clustered = [(0, 2, 0, True), (0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)]
    singletons = [(n, 0, n, True) for n in (3, 4, 5, 6, *range(10, 22))]
    expected = [(None, 0, None, True), *clustered, *singletons]
    assert collect_sorted_rows(find_embedding_duplicates(df).vectors) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).vectors.collect()
        == []
    )


def test_embedding_dedup_job_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "embeddings").collect()
    result = queries.embedding_dedup(spark, sample_dir)
    assert collect_sorted_rows(result.drop("audited_recall")) == brute_force_clusters(
        rows
    )
