import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import queries
from reelrank.llm.minhash import (
    MinHashSearch,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from reelrank.llm.shingles import (
    prob_min_hash,
    probability_jaccard,
    build_shingle_bags,
    similarity_upper_bounds,
)
from reelrank.sources.tables import read_table
from tests.llm.support import (
    assert_keeps_clashing_columns,
    make_documents_df,
    least_reachable,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted_rows


def bag(text, shingle_size=5):
    tokens = words(text.lower())
    counts = Counter(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(p / a, q / b) for (p, q), n in weight_pair_counts.items())
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def brute_force_clusters(rows):
    bags = {row[0]: bag(row[1]) for row in rows}
    pairs = (
        (a, b)
        for a, b in combinations(bags, 2)
        if not bags[a].keys().isdisjoint(bags[b])
    )
    edges = [
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
    ]
    return sorted(
        (node, root, node == root)
        for node, root in least_reachable(bags, edges).items()
    )


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = random_text(rng, 1)
    return " ".join(tokens)


class TestShingles:
    TEXTS = [
        " ".join(random.Random(n).choices("abcdefg", k=3 + 4 * n)) for n in range(12)
    ]
    BAGS = build_shingle_bags(pa.array(TEXTS), 1)

    @pytest.fixture
    def exact(self):
        bags = [bag(text, 1) for text in self.TEXTS]
        return np.array(
            [[reference_probability_jaccard(x, y) for y in bags] for x in bags]
        )

    def test_similarity_matches_reference_and_respects_upper_bound(self, exact):
        actual = np.array(
            [[probability_jaccard(x, y) for y in self.BAGS] for x in self.BAGS]
        )
        assert actual == pytest.approx(exact)
        assert (
            similarity_upper_bounds(self.BAGS, np.arange(12), np.arange(12))
            >= exact - 1e-12
        ).all()

    def test_sketch_collision_rate_approximates_probability_jaccard(self, exact):
        sketches = prob_min_hash(self.BAGS, 4_096)
        assert (sketches[:, None] == sketches).mean(axis=2) == pytest.approx(
            exact, abs=0.035
        )

    def test_sketch_is_independent_of_other_texts_in_chunk(self):
        long_text_bags = build_shingle_bags(
            pa.array([random_text(random.Random(0), 70_000)]), 5
        )
        combined_sketches = prob_min_hash(self.BAGS + long_text_bags, 192)
        assert (combined_sketches[:-1] == prob_min_hash(self.BAGS, 192)).all()


@pytest.mark.parametrize("tile_documents", [1_024, 6])
def test_clusters_near_threshold_match_brute_force(spark, tile_documents):
    rng, texts = random.Random(0), []
    for size in (2, 3, 10, 90):
        original = random_text(rng, 120)
        texts += [
            apply_random_edits(rng, original, rng.choice([1, 2, 2, 3]))
            for _ in range(size)
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    boilerplate = random_text(rng, 8) + " "
    texts += [texts[0]] * 30 + [
        boilerplate * n_repeats + random_text(rng, 20) for n_repeats in (1, 2, 40, 45)
    ]
    rows = list(zip(rng.sample(range(10**12), len(texts)), texts))
    search = MinHashSearch(tile_documents=tile_documents)
    assert collect_sorted_rows(
        cluster_near_duplicates(make_documents_df(spark, rows), search)
    ) == brute_force_clusters(rows)


def test_threshold_is_inclusive_and_short_texts_require_identical_words(spark):
    texts = ["a b c d e f g h i", "a b c d e f g h", "m n o p q r s t", "m n o p q r s"]
    texts += ["Hi there", " hi\nTHERE", "hi there you", None, None]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert [row[1] for row in collect_sorted_rows(clusters_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


def test_shared_boilerplate_does_not_make_texts_duplicates(spark):
    rng = random.Random(0)
    boilerplate = f"{random_text(rng, 8)}\n" * 200
    docs = make_documents_df(
        spark, [(n, boilerplate + random_text(rng, 60)) for n in range(2)]
    )
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == [
        (0, 0, True),
        (1, 1, True),
    ]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *make_edge_case_documents(),
        (9, make_edge_case_documents()[3][1] + " and an ending"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    assignments = cluster_near_duplicates(docs).collect()
    assert len(assignments) == len(rows)
    dropped = {row.doc_id: row.class_id for row in assignments if not row.kept}
    assert dropped == {-4: -5, -1: -2, 9: -3, 2**63 - 1: -2}
    deduplicated_df = drop_near_duplicates(docs)
    assert_keeps_clashing_columns(deduplicated_df)
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        None,
        None,
        -(2**63),
        -5,
        -3,
        -2,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_minhash_dedup_job_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").collect()
    assert collect_sorted_rows(
        queries.minhash_dedup(spark, sample_dir)
    ) == brute_force_clusters(rows)
