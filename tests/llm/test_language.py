import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import queries
from reelrank.llm.language import (
    LanguageModel,
    PieceTrie,
    fit_language_model,
    identify_language,
)
from reelrank.sources.tables import read_table
from tests.llm.support import (
    assert_keeps_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)

PIECES = [b" a", b"ab", b"ba", b" ab", b"bab", "é".encode(), b"abab"]


def enumerate_segmentations(data, pieces):
    if not data:
        yield []
    for piece_id, piece in enumerate(pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :], pieces)
            )


def test_forward_algorithm_sums_over_all_segmentations():
    trie = PieceTrie(PIECES)
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2).T
    terms = ["a", "abab", "bababab", "éab", "z"]
    expected = [
        sum(
            piece_probs[path].prod(axis=0)
            for path in enumerate_segmentations(f" {term}".encode(), trie.pieces)
        )
        for term in terms
    ]
    model = LanguageModel(["x", "y"], trie, np.log(piece_probs))
    assert model.log_likelihoods(pa.array(terms)) == pytest.approx(np.log(expected))


def test_em_pass_sets_probabilities_to_normalised_expected_counts(spark):
    model = fit_language_model(
        make_documents_df(spark, [(1, "Abab, abab ba", "x")]), PIECES, passes=1
    )
    pieces = model.trie.pieces
    expected_counts = Counter()
    for term in (b" abab", b" abab", b" ba"):
        paths = list(enumerate_segmentations(term, pieces))
        path_probs = [len(pieces) ** -len(path) for path in paths]
        for path, prob in zip(paths, path_probs):
            for piece_id in path:
                expected_counts[piece_id] += prob / sum(path_probs)
    expected = [
        expected_counts[piece_id] / expected_counts.total()
        for piece_id in range(len(pieces))
    ]
    assert np.exp(model.log_probabilities[:, 0]) == pytest.approx(expected, abs=1e-3)


def test_language_id_job_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = queries.language_id(spark, sample_dir).join(docs, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 20 and sum(is_correct) >= 0.95 * len(is_correct)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (1, random_text(rng, 300, "abc"), "x"),
        (2, random_text(rng, 300, "мнп"), "y"),
        (3, "123", "z"),
    ]
    return fit_language_model(
        make_documents_df(spark, [*rows, (4, None, "w"), (5, "q", None)]), PIECES
    )


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    texts = [None, "", "12 ... ́", "abc " * 5_000 + "мнп " * 9_000, "b" * 5_000]
    rows = (
        identify_language(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ["x", "y"]
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 3 + [
        ("y", 1),
        ("x", 1),
    ]


def test_predictions_match_brute_force_segmentation(spark):
    trie, rng = PieceTrie(PIECES), random.Random(1)
    piece_probs = np.random.default_rng(1).dirichlet(np.full(len(trie.pieces), 9), 3).T
    docs = make_documents_df(
        spark, [(n, random_text(rng, 3, "abé").title()) for n in range(30)]
    )
    for row in identify_language(
        docs, LanguageModel(list("xyz"), trie, np.log(piece_probs))
    ).collect():
        likelihoods = np.ones(3)
        for term in row.text.lower().split():
            paths = enumerate_segmentations(f" {term}".encode(), trie.pieces)
            likelihoods *= sum(piece_probs[path].prod(axis=0) for path in paths)
        assert row.lang_pred == "xyz"[likelihoods.argmax()]
        assert row.score == pytest.approx(likelihoods.max() / likelihoods.sum())


def test_megabyte_long_word_is_fully_scored_in_bounded_memory(model):
    rng = random.Random(2)
    text = "".join(rng.choices("abc", k=200_000) + rng.choices("мнп", k=400_000))
    tracemalloc.start()
    (result,) = model.predict(pa.record_batch({"text": [text]})).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result["lang_pred"] == "y" and peak_bytes < 50e6


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "ab", "y"), (2, "ab", "x")])
    row = identify_language(docs, fit_language_model(docs, PIECES)).first()
    assert (row.lang_pred, row.score) == ("x", pytest.approx(0.5))


def test_preserves_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_documents()), "Score"
    )
    result_df = identify_language(docs, fit_language_model(docs, PIECES, passes=1))
    assert_keeps_clashing_columns(result_df)
    assert [math.isfinite(row.score) for row in result_df.collect()] == [
        True
    ] * docs.count()


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_df = make_documents_df(spark, [])
    assert identify_language(empty_df, model).collect() == []
    untrained_model = fit_language_model(empty_df, PIECES)
    row = identify_language(
        make_documents_df(spark, [(1, "ab")]), untrained_model
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
