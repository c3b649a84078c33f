import random
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm import bwt, queries, sieve, suffixes
from reelrank.llm.suffixes import SuffixSearch, remove_repeated_bytes
from reelrank.sources.tables import read_table
from tests.llm.support import (
    assert_keeps_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)


def brute_force_deduplicate(rows, length):
    """Yield (doc_id, original size, retained bytes, removed spans) using a dictionary of all windows."""
    docs = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in docs:
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield doc_id, len(data), kept_bytes, [(run[0], run[-1] + 1) for run in runs]


def assert_matches_brute_force(result, rows, length=50):
    result_rows = result.collect()
    actual = [
        (r.doc_id, r.n_bytes, r.kept_bytes, list(map(tuple, r.removed_spans)))
        for r in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate(rows, length), key=repr
    )
    assert all(
        row.n_removed == row.n_bytes - len(row.kept_bytes) for row in result_rows
    )


@given(
    st.lists(st.sampled_from([0, 1, 256]), min_size=1, max_size=80), st.integers(1, 70)
)
def test_lcp_array_matches_brute_force_up_to_threshold(text, threshold):
    symbols = np.array(text, np.uint16)
    suffix_array = bwt.build_suffix_array(symbols, threshold)
    prefixes = [
        (text * (threshold + 1))[start : start + threshold] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(text))
    )
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert (
        bwt.compute_lcp_array(symbols[suffix_array - 1], threshold).tolist() == expected
    )


@pytest.mark.parametrize("length", [1, 9, 15])
def test_binary_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(90))) for _ in range(120)]
    rows = list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    search = SuffixSearch(length, piece_bytes=25, block_keys=700, shard_bytes=1_500)
    assert_matches_brute_force(
        remove_repeated_bytes(make_documents_df(spark, rows), search), rows, length
    )


def test_min_length_is_inclusive_and_repeats_never_span_documents(spark):
    rng, texts = random.Random(0), []
    for length in (49, 50, 51, 400):
        for offset in range(0, 60, 7):
            passage = random_text(rng, 100)[:length]
            texts += [
                f"{random_text(rng, 20)[:offset]}{delimiter}{passage}{delimiter}"
                for delimiter in "123"
            ]
    full_text = random_text(rng, 30)[:80]
    rows = list(
        enumerate(
            [full_text[:40], full_text[40:], *rng.sample(texts, len(texts)), full_text]
        )
    )
    result = remove_repeated_bytes(
        make_documents_df(spark, rows), SuffixSearch(piece_bytes=64)
    )
    assert_matches_brute_force(result, rows)


def test_large_near_duplicate_cluster_is_sharded_and_matches_brute_force(
    spark, monkeypatch
):
    rng = random.Random(2)
    base = random_text(rng, 60)
    # Variants repeat, so many windows first occur outside the cluster's first document.
    variants = [
        f"{base[:pos]}#{base[pos + 1 :]}" for pos in rng.sample(range(len(base)), 40)
    ]
    rows = list(
        enumerate([base, *rng.choices(variants, k=400), "x" * 30_000, "x" * 30_000])
    )
    rows += [rows[0], rows[9]] * 150
    search = SuffixSearch(piece_bytes=500, shard_bytes=4_000)
    original_search_shard = SuffixSearch._search_shard

    def search_with_size_check(self, shard):
        assert shard["data"].nbytes < 8 * self.shard_bytes
        return original_search_shard(self, shard)

    monkeypatch.setattr(SuffixSearch, "_search_shard", search_with_size_check)
    assert_matches_brute_force(
        remove_repeated_bytes(make_documents_df(spark, rows), search), rows
    )


def test_removes_only_repeats_confirmed_by_suffix_arrays(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "seen_earlier", lambda symbols, *_: symbols > 256)
    text = random_text(random.Random(3), 40)
    result = remove_repeated_bytes(make_documents_df(spark, [(1, text), (2, text)]))
    assert [row.text for row in result.collect()] == [text, text]


def test_splitting_multibyte_character_keeps_exact_bytes_and_valid_text(spark):
    docs = make_documents_df(spark, [(1, "abcé"), (2, "xabcè!")])
    row = (
        remove_repeated_bytes(docs, SuffixSearch(length=4)).filter("doc_id = 2").first()
    )
    assert (row.kept_bytes, row.text) == (b"x\xa8!", "x�!")


@pytest.mark.parametrize("words, most", [(sieve.SIEVE_WORDS, 1_005), (1, 9_000)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    docs = spark.range(-4_500, 4_501).selectExpr("int(nullif(id, 1)) AS doc_id")
    splits = sieve.split_by_bloom_filter(docs, spark.range(-4_500, 4_500, 9), "id")
    candidates, unmatched = ([row.doc_id for row in df.collect()] for df in splits)
    assert set(range(-4_500, 4_500, 9)) <= set(candidates) and len(candidates) <= most
    assert (
        None in unmatched
        and len(candidates + unmatched) == len({*candidates, *unmatched}) == 9_001
    )


@pytest.mark.parametrize("few_cuts", [True, False])
def test_handles_edge_case_rows_and_clashing_columns(spark, monkeypatch, few_cuts):
    monkeypatch.setattr(sieve, "is_small", lambda _: few_cuts)
    rows = [
        *make_edge_case_documents(),
        (7, make_edge_case_documents()[3][1] + " and an ending"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "N_Bytes", "version", "spans", "data"
    )
    result = remove_repeated_bytes(docs)
    assert_matches_brute_force(result, rows)
    assert_keeps_clashing_columns(result)
    assert (
        result.filter("text IS NULL AND version = 'mine' AND spans = 'mine'").count()
        == 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_handles_input_with_no_full_window(spark, rows):
    assert_matches_brute_force(
        remove_repeated_bytes(make_documents_df(spark, rows)), rows
    )


def test_suffix_array_dedup_job_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, kept_bytes, spans in brute_force_deduplicate(rows, 50)
    ]
    assert sorted(queries.suffix_array_dedup(spark, sample_dir).collect()) == sorted(
        expected
    )
    assert any(row[2] for row in expected)
