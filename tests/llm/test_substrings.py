import random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import queries
from reelrank.llm.packets import ShuffleRoute, pack_records, unpack_records
from reelrank.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    assert_keeps_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_matches_sql, settings


def brute_force_deduplicate(rows, window):
    """Yield (doc_id, original word count, retained words) using a dictionary of all n-grams."""
    docs = [(row[0], words(row[1])) for row in rows]
    first_doc_ids = {}
    for doc_id, tokens in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(tokens) - window + 1):
            first_doc_ids.setdefault(tuple(tokens[start : start + window]), doc_id)
    for doc_id, tokens in docs:
        starts = range(len(tokens) - window + 1 if doc_id is not None else 0)
        repeat_starts = (
            start
            for start in starts
            if first_doc_ids[tuple(tokens[start : start + window])] < doc_id
        )
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        yield doc_id, len(tokens), [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]


def assert_matches_brute_force(result, rows, window=13):
    result_rows = result.collect()
    actual = [(row.doc_id, row.n_words, words(row.text)) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate(rows, window), key=repr
    )
    for row in result_rows:
        bounds = [bound for span in row.removed_spans for bound in span]
        assert bounds == sorted(set(bounds))
        assert row.n_removed == sum(bounds[1::2]) - sum(bounds[::2])
        assert row.n_removed == row.n_words - len(words(row.text))


@pytest.mark.parametrize("window, batch_rows", [(13, 10_000), (13, 1), (6, 7), (1, 7)])
def test_two_word_vocabulary_matches_brute_force(spark, window, batch_rows):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    rows = list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        result = remove_repeated_passages(
            make_documents_df(spark, rows), window, bucket_bytes=2_000
        )
        assert_matches_brute_force(result, rows, window)


@pytest.mark.parametrize("batch_rows", [1, 5])
def test_detects_repeats_at_any_offset_unless_shorter_than_window(spark, batch_rows):
    rng, texts = random.Random(0), []
    for length in (12, 13, 14, 60):
        for offset in range(8):
            passage = random_text(rng, length)
            offsets = (offset, rng.randrange(9), rng.randrange(9))
            texts += [
                f"{random_text(rng, n)} {passage}\n{random_text(rng, n % 3)}"
                for n in offsets
            ]
    rows = rng.sample(list(enumerate(texts)), len(texts))
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        result = remove_repeated_passages(
            make_documents_df(spark, rows), bucket_bytes=3_000
        )
        assert_matches_brute_force(result, rows)


def test_multi_stage_shuffle_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    docs = make_documents_df(spark, rows).repartition(3)
    assert_matches_brute_force(
        remove_repeated_passages(docs, bucket_bytes=800, fan_out=3), rows
    )


@pytest.mark.parametrize("buckets", [4_096, 4_097, 10**7, 10**9])
def test_packet_overhead_is_bounded_for_any_bucket_count(buckets):
    hashes = np.random.default_rng(0).integers(2**64, size=500_000, dtype=np.uint64)
    packets = ShuffleRoute([np.uint32], buckets).send(hashes, [hashes >> np.uint64(32)])
    assert len(packets) <= 4_096 and sum(packets["records"].to_pylist()) == len(hashes)
    assert packets.nbytes < 8 * len(hashes)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " a\tb  c\nd e\n\nf b c d"), (3, "x y z x y z")]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["b c d", " a\te\n\nf ", "x y z x y z"]
    assert [tuple(span) for span in result[1].removed_spans] == [(1, 4), (6, 9)]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *make_edge_case_documents(),
        (7, make_edge_case_documents()[3][1] + " and an ending"),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, rows), "N_Words")
    )
    assert_matches_brute_force(result, rows)
    assert_keeps_clashing_columns(result)
    assert result.filter("text IS NULL").count() == 2


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_handles_input_with_no_full_window(spark, rows):
    assert_matches_brute_force(
        remove_repeated_passages(make_documents_df(spark, rows)), rows
    )


def test_pack_and_unpack_records_round_trip():
    buckets = np.array([300, 2, 300, 300])
    values = np.array([-1, 2**62, 0, 7])
    packets = pa.Table.from_batches(
        [pack_records(buckets, [values, values.astype(np.int32)])]
    )
    assert packets["bucket"].to_pylist() == [2, 300]
    int64_values, int32_values = unpack_records(packets, [np.int64, np.int32])
    assert int64_values.tolist() == [2**62, -1, 0, 7] and int32_values.tolist() == [
        0,
        -1,
        0,
        7,
    ]


def test_substring_dedup_job_matches_reference_sql(spark, sample_dir):
    result = queries.substring_dedup(spark, sample_dir)
    assert_matches_sql(result, queries.SUBSTRING_DEDUP_SQL, sample_dir)
