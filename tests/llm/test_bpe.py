import hashlib
import json
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import queries
from reelrank.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    merge_symbols,
    round_trip,
)
from reelrank.sources.tables import read_table
from tests.llm.support import (
    assert_keeps_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    with_clashing_columns,
)

FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "it's",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "é",
    ],
    *[" ", "  ", "\n", "\x1c", "\x85", " ", "​", "12", "½", "!!", "😀", "漢字", "aaaa"],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = queries.vocabulary_path(request.param)
    return BytePairCodec.from_file(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    ranks = [{1: 1}, {1: 0}, {1: 2}, {}, {}]
    merged_ids = [2, 3, 4]
    assert merge_symbols([0, 1, 1, 1], ranks, merged_ids) == [0, 4]
    assert merge_symbols([1, 1, 1, 1, 0, 1], ranks, merged_ids) == [2, 2, 3]
    assert merge_symbols([], ranks, merged_ids) == []


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_arbitrary_text_matches_reference_tokenizer(both, text):
    assert_matches_reference_tokenizer(both, [text])


def test_first_two_unicode_planes_and_long_word_match_reference_tokenizer(both):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    assert_matches_reference_tokenizer(
        both, [f"a{char}̣b" for char in characters] + ["the" * 30_000]
    )


def test_encodes_and_decodes_edge_case_rows(spark, both):
    codec, reference = both
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_documents()), "Token_IDs", "decoded"
    )
    result_df = decode_documents(encode_documents(docs, codec), codec)
    assert_keeps_clashing_columns(result_df)
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
    assert round_trip(make_documents_df(spark, []), codec).collect() == []


def test_decoding_skips_null_and_out_of_range_token_ids(spark, both):
    codec, reference = both
    df = spark.createDataFrame(
        [(None,), ([70, None, -1, 10**6, 71],)], "token_ids array<int>"
    )
    decoded = [row.decoded for row in decode_documents(df, codec).collect()]
    assert decoded == ["", reference.decode([70, 71])]


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_components(part):
    spec = json.loads(
        Path(queries.vocabulary_path(queries.TOKEN_VOCABULARY)).read_text()
    )
    with pytest.raises(ValueError):
        BytePairCodec(spec | {part: {"type": "Metaspace"}})


def test_round_trip_job_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(queries.vocabulary_path(queries.TOKEN_VOCABULARY))
    expected = set()
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.add(
            (row.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert (
        set(map(tuple, queries.bpe_round_trip(spark, sample_dir).collect())) == expected
    )
