import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.words import (
    BATCH_BYTES,
    chunk_slices,
    limit_arrow_batch_size,
    split_terms,
    split_words,
)
from tests.llm.support import words

TEXTS = st.lists(st.none() | st.text("aÉ. \t\n\x0b\x0c\r\x1c\x85\xa0"), min_size=1)


def to_nested_lists(encoded):
    tokens = iter(encoded.distinct.take(encoded.codes).to_pylist())
    return [[next(tokens) for _ in range(count)] for count in encoded.counts]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    assert to_nested_lists(split_words(pa.array(texts, pa.string()))) == [
        words(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 9))
def test_chunk_slices_cover_each_text_exactly_once(texts, chunk_size):
    chunks = chunk_slices(pa.array(texts, pa.string()), chunk_size)
    assert [text for chunk in chunks for text in texts[chunk]] == texts


def test_split_terms_returns_lowercase_letter_sequences():
    texts = pa.array(["L'ÉTÉ, 2nd-best", None, "42"])
    assert to_nested_lists(split_terms(texts)) == [["l", "été", "nd", "best"], [], []]


def test_arrow_batch_limit_respects_user_override(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == str(BATCH_BYTES)
    session.conf.set(conf_key, "100m")
    limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == "100m"
