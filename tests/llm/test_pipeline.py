import random
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from reelrank.llm.bpe import BytePairCodec, decode_documents, encode_documents
from reelrank.llm.queries import TOKEN_VOCABULARY, vocabulary_path
from tests.llm.support import (
    LABELS_SCHEMA,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
    words,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_corpus(spark, data_dir, rows, labels=()):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, out):
    rng = random.Random(0)
    clean = {n: random_text(rng, 100) for n in range(300)}
    # Add synthetic junk, duplicates, a shared passage, and a document that only quotes two others.
    junk = {n: random_text(rng, 50).replace(" ", "### ") for n in range(300, 360)} | {
        360: "too short"
    }
    passages = [" ".join(clean[n].split()[:55]) for n in range(4)]
    unique_text = random_text(rng, 80)
    duplicates = {
        400: clean[0],
        401: clean[1] + " more",
        402: f"{unique_text}\n{passages[2]}",
    }
    texts = clean | junk | duplicates | {403: f"{passages[2]} {passages[3]}"}
    rows = [(n, text, "en", f"source{n % 3}") for n, text in texts.items()]
    labels = [(n, int(n in clean), 0) for n in range(340)]
    encoded = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels), out
    ).collect()

    filtered, deduped, trimmed, mixed = (
        spark.read.parquet(f"{out}/{n}").collect() for n in STAGE_NAMES[:4]
    )
    assert sorted(row.doc_id for row in filtered) == [*clean, 400, 401, 402, 403]
    assert sorted(row.doc_id for row in deduped) == [*clean, 402, 403]
    assert {row.doc_id: row.text for row in trimmed} == clean | {
        402: unique_text + "\n"
    }
    assert all(row.n_chars == len(row.text) for row in trimmed) and set(mixed) < set(
        trimmed
    )
    word_counts = [
        sum(len(words(row.text)) for row in rows) for rows in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=150)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) >= 80 for row in encoded)


@pytest.mark.parametrize("name, n_rows", list(zip(STAGE_NAMES, [8, 7, 12, 15, 12])))
def test_each_stage_handles_edge_case_rows_and_clashing_columns(
    spark, tmp_path, name, n_rows
):
    output_columns = "kept", "n_removed", "token_ids"
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_documents()), *output_columns
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(spark, tmp_path, [])
    )
    assert len(result.collect()) == n_rows
    assert (
        name == STAGE_NAMES[-1] or result.dtypes == make_documents_df(spark, []).dtypes
    )


def test_final_stage_decodes_every_token_sequence(spark, tmp_path):
    docs = make_documents_df(spark, make_edge_case_documents())
    codec = BytePairCodec.from_file(vocabulary_path(TOKEN_VOCABULARY))
    expected = decode_documents(encode_documents(docs, codec), codec).collect()
    actual = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path)).collect()
    assert Counter(
        (row.doc_id, *row.token_ids, row.decoded_sha256) for row in actual
    ) == Counter(
        (row.doc_id, *row.token_ids, sha256(row.decoded.encode()).hexdigest())
        for row in expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
