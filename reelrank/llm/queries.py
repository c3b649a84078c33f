"""Predefined corpus jobs over a directory of Parquet tables, each taking `(spark, data_dir)`.

Where all or part of a job can be expressed in SQL, an adjacent constant holds the DuckDB query.
"""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.audit import audit_filters
from reelrank.llm.bpe import BytePairCodec, round_trip
from reelrank.llm.codes import encode_vectors, fit_codebooks, with_label_error
from reelrank.llm.language import fit_language_model, identify_language, read_vocabulary
from reelrank.llm.licenses import scan_licenses
from reelrank.llm.minhash import cluster_near_duplicates
from reelrank.llm.mixing import Mixture, cyclic_weights, plan_mix
from reelrank.llm.neighbours import find_embedding_duplicates
from reelrank.llm.quality import apply_thresholds, calibrate_thresholds
from reelrank.llm.sharding import assign_shards
from reelrank.llm.substrings import remove_repeated_passages
from reelrank.llm.suffixes import remove_repeated_bytes
from reelrank.llm.toxicity import fit_toxicity_model, score_toxicity
from reelrank.llm.words import limit_arrow_batch_size, extract_words
from reelrank.sources.tables import read_table

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKEN_VOCABULARY = "word_bpe_49k.json"

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
TRAINING_MIXTURE = Mixture(cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_holdout)
    vocabulary = read_vocabulary(vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir))
    model = fit_language_model(docs.filter(~F.col("held_out")), vocabulary)
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with balanced row counts and the same source distribution.

    Also returns each document's size in the shard and its checksum, treating null text as empty.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "source", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def _windows_sql(width: int) -> str:
    """Build the `texts` and `windows` CTEs, with a window of up to `width` words at each word."""
    return rf"""
        texts AS (
            SELECT doc_id, coalesce(text, '') AS text,
                   regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
            FROM documents
        ), windows AS (
            SELECT *, count(*) OVER ahead = {width} AS whole,
                   string_agg(word, ' ') OVER ahead AS passage
            FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                  FROM texts)
            WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                             ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
        )"""


SUBSTRING_DEDUP_SQL = f"""
    WITH {_windows_sql(13)}, judged AS (
        SELECT *, whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen FROM windows
    ), marked AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), ''))
               AS kept_sha256
    FROM texts LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document and hash the remaining words."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    digest = F.sha2(F.array_join(extract_words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


BASE_QUALITY_SIGNALS_SQL = rf"""
    WITH {_windows_sql(5)}, repeated AS (
        SELECT * FROM windows WHERE whole QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step)
        GROUP BY doc_id
    ), lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10))
                   IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM texts
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the cutoffs calibrated for its language."""
    docs = _read_documents(spark, data_dir)
    thresholds = calibrate_thresholds(docs, read_table(spark, data_dir, "labels"))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_thresholds(docs, thresholds).select(
        "doc_id", *signal_cols, "base_failed", "kept"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors into connected components at cosine similarity >= 0.93.

    `audited_recall` is the minimum recall across labels, or null if no audited vector has an edge.
    """
    result = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return result.vectors.withColumn(
        "audited_recall", F.lit(result.recall).cast("double")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded text."""
    codec = BytePairCodec.from_file(vocabulary_path(TOKEN_VOCABULARY, tokenizer_dir))
    return round_trip(_read_documents(spark, data_dir), codec).select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document so that each source is close to its target."""
    return plan_mix(_read_documents(spark, data_dir), TRAINING_MIXTURE)


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and return the matching sentences."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("license_expression").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", " ").alias("license_sentences"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and score each document's expected severity."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", "severity", "grade", "toxic")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each vector to eight indexes into 16-entry codebooks and report the error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    encoded = encode_vectors(embeddings, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    return with_label_error(encoded).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


FILTER_AUDIT_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), judged AS (
        SELECT part, concat(
                   if(len(words) < 50, 'A', ''),
                   if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                   if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
                   if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                   if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails,
               doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
               doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
        FROM texts
    ), letters AS (
        SELECT unnest(string_split('ABCDE', '')) AS x
    ), steps AS (
        SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, CAST(n AS INT) AS step,
               filter_order[n] AS letter
        FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(n)
        WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
    ), fates AS (
        SELECT *, least(6, [n FOR n IN range(1, 6) IF contains(fails, filter_order[n])][1])
                      AS removed_at
        FROM judged, steps
    ), counted AS (
        SELECT part, filter_order, step, letter,
               count(*) FILTER (removed_at > step) AS kept,
               count(*) FILTER (removed_at = step) AS removed,
               count(*) FILTER (removed_at < step AND contains(fails, letter)) AS redundant,
               count(*) FILTER (fails = letter) AS unique_fails,
               count(*) FILTER (removed_at = step AND good) AS good_lost,
               count(*) FILTER (removed_at = step AND toxic) AS toxic_lost
        FROM fates GROUP BY ALL
    )
    SELECT * EXCLUDE (letter),
           CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
    FROM counted
"""


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per source at each step of all 120 permutations of five common filters."""
    n_words = F.size("words").cast("long")
    n_distinct = F.size(F.array_distinct("words")).cast("long")
    n_capitals = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    rules = {
        "A": n_words < 50,
        "B": 100 * n_distinct < 65 * n_words,
        "C": 100 * n_capitals > 5 * F.length("text").cast("long"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels, rules, copy_filter="E")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and hash the remaining bytes."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
