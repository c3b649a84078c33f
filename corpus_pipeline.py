"""Corpus pipeline: quality filtering, MinHash and substring deduplication, mixing, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All stages except the last return the `documents`
schema and drop any extra input columns, regardless of name. Empty input produces empty output.
Every stage loads each text fully into memory, with no length limit, using up to about 20x its size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.bpe import BytePairCodec, encode_and_decode
from reelrank.llm.minhash import drop_near_duplicates
from reelrank.llm.mixing import mix_sources
from reelrank.llm.quality import apply_thresholds, calibrate_thresholds
from reelrank.llm.queries import TOKEN_VOCABULARY, TRAINING_MIXTURE, vocabulary_path
from reelrank.llm.substrings import remove_repeated_passages
from reelrank.llm.words import limit_arrow_batch_size
from reelrank.session import new_work_folder
from reelrank.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality thresholds calibrated on `labels`.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    thresholds = calibrate_thresholds(docs, read_table(spark, sf_dir, "labels"))
    return apply_thresholds(docs, thresholds).filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Rows with no id or text are kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    `n_chars` is recomputed for modified texts. Null and empty texts pass through unchanged.
    Duplicate rows get the same result, and rows sharing an id are not deduplicated against each
    other.
    """
    limit_arrow_batch_size(spark)
    deduplicated = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retained = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mixture, emitting each document 0-2 times with its original id.

    Null and empty texts are never sampled, and a null source is treated as its own source.
    Duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS), TRAINING_MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning (doc_id, lang, source, token_ids, n_tokens, decoded_sha256).

    `decoded_sha256` is the hash of the text decoded from the tokens. Null text is treated as
    empty, and duplicate rows are each encoded.
    """
    limit_arrow_batch_size(spark)
    codec = BytePairCodec.from_file(vocabulary_path(TOKEN_VOCABULARY))
    return encode_and_decode(docs, codec).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to `documents`, writing each result to `out_dir`/NAME and reading it back.

    `out_dir` must be a new directory, and defaults to one under `spark.checkpoint.dir`.
    """
    out_dir = out_dir or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    return docs
