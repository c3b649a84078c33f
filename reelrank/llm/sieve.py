"""Join sparse decisions to documents, using a Bloom filter to avoid shuffling unmatched rows.

When the decisions table is too large to broadcast, its ids are hashed into a fixed-size bitmap (a
single-hash Bloom filter). A document whose bit is unset has no decision and skips the shuffle.
False positives or a saturated filter only increase shuffle volume and do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import unique_column_name
from reelrank.session import MAX_BROADCAST_ROWS, is_small, materialize

# Maximum number of 64-bit words in the Bloom filter, stored one per row.
SIEVE_WORDS = MAX_BROADCAST_ROWS


def _bloom_filter_position(id_col: str) -> tuple[Column, Column]:
    hashed = F.xxhash64(F.col(id_col).cast("long"))
    return F.pmod(F.shiftright(hashed, 6), SIEVE_WORDS), F.pmod(hashed, 64).cast("int")


def split_by_bloom_filter(
    docs: DataFrame, decisions: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose doc_id may match `key` in `decisions` and rows that cannot."""
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    (key_word, key_bit), (doc_word, doc_bit) = _bloom_filter_position(
        key
    ), _bloom_filter_position("doc_id")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), key_bit)
    bitmap = materialize(
        decisions.groupBy(key_word).agg(F.bit_or(bit_mask)).toDF(word_col, bits_col)
    )
    joined = docs.join(F.broadcast(bitmap), doc_word == F.col(word_col), "left")
    might_match = F.isnotnull("doc_id") & (
        F.bit_get(F.zeroifnull(bits_col), doc_bit) == 1
    )
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)


def join_decisions(
    docs: DataFrame, decisions: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Left-join `docs` to `decisions` where doc_id equals `key` and `condition` holds."""
    decisions, join_condition = (
        materialize(decisions),
        (F.col("doc_id") == F.col(key)) & condition,
    )
    if is_small(decisions):
        return docs.join(F.broadcast(decisions), join_condition, "left")
    candidates, unmatched = split_by_bloom_filter(docs, decisions, key)
    null_cols = (F.lit(None).cast(field.dataType) for field in decisions.schema)
    return candidates.join(decisions, join_condition, "left").union(
        unmatched.select("*", *null_cols)
    )
