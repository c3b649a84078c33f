"""Text tokenization, as column expressions and as array operations for executor-side kernels.

A word is a run of characters other than the six ASCII whitespace characters. Null text has no
words.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrow import expand_ranges
from reelrank.functions.hashing import splitmix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_TERM_LETTERS = 256

# Approximate amount of text per kernel call, which bounds the size of intermediate arrays.
CHUNK_BYTES = 4 << 20

BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(extract_words(text)).cast("long")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default is eight times larger, and an executor holds several copies of a batch per
    task. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about `chunk_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((sizes.cumsum() - sizes) // chunk_bytes, return_index=True)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with a `text` column into chunks of about `chunk_bytes`."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]
        # Python workers are reused across tasks, and Arrow's pool would retain freed memory.
        pa.default_memory_pool().release_unused()


def apply_text_kernel(
    kernel: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    *extra_columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a column computed by applying `kernel` to chunks of `text` and `extra_columns`."""

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            kernel,
            text_chunks(map(pa.RecordBatch.from_struct_array, batches), chunk_bytes),
        )

    # Mark as nondeterministic, or a filter on the result reruns the UDF in a second worker per task.
    kernel_udf = F.arrow_udf(run_kernel, return_type).asNondeterministic()
    return kernel_udf(F.struct(F.col("text").alias("text"), *extra_columns))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens of several texts, concatenated in text order."""

    distinct: pa.Array
    codes: np.ndarray  # index of each token in `distinct`
    counts: np.ndarray  # tokens per text

    def rows(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[self.codes]


def _dictionary_encode_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    row_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    counts = np.bincount(row_indices, minlength=len(token_lists))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split `texts` on ASCII whitespace, without normalizing the words."""
    return _dictionary_encode_tokens(pc.ascii_split_whitespace(texts.fill_null("")))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split `texts` into terms: lowercased runs of letters and combining marks.

    Long runs are split every `MAX_TERM_LETTERS` characters, so no text becomes one huge term.
    """
    words = split_words(texts)
    vocabulary = pc.utf8_lower(words.distinct)
    if pc.any(pc.greater(pc.binary_length(vocabulary), MAX_TERM_LETTERS)).as_py():
        vocabulary = pc.replace_substring_regex(vocabulary, r"[^\pL\pM]+", " ")
        vocabulary = pc.replace_substring_regex(
            vocabulary, f"[^ ]{{{MAX_TERM_LETTERS}}}", r"\0 "
        )
    # The regex is the bottleneck, so apply it only once per distinct word.
    terms = _dictionary_encode_tokens(pc.split_pattern_regex(vocabulary, r"[^\pL\pM]+"))
    offsets = terms.counts.cumsum() - terms.counts
    lengths = terms.counts[words.codes]
    counts = np.bincount(words.rows(), lengths, len(texts)).astype(np.int64)
    return TokenizedTexts(
        terms.distinct,
        terms.codes[expand_ranges(offsets[words.codes], lengths)],
        counts,
    )


def rolling_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the window of `width` values starting at each position, zero-padding past the end."""
    multipliers = splitmix64(np.arange(1, width + 1) + seed * width) | np.uint64(1)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in enumerate(multipliers):
        total += padded[offset : offset + len(hashes)] * multiplier
    return splitmix64(total)
