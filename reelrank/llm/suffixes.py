"""Cross-document deduplication of exact byte substrings using sharded suffix arrays.

The suffix array of a corpus does not fit on one machine, but suffixes only need to be compared if
their first `length` bytes are equal. `minimizers` splits the texts into passages and assigns each
an owner that co-locates all such suffixes. Passages are partitioned into shards by owner, and each
shard's task sorts its suffixes and finds duplicates from their common prefixes, derived from the
Burrows-Wheeler transform (`bwt`). Hashes only control partitioning; every removal is an exact match.

A skewed owner with more text than a shard, such as the first of a million copies, is salted, and
its own passages are replicated to every salt. An unmatched window may still have a match under
another salt, so such windows are repartitioned by full-length keys until no owner is too large.
Every pass resolves at least the owners' own windows, and two or three passes are typical.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import coalesce_to_empty_array, collect_sorted_structs
from reelrank.functions.arrow import list_lengths, split_rows
from reelrank.functions.numbers import deterministic_randint
from reelrank.llm.bwt import seen_earlier
from reelrank.llm.columns import unique_column_name
from reelrank.llm.minimizers import PIECE_SCHEMA, WindowRuns, find_shared_passages
from reelrank.llm.sieve import join_decisions
from reelrank.llm.words import apply_text_kernel
from reelrank.session import broadcast_if_small, materialize

_TEXT = ["doc_id", "version"]


def _text_hash() -> Column:
    return F.xxhash64("text")


def _total_bytes(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


@dataclass(frozen=True)
class SuffixSearch:
    """Finds duplicate substrings of at least `length` bytes. Other fields only affect performance.

    Texts are searched in pieces of `piece_bytes`. A task partitions about `block_keys` keys, or
    sorts the suffixes of about `shard_bytes` of text, which needs roughly 80x as much memory.
    """

    length: int = 50
    piece_bytes: int = 64 << 10
    block_keys: int = 600_000
    shard_bytes: int = 256 << 10

    def __post_init__(self):
        if min(self.length, self.piece_bytes, self.block_keys, self.shard_bytes) < 1:
            raise ValueError(
                "length, piece_bytes, block_keys and shard_bytes must be at least 1"
            )

    def _pieces(self, docs: DataFrame) -> DataFrame:
        """Split texts into overlapping pieces so that each window is in exactly one piece."""
        data = F.col("text").cast("binary")
        texts = docs.select(F.col("doc_id").cast("long"), _text_hash(), data)
        last_start = F.length("data") - self.length
        starts = F.sequence(F.lit(0), last_start, F.lit(self.piece_bytes))
        piece = F.substring(
            "data", F.col("start") + 1, self.piece_bytes + self.length - 1
        )
        return (
            texts.toDF("doc_id", "version", "data")
            .filter(F.isnotnull("doc_id") & (last_start >= 0))
            .withColumn("start", F.explode(starts))
            .select("doc_id", "version", "start", piece.alias("data"))
        )

    def _search_shard(self, shard: pa.Table) -> pa.Table:
        """Return the shard's duplicates as spans with an `end`, and unresolved windows as pieces."""
        sizes = pc.binary_length(shard["data"]).to_numpy() + 1
        ends = sizes.cumsum()
        concatenated = b"\0".join([*shard["data"].to_pylist(), b""])
        symbols = np.frombuffer(concatenated, np.uint8).astype(np.uint16)
        # End each passage with a non-byte sentinel so that no full window matches across passages.
        symbols[ends - 1] = 256
        rows = np.arange(len(shard), dtype=np.int32).repeat(sizes)
        is_full_window = np.arange(len(symbols)) < (ends - self.length)[rows]
        is_duplicate = seen_earlier(
            symbols, shard["doc_id"].to_numpy()[rows], self.length
        )

        def mask_to_pieces(mask: np.ndarray) -> pa.Table:
            start, end = (
                np.flatnonzero(np.diff(mask & is_full_window, prepend=False))
                .reshape(-1, 2)
                .T
            )
            offsets = (ends - sizes)[rows[start]]
            return WindowRuns(rows[start], start - offsets, end - offsets).as_pieces(
                shard, self.length
            )

        duplicates = mask_to_pieces(is_duplicate)
        unresolved = mask_to_pieces(~is_duplicate & shard["salted"].to_numpy()[rows])
        end = pc.add(duplicates["start"], pc.binary_length(duplicates["data"]))
        spans = duplicates.drop_columns("data").append_column("end", end)
        return pa.concat_tables([unresolved, spans], promote_options="default")

    def _search(self, passages: DataFrame) -> DataFrame:
        """Shard materialized passages by owner, salting skewed owners, and search each shard."""
        n_salts = F.ceil(F.sum(F.length("data")) / self.shard_bytes).alias("salts")
        skewed_owners = (
            passages.filter("NOT own").groupBy("owner").agg(n_salts).filter("salts > 1")
        )
        n_salts = F.coalesce("salts", F.lit(1))
        random_salt = F.array(
            deterministic_randint(n_salts, 0, "doc_id", "version", "start")
        )
        target_salts = F.when(
            F.col("own"), F.sequence(F.lit(0), n_salts - 1)
        ).otherwise(random_salt)
        n_shards = max(1, ceil(_total_bytes(passages, "data") / self.shard_bytes))
        return (
            passages.join(broadcast_if_small(skewed_owners), "owner", "left")
            .withColumns(
                {
                    "salt": F.explode(target_salts),
                    "salted": (n_salts > 1) & ~F.col("own"),
                }
            )
            .withColumn("shard", deterministic_randint(n_shards, 0, "owner", "salt"))
            .drop("owner", "own", "salt", "salts")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: self._search_shard(shard), f"{PIECE_SCHEMA}, end int"
            )
        )

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return the byte ranges to remove as (doc_id, version, start, end). They may overlap."""
        pieces = self._pieces(docs)
        n_bytes = _total_bytes(docs, "text") or 1
        pass_results = []
        # Pieces are partitioned by id, so all copies of a duplicate row would land in one task.
        if docs.agg(F.count("doc_id") > F.count_distinct("doc_id")).first()[0]:
            pieces = pieces.distinct()
        for seed in count():
            # A width just over half a window yields few keys while keeping chance matches rare.
            key_width = self.length if pass_results else ceil(self.length * 0.55)
            passages = find_shared_passages(
                pieces, n_bytes, self.length, key_width, self.block_keys, seed
            )
            pass_results.append(materialize(self._search(materialize(passages))))
            pieces = pass_results[-1].filter(F.isnull("end")).drop("end")
            if not (n_bytes := _total_bytes(pieces, "data")):
                return (
                    reduce(DataFrame.union, pass_results)
                    .filter(F.isnotnull("end"))
                    .drop("data")
                )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans` into a sorted list per doc_id and version."""
    window_spec = Window.partitionBy(_TEXT).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start")),
        )
        .select(*_TEXT, F.max("opening").over(window_spec).alias("first"), "end")
        .groupBy(*_TEXT, F.col("first").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy(_TEXT)
        .agg(collect_sorted_structs("start", "end"))
    )


def _remove_byte_spans(text: bytes, spans: np.ndarray) -> bytes:
    boundaries = [0, *spans.ravel().tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _remove_spans_from_chunk(chunk: pa.RecordBatch) -> pa.Array:
    texts = chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    spans = np.column_stack(chunk["spans"].flatten().flatten())
    return pa.array(
        map(_remove_byte_spans, texts, split_rows(spans, list_lengths(chunk["spans"]))),
        "binary",
    )


def remove_repeated_bytes(
    docs: DataFrame, search: SuffixSearch = SuffixSearch()
) -> DataFrame:
    """Remove from `text` every `search.length`-byte substring also found under a smaller `doc_id`.

    Substrings are matched against the original input, not the deduplicated text, and never span two
    documents. Adds `n_bytes` (before removal), `n_removed`, `removed_spans` (the maximal ranges of
    removed bytes, zero-based and end-exclusive) and `kept_bytes`. `text` is decoded from
    `kept_bytes`, with U+FFFD where a removal splits a character. Existing columns with these names
    are overwritten, and all others pass through unchanged.

    Every row is returned, so empty input gives empty output. A null text stays null and counts as
    empty. Duplicates within one text, or between rows with the same id, are not removed, and
    identical rows get identical results. Rows with a null id are excluded from matching. A very
    long text is searched in pieces, but a few full copies are held in memory during removal.
    """
    key_col, version_col, spans_col = (
        unique_column_name(docs, name) for name in ("key", "version", "spans")
    )
    merged_spans = _merge_overlapping_spans(search.repeated_spans(docs)).toDF(
        key_col, version_col, spans_col
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    kept_bytes = F.col("kept_bytes")
    columns = {
        "text": F.when(
            F.isnotnull("text"), F.make_valid_utf8(kept_bytes.cast("string"))
        ),
        "n_bytes": n_bytes,
        "n_removed": n_bytes - F.length(kept_bytes),
        "removed_spans": coalesce_to_empty_array(spans_col).cast(
            "array<struct<start: long, end: long>>"
        ),
    }
    return (
        join_decisions(docs, merged_spans, key_col, _text_hash() == F.col(version_col))
        .withColumn(
            "kept_bytes",
            apply_text_kernel(
                _remove_spans_from_chunk, "binary", F.col(spans_col).alias("spans")
            ),
        )
        .withColumns(columns)
        .drop(key_col, version_col, spans_col)
    )
