"""Cross-document passage deduplication using fixed-block anchors.

1. Split each document into non-overlapping blocks (anchors) of half the window length. Every window
   of words contains a full anchor, so only one position in seven is indexed for a window of 13.
2. Probe that index with every rolling block. When a probe matches an anchor from an earlier
   document, both the probe and the anchor are recorded as hits.
3. Extend each hit left and right to every full window that contains it. Matching extensions confirm
   a duplicate. They are grouped by fingerprint rather than compared pairwise, so a passage that
   appears in a million documents costs a million records.
4. Merge overlapping or adjacent duplicate windows into maximal spans and remove them.

A key that occurs several times in one chunk of text is resolved locally and shuffled by key for
only one or two of its positions, so frequent passages do not cause bucket skew.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import (
    expand_ranges,
    list_array_from_lengths,
    parent_row_indices,
    split_rows,
)
from reelrank.functions.hashing import splitmix64
from reelrank.llm.columns import unique_column_name, with_struct_fields
from reelrank.llm.packets import FAN_OUT, PACKET_SCHEMA, ShuffleRoute
from reelrank.llm.words import (
    chunk_slices,
    apply_text_kernel,
    rolling_hashes,
    split_words,
    text_chunks,
)

# Bytes of input text per bucket, which yields about a million window records.
BUCKET_BYTES = 8 << 20

# Bytes of text tokenized at a time; this needs about 20x as much memory. Several slices are sent
# together because larger packets compress better.
_SLICE_BYTES = 1 << 20

# Dtypes of shuffled records: (key, doc_id, position), or just (doc_id, position) for matches.
_PROBE_DTYPES = np.uint32, np.int64, np.int32
_EXTENSION_DTYPES = np.uint64, np.int64, np.int64
_MATCH_DTYPES = np.int64, np.int64

_RUNS_SCHEMA = "doc_id long, places array<struct<first: long, last: long>>"
_NO_DOCUMENT = np.iinfo(np.int64).max
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_RESULT_SCHEMA = (
    "struct<text: string, n_words: long, n_removed: long,"
    " removed_spans: array<struct<start: long, end: long>>>"
)


class _WordPositions:
    """Each word's `row`, offset in that row (`start`) and remaining word count (`left`)."""

    def __init__(self, chunk: pa.RecordBatch):
        words = split_words(chunk["text"])
        self.hashes = words.hashes()
        self.counts = words.counts
        self.row = words.rows()
        self.firsts = self.counts.cumsum() - self.counts
        self.start = np.arange(len(self.row)) - self.firsts[self.row]
        self.left = self.counts[self.row] - self.start


def _apply_in_slices(
    kernel: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], chunk: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Apply `kernel` to each slice of a chunk and concatenate the resulting arrays."""
    results = [
        kernel(chunk[row_slice])
        for row_slice in chunk_slices(chunk["text"], _SLICE_BYTES)
    ]
    return map(np.concatenate, zip(*results))


def _get_text_bytes(chunk: pa.RecordBatch) -> list[bytes | None]:
    return chunk["text"].cast(pa.large_binary()).to_pylist()


def _min_doc_per_code(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Return the minimum document id for each code."""
    min_doc_ids = np.full(codes.max(initial=0) + 1, _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, codes, docs)
    return min_doc_ids


def _group_runs_by_document(docs: np.ndarray, places: np.ndarray) -> pa.Table:
    """Return one row per document in a bucket, with consecutive positions merged into runs."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    is_run_start = np.append(True, (docs[1:] != docs[:-1]) | (np.diff(places) > 1))
    runs = pa.record_batch(
        {"first": places[is_run_start], "last": places[np.roll(is_run_start, -1)]}
    )
    ids, counts = np.unique(docs[is_run_start], return_counts=True)
    return pa.table(
        {
            "doc_id": ids,
            "places": list_array_from_lengths(runs.to_struct_array(), counts),
        }
    )


def _places(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Expand the runs in `chunk` into arrays of row indices and positions."""
    run_firsts, run_lasts = (
        bound.to_numpy() for bound in chunk["places"].flatten().flatten()
    )
    lengths = run_lasts - run_firsts + 1
    return np.repeat(parent_row_indices(chunk["places"]), lengths), expand_ranges(
        run_firsts, lengths
    )


def _route_records(
    routes: np.ndarray,
    fields: list[np.ndarray],
    needs_lookup: np.ndarray,
    is_resolved: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Route `needs_lookup` records by key and `is_resolved` records by document id."""
    keys, doc_ids, positions = fields
    routes = np.concatenate([routes[needs_lookup], splitmix64(doc_ids[is_resolved])])
    keys = np.concatenate([keys[needs_lookup], np.zeros_like(keys[is_resolved])])
    doc_ids = np.concatenate([doc_ids[needs_lookup], doc_ids[is_resolved]])
    positions = np.concatenate([positions[needs_lookup], ~positions[is_resolved]])
    return routes, [keys, doc_ids, positions]


def _remove_word_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove the words in each (start, end) span from `text`, along with trailing whitespace."""
    is_space = _IS_WHITESPACE[np.frombuffer(text, np.uint8)]
    word_offsets = np.append(
        np.flatnonzero(~is_space & np.append(True, is_space[:-1])), len(text)
    )
    boundaries = [0, *word_offsets[spans.ravel()].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


@dataclass(frozen=True)
class _PassageSearch:
    """Kernels for one search. Records are (key, doc_id, position); ~position means resolved."""

    window: int
    ids_repeat: bool
    probes: ShuffleRoute
    extensions: ShuffleRoute
    found: ShuffleRoute

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _tags(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Return high bits for each text's positions, to distinguish texts that share an id."""
        if not self.ids_repeat:
            return np.zeros(len(chunk), np.int64)
        return np.array(
            [zlib.crc32(text or b"") >> 1 << 32 for text in _get_text_bytes(chunk)],
            np.int64,
        )

    def _to_documents(self, docs: np.ndarray, places: np.ndarray) -> pa.Table:
        """Route positions to their document's bucket, clearing any resolved marker."""
        return pa.table(
            self.found.send(splitmix64(docs), [docs, np.maximum(places, ~places)])
        )

    def _rolling_blocks(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = _WordPositions(chunk)
        is_full_block = words.left >= self.block
        doc_ids = chunk["doc_id"].to_numpy()[words.row[is_full_block]]
        starts = words.start[is_full_block]
        return (
            rolling_hashes(words.hashes, self.block)[is_full_block],
            doc_ids,
            starts.astype(np.int32),
        )

    def send_probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit every rolling block as a probe. Those that start on a block boundary are anchors."""
        for chunk in text_chunks(batches):
            hashes, doc_ids, starts = _apply_in_slices(
                self._rolling_blocks, chunk.sort_by("doc_id")
            )

            # For a block duplicated in this chunk, others need only its first anchor and last probe.
            is_duplicate = pd.Index(hashes).duplicated(keep=False)
            probes = np.flatnonzero(is_duplicate)
            anchors = probes[starts[probes] % self.block == 0]
            needs_lookup = ~is_duplicate
            needs_lookup[probes[~pd.Index(hashes[probes]).duplicated(keep="last")]] = (
                True
            )
            needs_lookup[
                anchors[~pd.Index(hashes[anchors]).duplicated(keep="first")]
            ] = True

            # 32-bit keys are enough because the extension step filters out false positives.
            fields = [hashes.astype(np.uint32), doc_ids, starts]
            yield self.probes.send(
                *_route_records(
                    hashes >> np.uint64(32), fields, needs_lookup, is_duplicate
                )
            )

    def find_hits(
        self, keys: np.ndarray, docs: np.ndarray, starts: np.ndarray
    ) -> pa.Table:
        """Index and probe one bucket's anchors, returning both the probe and anchor of each hit."""
        is_hit = starts < 0
        anchors = np.flatnonzero(~is_hit & (starts % self.block == 0))
        anchor_codes, anchor_keys = pd.factorize(keys[anchors])
        min_anchor_doc = _min_doc_per_code(anchor_codes, docs[anchors])

        match_codes = pd.Index(anchor_keys).get_indexer(keys)
        probes = np.flatnonzero(
            ~is_hit & (match_codes >= 0) & (min_anchor_doc[match_codes] < docs)
        )
        max_probe_doc = min_anchor_doc.copy()
        np.maximum.at(max_probe_doc, match_codes[probes], docs[probes])
        is_hit[probes] = True
        is_hit[anchors[max_probe_doc[anchor_codes] > docs[anchors]]] = True
        return self._to_documents(docs[is_hit], starts[is_hit])

    def _windows_around_hits(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return (route, key, doc_id, position) of windows around hits, deduplicated per text."""
        words = _WordPositions(chunk)
        rows, starts = _places(chunk)
        hits = (words.firsts[rows] + starts)[starts < words.counts[rows]]
        is_candidate = np.zeros(len(words.row), bool)
        for offset in range(self.window - self.block + 1):
            is_candidate[np.maximum(hits - offset, 0)] = True
        candidates = np.flatnonzero(is_candidate & (words.left >= self.window))

        keys = rolling_hashes(words.hashes, self.window)
        text_ids = np.stack([chunk["doc_id"].to_numpy(), self._tags(chunk)])
        text_codes = np.unique(text_ids, axis=1, return_inverse=True)[1][
            words.row[candidates]
        ]
        candidates = candidates[
            ~pd.Index(text_codes << 32 | pd.factorize(keys[candidates])[0]).duplicated()
        ]
        doc_ids, tags = text_ids[:, words.row[candidates]]
        routes = rolling_hashes(words.hashes, self.window, seed=1)[candidates]
        return routes, keys[candidates], doc_ids, tags | words.start[candidates]

    def send_extensions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit the fingerprint of every full window that contains a hit."""
        for chunk in text_chunks(batches):
            routes, keys, doc_ids, positions = _apply_in_slices(
                self._windows_around_hits, chunk
            )
            codes, _ = pd.factorize(keys)
            is_duplicate = doc_ids > _min_doc_per_code(codes, doc_ids)[codes]
            yield self.extensions.send(
                *_route_records(
                    routes, [keys, doc_ids, positions], ~is_duplicate, is_duplicate
                )
            )

    def confirm(
        self, keys: np.ndarray, docs: np.ndarray, places: np.ndarray
    ) -> pa.Table:
        """Return the windows in one bucket that also occur in an earlier document."""
        codes, _ = pd.factorize(keys)
        is_duplicate = (places < 0) | (docs > _min_doc_per_code(codes, docs)[codes])
        return self._to_documents(docs[is_duplicate], places[is_duplicate])

    def cut(self, chunk: pa.RecordBatch) -> pa.Array:
        """Merge each text's confirmed windows into maximal spans and remove them."""
        words = _WordPositions(chunk)
        texts = _get_text_bytes(chunk)
        rows, positions = _places(chunk)
        starts = positions ^ self._tags(chunk)[rows]
        confirmed = (words.firsts[rows] + starts)[starts < words.counts[rows]]
        # Each window is confirmed only once per text, so find all of its occurrences in that text.
        keys = rolling_hashes(words.hashes, self.window) + words.row.astype(np.uint64)
        matches = np.flatnonzero(
            pd.Index(keys).isin(keys[confirmed]) & (words.left >= self.window)
        )

        is_span_start = np.ones(len(matches), bool)
        is_span_start[1:] = (np.diff(matches) > self.window) | (
            np.diff(words.row[matches]) > 0
        )
        first_windows = matches[is_span_start]
        last_windows = matches[np.roll(is_span_start, -1)]
        spans = np.column_stack(
            [words.start[first_windows], words.start[last_windows] + self.window]
        )
        n_spans = np.bincount(words.row[first_windows], minlength=len(chunk))
        n_removed = np.bincount(
            words.row[first_windows], spans[:, 1] - spans[:, 0], len(chunk)
        )
        cleaned_texts = [
            _remove_word_spans(text, text_spans) if len(text_spans) else text
            for text, text_spans in zip(texts, split_rows(spans, n_spans))
        ]
        span_structs = pa.StructArray.from_arrays(
            list(spans.T.copy()), ["start", "end"]
        )
        columns = {
            "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": n_removed.astype(np.int64),
            "removed_spans": list_array_from_lengths(span_structs, n_spans),
        }
        return pa.record_batch(columns).to_struct_array()


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs under a smaller `doc_id`.

    Windows are matched against the original input, not the deduplicated text. Adds `n_words`
    (before removal), `n_removed` and `removed_spans`, the maximal (start, end) ranges of removed
    words, zero-based and end-exclusive. The remaining words keep their spacing.

    Every row is returned. Null texts and texts shorter than a window are unchanged. Duplicates
    within one text, or between rows with the same id, are not removed. Rows with a null id are
    excluded from matching. Windows are treated as equal if they share a bucket and a 64-bit
    fingerprint, which gives a false positive for about one window in 10^13. Existing columns with
    the output names are overwritten, and empty input gives empty output. A very long text is
    tokenized in a single task, using about 20x its size in memory.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    docs_with_id = docs.where(F.isnotnull("doc_id"))
    texts = docs_with_id.select(F.col("doc_id").cast("long"), "text").toDF(
        "doc_id", "text"
    )
    duplicate_id_check = F.count("*") > F.count_distinct("doc_id")
    total_bytes, has_duplicate_ids = texts.agg(
        F.sum(F.octet_length("text")), duplicate_id_check
    ).first()
    n_buckets = math.ceil((total_bytes or 1) / bucket_bytes)
    routes = (
        ShuffleRoute(dtypes, n_buckets, fan_out)
        for dtypes in (_PROBE_DTYPES, _EXTENSION_DTYPES, _MATCH_DTYPES)
    )
    search = _PassageSearch(window, has_duplicate_ids, *routes)

    probes = texts.mapInArrow(search.send_probes, PACKET_SCHEMA)
    hit_packets = search.probes.deliver(probes, search.find_hits, PACKET_SCHEMA)
    hits = search.found.deliver(hit_packets, _group_runs_by_document, _RUNS_SCHEMA)
    key_col = unique_column_name(docs, "owner")
    positions_col = unique_column_name(docs, "places")
    join_condition = F.col("doc_id") == F.col(key_col)
    # Carry all columns through both joins so that Spark reuses a single shuffle of the texts.
    other_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns
    ]
    extensions = (
        docs_with_id.join(hits.toDF(key_col, positions_col), join_condition)
        .select(key_col, "text", positions_col, F.struct(*other_cols))
        .toDF("doc_id", "text", "places", "others")
        .mapInArrow(search.send_extensions, PACKET_SCHEMA)
    )
    confirmed = search.extensions.deliver(extensions, search.confirm, PACKET_SCHEMA)
    duplicates = search.found.deliver(
        confirmed, _group_runs_by_document, _RUNS_SCHEMA
    ).toDF(key_col, positions_col)

    annotated_docs = docs_with_id.join(duplicates, join_condition, "left").drop(key_col)
    docs_without_id = docs.where(F.isnull("doc_id")).withColumn(
        positions_col, F.lit(None)
    )
    result = apply_text_kernel(
        search.cut,
        _RESULT_SCHEMA,
        F.col(positions_col).alias("places"),
        chunk_bytes=_SLICE_BYTES,
    )
    return with_struct_fields(annotated_docs.union(docs_without_id), result).drop(
        positions_col
    )
