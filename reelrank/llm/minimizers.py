"""Co-locate identical byte windows of a corpus without shuffling one record per byte.

Each window is keyed by its minimizer, the minimum hash of its fixed-width substrings (Roberts et
al., 2004). Identical windows have the same key, as do most adjacent windows, so there are few keys.
A key that occurs in only one document is discarded. Every other key is owned by the earliest piece
of text containing it, and all its windows are routed to that owner. A duplicated passage has the
same owner throughout, so it is shuffled once, as a single row.

Pieces are partitioned into blocks, and each block deduplicates its keys. A hot key that occurs in a
third of all documents therefore costs only one record per block.
"""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from reelrank.functions.arrow import (
    flatten_values,
    list_array_from_lengths,
    list_lengths,
)
from reelrank.functions.hashing import splitmix64
from reelrank.functions.numbers import deterministic_randint
from reelrank.llm.words import chunk_slices

# `data` holds a text's bytes from offset `start`. `version` distinguishes texts that share an id.
PIECE_SCHEMA = "doc_id long, version long, start int, data binary"

_KEY_LIST_SCHEMA = (
    "bucket int, block int, keys array<int>, docs array<long>, starts array<int>,"
    " shared array<boolean>"
)
_KEY_OWNER_SCHEMA = "block int, bucket int, keys array<int>, owners array<long>"

# Hash text in slices small enough for the working arrays to fit in the CPU cache.
_SLICE_BYTES = 32 << 10
_MAX_TASKS = 1 << 17


class WindowRuns(NamedTuple):
    """Runs of consecutive windows with start offsets in [`first`, `end`) of the piece at `row`."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def as_pieces(self, pieces: pa.Table, length: int) -> pa.Table:
        """Slice `pieces` into one piece per run, covering exactly its `length`-byte windows."""
        texts = pieces["data"].to_pylist()
        bounds = (field.tolist() for field in self)
        data = [
            texts[row][first : end + length - 1] for row, first, end in zip(*bounds)
        ]
        starts = (pieces["start"].to_numpy()[self.row] + self.first).astype(np.int32)
        rows = (
            pieces.select(["doc_id", "version"])
            .take(self.row)
            .append_column("start", [starts])
        )
        return rows.append_column("data", pa.array(data, pa.binary()))


def _factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _compute_owner_ids(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return splitmix64(doc_ids).view(np.int64) ^ starts


def _collect_lists_by(
    group_col: str, groups: np.ndarray, constants: pa.Table, **fields: np.ndarray
) -> pa.Table:
    """Return one row per group, with the first row of `constants` and each field as a list."""
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    group_ids, counts = np.unique(groups.astype(np.int32), return_counts=True)
    rows = constants.take(np.zeros(len(group_ids), np.int64)).add_column(
        0, group_col, [group_ids]
    )
    for field, values in fields.items():
        rows = rows.append_column(field, list_array_from_lengths(values[order], counts))
    return rows


def _find_owners(bucket: pa.Table) -> pa.Table:
    """Return, for each block, the owners of its keys that occur in multiple documents."""
    keys, doc_ids, starts = (
        flatten_values(bucket[name]) for name in ("keys", "docs", "starts")
    )
    codes = _factorize_keys(keys)
    is_shared = flatten_values(bucket["shared"])
    matches = np.flatnonzero(is_shared | (np.bincount(codes)[codes] > 1))
    matches = matches[np.lexsort((starts[matches], doc_ids[matches], codes[matches]))]
    _, first_idx, group = np.unique(
        codes[matches], return_index=True, return_inverse=True
    )
    owner_idx = matches[first_idx][group]
    is_multi_doc = (
        np.bincount(
            group, is_shared[matches] | (doc_ids[matches] != doc_ids[owner_idx])
        )
        > 0
    )[group]
    matches = matches[is_multi_doc]
    owner_idx = owner_idx[is_multi_doc]
    blocks = bucket["block"].to_numpy().repeat(list_lengths(bucket["keys"]))[matches]
    owners = _compute_owner_ids(doc_ids[owner_idx], starts[owner_idx])
    return _collect_lists_by(
        "block", blocks, bucket.select(["bucket"]), keys=keys[matches], owners=owners
    )


@dataclass(frozen=True)
class _WindowKeyer:
    """Keys `length`-byte windows by their `width`-byte minimizer, hashed into `buckets` buckets."""

    length: int
    width: int
    buckets: int
    seed: int

    def _minimizers(self, text: bytes) -> np.ndarray:
        """Return the minimum hash of the window at each offset, zero-padding past the end."""
        padded = text + bytes(self.length + 8)
        words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        words = words << np.uint64(8 * max(0, 8 - self.width))
        words ^= words >> np.uint64(29)
        offsets = [*range(0, self.width - 8, 8), max(0, self.width - 8)]
        factors = splitmix64(
            np.arange(len(offsets)) + (self.seed + 1 << 32)
        ) | np.uint64(1)
        hashes_per_window = self.length - self.width + 1
        covered = 1
        hashes = np.zeros(len(text) + hashes_per_window - 1, np.uint64)
        for offset, factor in zip(offsets, factors):
            hashes += words[offset : offset + len(hashes)] * factor
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _runs(self, data: pa.ChunkedArray) -> tuple[WindowRuns, np.ndarray]:
        """Return the runs of windows that share a minimizer, and the key of each run.

        A key holds the bucket in its high bits, followed by 32 more hash bits.
        """
        chunk_runs = []
        for chunk in chunk_slices(data, _SLICE_BYTES):
            texts = data[chunk].to_pylist()
            sizes = np.array([len(text) for text in texts])
            offsets = sizes.cumsum() - sizes
            n_windows = sizes - self.length + 1
            minimizers = self._minimizers(b"".join(texts))
            is_boundary = np.ones(len(minimizers) + 1, bool)
            is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
            is_boundary[offsets] = is_boundary[offsets + n_windows] = True
            bounds = np.flatnonzero(is_boundary)
            counts = np.diff(np.searchsorted(bounds, offsets), append=len(bounds) - 1)
            row = np.arange(len(texts)).repeat(counts)
            valid = np.flatnonzero(bounds[:-1] < (offsets + n_windows)[row])
            row = row[valid]
            fields = (
                row + chunk.start,
                bounds[valid] - offsets[row],
                bounds[valid + 1] - offsets[row],
            )
            chunk_runs.append(
                (
                    *(field.astype(np.int32) for field in fields),
                    minimizers[bounds[valid]],
                )
            )
        *fields, minimizers = map(np.concatenate, zip(*chunk_runs))
        return WindowRuns(*fields), (
            splitmix64(minimizers) % np.uint64(self.buckets << 32)
        ).view(np.int64)

    def list_keys(self, block: pa.Table) -> pa.Table:
        """Return a block's distinct keys, each with its earliest piece and a `shared` flag.

        `shared` is true if the key occurs in more than one of the block's documents.
        """
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        runs, keys = self._runs(block["data"])
        codes = _factorize_keys(keys)
        doc_ids = block["doc_id"].to_numpy()[runs.row]
        first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        is_shared = np.zeros(len(first_idx), bool)
        is_shared[codes[doc_ids != doc_ids[first_idx][codes]]] = True
        return _collect_lists_by(
            "bucket",
            keys[first_idx] >> 32,
            block.select(["block"]),
            keys=keys[first_idx].astype(np.int32),
            docs=doc_ids[first_idx],
            starts=block["start"].to_numpy()[runs.row[first_idx]],
            shared=is_shared,
        )

    def cut_passages(self, block: pa.Table, key_owners: pa.Table) -> pa.Table:
        """Extract maximal runs of windows with one owner. `own` marks runs in the owner's piece."""
        buckets = (
            key_owners["bucket"]
            .to_numpy()
            .repeat(list_lengths(key_owners["keys"]))
            .astype(np.int64)
        )
        shared_keys = pa.array(
            buckets << 32 | flatten_values(key_owners["keys"]).view(np.uint32)
        )
        runs, keys = self._runs(block["data"])
        key_idx = pc.index_in(keys, shared_keys)
        is_candidate = key_idx.is_valid().to_numpy(zero_copy_only=False)
        row, first, end = (field[is_candidate] for field in runs)
        owners = flatten_values(key_owners["owners"])[key_idx.drop_null().to_numpy()]
        is_start = np.ones(len(row), bool)
        is_start[1:] = (
            (row[1:] != row[:-1])
            | (first[1:] != end[:-1])
            | (owners[1:] != owners[:-1])
        )
        passages = WindowRuns(
            row[is_start], first[is_start], end[np.roll(is_start, -1)]
        )
        owners = owners[is_start]
        piece_ids = _compute_owner_ids(
            block["doc_id"].to_numpy(), block["start"].to_numpy()
        )
        pieces = passages.as_pieces(block, self.length).append_column("owner", [owners])
        return pieces.append_column("own", [owners == piece_ids[passages.row]])


def find_shared_passages(
    pieces: DataFrame,
    n_bytes: int,
    length: int,
    width: int,
    keys_per_block: int,
    seed: int = 0,
) -> DataFrame:
    """Extract from `pieces` the `length`-byte windows that may also occur in another document.

    The result has the piece schema plus `owner`, which is the same for all identical windows, and
    `own`, which marks passages from the owner itself, in the earliest document with their keys.
    `n_bytes` is the total input size, and each piece must be at least one window long. Keys are
    computed from `width`-byte substrings, with about `keys_per_block` keys per task.
    """
    n_blocks = ceil(2 * n_bytes / (length - width + 2) / keys_per_block)
    keyer = _WindowKeyer(length, width, n_blocks, seed)

    def partition_and_group(df: DataFrame, key: str) -> GroupedData:
        # Partition by id, since hash partitioning so few large groups would skew the tasks.
        return df.repartitionById(min(n_blocks, _MAX_TASKS), key).groupBy(key)

    block_id = deterministic_randint(n_blocks, seed, "doc_id", "version", "start").cast(
        "int"
    )
    blocks = partition_and_group(pieces.withColumn("block", block_id), "block")
    key_lists = blocks.applyInArrow(
        lambda block: keyer.list_keys(block), _KEY_LIST_SCHEMA
    )
    key_owners = partition_and_group(key_lists, "bucket").applyInArrow(
        _find_owners, _KEY_OWNER_SCHEMA
    )
    return blocks.cogroup(partition_and_group(key_owners, "block")).applyInArrow(
        lambda block, owners: keyer.cut_passages(block, owners),
        f"{PIECE_SCHEMA}, owner long, own boolean",
    )
