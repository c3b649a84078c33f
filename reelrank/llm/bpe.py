"""Byte-pair encoding and decoding with a fixed vocabulary in the `tokenizers` JSON format.

Text is normalised and pre-tokenized into pieces. Each piece starts as a doubly linked list with one
symbol per byte, and a priority queue orders its adjacent pairs by merge rank. Entries invalidated
by earlier merges are skipped when popped, so a piece of n bytes takes O(n log n) time. Decoding
concatenates the vocabulary's token strings.

The DataFrame functions overwrite existing columns with the same names as their output columns, and
return empty output for empty input. Even a very long text is held in memory in full, together with
its pieces and token ids.
"""

import json
import re
import struct
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.functions.arrow import (
    flatten_values,
    list_array_from_lengths,
    parent_row_indices,
)
from reelrank.llm.columns import with_struct_fields
from reelrank.llm.words import apply_text_kernel

# Limits for the per-task cache of token ids by piece, which takes about 25 MB when full.
_MAX_CACHED_PIECES = 170_000
_MAX_CACHED_PIECE_LENGTH = 32

# Bytes of text encoded per chunk. The token ids and decoded text take several times as much memory.
_CHUNK_SIZE = 1 << 20

# The split regex implied by the format's ByteLevel pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabularies map these bytes to the same code points, and all others to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
}

_NON_LATIN_CHAR = re.compile(r"[^\x00-\u021f]")

# Match any run of Unicode whitespace except a single space, where replacement would be a no-op.
_WHITESPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_IRREGULAR_WHITESPACE = re.compile(f"{_WHITESPACE}(?:{_WHITESPACE}+|(?<! ))")


def merge_symbols(
    symbols: Sequence[int],
    ranks: Sequence[Mapping[int, int]],
    merged_ids: Sequence[int],
) -> list[int]:
    """Merge adjacent `symbols`, by lowest rank and then leftmost, until no merge applies.

    A pair has rank `ranks[left][right]` and merges into `merged_ids[rank]`. Heap entries are encoded
    as rank * size + position, and are stale unless they match `pending` at that position.
    """
    tokens, size = list(symbols), len(symbols)
    heap, pending = [], [None] * size
    for left in range(size - 1):
        if (rank := ranks[tokens[left]].get(tokens[left + 1])) is not None:
            pending[left] = entry = rank * size + left
            heappush(heap, entry)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while heap:
        entry = heappop(heap)
        left = entry % size
        if pending[left] != entry:
            continue
        right = next_pos[left]
        before, after = prev_pos[left], next_pos[right]
        next_pos[left], prev_pos[after] = after, left
        merged = tokens[left] = merged_ids[entry // size]
        tokens[right] = pending[right] = pending[left] = None
        if before >= 0:
            pending[before] = None
            if (rank := ranks[tokens[before]].get(merged)) is not None:
                pending[before] = entry = rank * size + before
                heappush(heap, entry)
        if after < size and (rank := ranks[merged].get(tokens[after])) is not None:
            pending[left] = entry = rank * size + left
            heappush(heap, entry)
    return [symbol for symbol in tokens if symbol is not None]


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = all(char in _CHAR_TO_BYTE for char in token)
    return bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, bypassing the Greek final-sigma rule."""
    return text.replace("Σ", "σ").lower()


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(_IRREGULAR_WHITESPACE.sub, " ")
    raise ValueError(f"unsupported normalizer: {step}")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_SPLIT
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _depends_on_unicode_version(char: str) -> bool:
    is_new = unicodedata.ucd_3_2_0.category(char) == "Cn"
    return is_new and unicodedata.category(char) != "So"


class _PreTokenizer:
    """Normalises text and splits it into pieces that are encoded independently."""

    def __init__(self, spec: dict):
        self._normalizers = list(
            map(_build_normalizer, _steps(spec["normalizer"], "normalizers"))
        )
        split_steps = _steps(spec["pre_tokenizer"], "pretokenizers")
        self._pattern = regex.compile(_get_split_pattern(split_steps))
        empty_vocab_spec = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._tables = Tokenizer.from_str(json.dumps(empty_vocab_spec))

    def __call__(self, text: str) -> list[str]:
        if any(map(_depends_on_unicode_version, set(_NON_LATIN_CHAR.findall(text)))):
            return self._by_format_tables(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text, concurrent=False)

    def _by_format_tables(self, text: str) -> list[str]:
        """Pre-tokenize with the `tokenizers` library.

        This is the slower fallback for newer characters, where Python's Unicode tables may differ.
        """
        if self._tables.normalizer is not None:
            text = self._tables.normalizer.normalize_str(text)
        pieces = self._tables.pre_tokenizer.pre_tokenize_str(text)
        return [_token_to_bytes(piece).decode() for piece, _ in pieces]


class _PieceCache(dict):
    """Cache of packed token ids by piece, populated on a miss and cleared when full."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = [{} for _ in range(max(vocab.values()) + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank
        self._products = [vocab[left + right] for left, right in merges]
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner_ids = [vocab[char] for char in alphabet]
        self._last_ids = [vocab[char + word_suffix] for char in alphabet]

    def __missing__(self, piece: str) -> bytes:
        data, inner_ids = piece.encode(), self._inner_ids
        symbols = [inner_ids[byte] for byte in data]
        symbols[-1] = self._last_ids[data[-1]]
        merged = merge_symbols(symbols, self._ranks, self._products)
        packed = struct.pack(f"<{len(merged)}I", *merged)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


class BytePairCodec:
    """Byte-level BPE encoder and decoder, with an optional end-of-word suffix.

    Packed token ids are little-endian unsigned 32-bit integers. A spec with unsupported options
    raises ValueError.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        decoder = spec["decoder"] and spec["decoder"]["type"]
        unsupported = [
            model.get(name) for name in ("dropout", "continuing_subword_prefix")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported += [
            token["normalized"] and spec["normalizer"] for token in added_tokens
        ]
        unsupported += [model.get("ignore_merges"), decoder not in (None, "ByteLevel")]
        if model["type"] != "BPE" or any(unsupported):
            raise ValueError("only plain byte-level BPE is supported")

        self._split = _PreTokenizer(spec)
        self._pieces = _PieceCache(model)

        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder in the spec, tokens are output verbatim and joined with spaces.
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if decoder else (str.encode, b" ")
        )
        vocab = model["vocab"] | self._added
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._known_ids = np.array(sorted(id_to_bytes))

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a tokenizer file on the driver. The codec is serialised to the tasks that use it."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode_packed(self, text: str) -> bytes:
        parts = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                parts.append(struct.pack("<I", self._added[segment]))
            else:
                parts.extend(map(self._pieces.__getitem__, self._split(segment)))
        return b"".join(parts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        packed = [
            self.encode_packed(text.decode(errors="replace")) for text in raw_texts
        ]
        return list_array_from_lengths(
            np.frombuffer(b"".join(packed), "<i4"), [len(p) // 4 for p in packed]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = flatten_values(id_lists)
        is_known = np.isin(ids, self._known_ids)
        counts = np.bincount(
            parent_row_indices(id_lists)[is_known], minlength=len(id_lists)
        )
        tokens = list_array_from_lengths(
            self._strings.take(ids[is_known].astype(np.int32)), counts
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` for the full `text` of each row. Null or empty text gives an empty array.

    Special tokens are not inserted, but any that appear in the text are encoded with their own ids.
    """
    ids = apply_text_kernel(
        lambda chunk: codec.encode(chunk["text"]), "array<int>", chunk_bytes=_CHUNK_SIZE
    )
    return docs.withColumn("token_ids", ids)


def decode_documents(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a `decoded` column.

    Null arrays decode to an empty string, and null or unknown ids are skipped.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("token_ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` and their `decoded` text in one pass, so each task holds only one codec."""

    def process_chunk(chunk: pa.RecordBatch) -> pa.Array:
        ids = codec.encode(chunk["text"])
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    return_type = "struct<token_ids: array<int>, decoded: string>"
    return with_struct_fields(
        docs, apply_text_kernel(process_chunk, return_type, chunk_bytes=_CHUNK_SIZE)
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one pass, adding `packed_ids` (token ids as bytes) and `decoded`.

    Both are empty for null or empty text. Rows are encoded independently, without a shuffle.
    """

    def process_chunk(chunk: pa.RecordBatch) -> pa.Array:
        ids = codec.encode(chunk["text"])
        buffers = [
            None,
            pa.py_buffer(ids.offsets.to_numpy() * 4),
            ids.values.buffers()[1],
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
        return pa.StructArray.from_arrays(
            [packed, codec.decode(ids)], ["packed_ids", "decoded"]
        )

    return_type = "struct<packed_ids: binary, decoded: string>"
    return with_struct_fields(
        docs, apply_text_kernel(process_chunk, return_type, chunk_bytes=_CHUNK_SIZE)
    )
