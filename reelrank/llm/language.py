"""Language identification with unigram models that marginalise over all segmentations of a text.

Each language assigns a probability to every subword piece in a fixed public vocabulary. A term's
likelihood is the sum, over all its segmentations, of the product of the piece probabilities,
which the forward algorithm computes in a single pass. The probabilities are fitted by
expectation-maximisation (EM); the vocabulary itself is never trained.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import with_struct_fields
from reelrank.llm.words import chunk_slices, apply_text_kernel, split_terms, text_chunks
from reelrank.session import materialize

UNDETERMINED = "und"

# Limit on languages x pieces. The model is shipped to every task and takes 256 MB at this size.
MAX_MODEL_CELLS = 1 << 25

# Fraction of each language's probability mass spread uniformly, so no piece has zero probability.
_SMOOTHING = 1e-3

# Each distinct term is scored once per chunk, so large chunks save work. Lattices need far more
# memory than their terms, so they are built for a small slice of terms at a time.
_TEXT_CHUNK_BYTES = 8 << 20
_LATTICE_BYTES = 128 << 10


def read_vocabulary(path: str) -> list[bytes]:
    """Read the pieces from a rank file, which has a base64-encoded piece and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line]


class PieceTrie:
    """Vocabulary trie with vectorised lookup from many positions in many terms at once.

    Every single byte is included as a piece, so any term can be segmented.
    """

    def __init__(self, pieces: Sequence[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        self.pieces = [
            piece for piece in dict.fromkeys([*pieces, *single_bytes]) if piece
        ]
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def occurrences(
        self, data: np.ndarray, end_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, length and id of each piece in `data` ending by `end_offsets[start]`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            length = len(matches) + 1
            nodes = (
                self._branches.get_indexer(nodes * 256 + data[starts + length - 1]) + 1
            )
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[matched], np.full(len(matched), length), piece_ids[matched])
            )
            active = (nodes > 0) & (starts + length < end_offsets[starts])
            starts, nodes = starts[active], nodes[active]
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """Segmentation lattice for a batch of terms: one node per byte boundary, one edge per piece.

    Each term is prefixed with a space, which is how vocabularies mark the start of a word.
    """

    def __init__(self, terms: pa.Array, trie: PieceTrie):
        sizes = pc.binary_length(terms).to_numpy().astype(np.int64) + 1
        prefixed_terms = pc.utf8_replace_slice(terms, 0, 0, " ")
        data = np.frombuffer(prefixed_terms.buffers()[2], np.uint8, sizes.sum())
        byte_to_term = np.repeat(np.arange(len(terms)), sizes)
        self.last = sizes.cumsum() + np.arange(len(terms))
        self.first = self.last - sizes

        starts, lengths, piece_ids = trie.occurrences(
            data, sizes.cumsum()[byte_to_term]
        )
        term_ids = byte_to_term[starts]
        depth = starts + term_ids + lengths - self.first[term_ids]
        order = np.argsort(depth.astype(np.min_scalar_type(sizes.max())), kind="stable")
        self.term = term_ids[order]
        self.piece = piece_ids[order]
        self.source = starts[order] + self.term
        self.target = self.source + lengths[order]
        # Edges with the same depth and length share no node, so they can be relaxed together.
        boundaries = np.flatnonzero(np.diff(depth[order]) | np.diff(lengths[order])) + 1
        self._steps = [
            slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(order)])
        ]

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return, per node, the log of the total weight of all paths from its term's first node."""
        return self._sweep(
            log_weights, self.first, self.source, self.target, self._steps
        )

    def backward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return, per node, the log of the total weight of all paths to its term's last node."""
        return self._sweep(
            log_weights, self.last, self.target, self.source, self._steps[::-1]
        )

    def _sweep(
        self,
        log_weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        log_totals = np.full((self.last[-1] + 1, *log_weights.shape[1:]), -np.inf)
        log_totals[start_nodes] = 0
        for step in steps:
            incoming = log_totals.take(sources[step], axis=0) + log_weights[step]
            log_totals[targets[step]] = np.logaddexp(
                log_totals.take(targets[step], axis=0), incoming
            )
        return log_totals


@dataclass(frozen=True)
class LanguageModel:
    """Unigram piece probabilities for each language.

    `log_probabilities` has one row per piece in `trie` and one column per language.
    """

    languages: list[str]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def log_likelihoods(
        self, terms: pa.Array, lang_slice: slice = slice(None)
    ) -> np.ndarray:
        """Return a terms x languages matrix of log-likelihoods, marginalised over segmentations."""
        log_probs = np.ascontiguousarray(self.log_probabilities[:, lang_slice])
        result = np.empty((len(terms), log_probs.shape[1]))
        for term_slice in chunk_slices(terms, _LATTICE_BYTES):
            lattice = Lattice(terms[term_slice], self.trie)
            result[term_slice] = lattice.forward(log_probs.take(lattice.piece, axis=0))[
                lattice.last
            ]
        return result

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the expected count of each (piece, language) cell in (lang, term, n) rows (E-step)."""
        counts = np.zeros(self.log_probabilities.size)
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], pa.array(self.languages)).to_numpy()
            for term_slice in chunk_slices(batch["term"], _LATTICE_BYTES):
                lattice = Lattice(batch["term"][term_slice], self.trie)
                cells = (
                    lattice.piece * len(self.languages)
                    + lang_ids[term_slice][lattice.term]
                )
                log_weights = self.log_probabilities.ravel()[cells]
                log_alpha = lattice.forward(log_weights)
                log_beta = lattice.backward(log_weights)
                log_joint = (
                    log_alpha[lattice.source] + log_weights + log_beta[lattice.target]
                )
                posteriors = np.exp(log_joint - log_alpha[lattice.last][lattice.term])
                np.add.at(
                    counts,
                    cells,
                    posteriors * batch["n"][term_slice].to_numpy()[lattice.term],
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "uses": counts[nonzero_cells]})

    def predict(self, chunk: pa.RecordBatch) -> pa.Array:
        """Return a (lang_pred, score) struct for each text in `chunk`."""
        terms = split_terms(chunk["text"])
        rows = terms.rows()
        doc_scores = np.zeros((len(chunk), max(len(self.languages), 1)))
        for start in range(0, len(self.languages), 16):
            term_scores = self.log_likelihoods(terms.distinct, slice(start, start + 16))
            for lang_id, column in enumerate(term_scores.T, start):
                doc_scores[:, lang_id] = np.bincount(
                    rows, column[terms.codes], len(chunk)
                )
        has_letter = pc.match_substring_regex(terms.distinct, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_identifiable = (
            np.bincount(rows, has_letter[terms.codes], len(chunk)) > 0
        ) & bool(self.languages)
        best_lang_ids = np.where(
            is_identifiable, doc_scores.argmax(axis=1), len(self.languages)
        )
        posterior = is_identifiable / np.exp(
            doc_scores - doc_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_lang_ids)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(posterior)], ["lang_pred", "score"]
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _TEXT_CHUNK_BYTES):
        terms = split_terms(chunk["text"])
        labels = chunk["lang"].dictionary_encode()
        lang_ids = labels.indices.to_numpy().astype(np.int64)[terms.rows()]
        packed_keys, counts = np.unique(
            lang_ids << 32 | terms.codes, return_counts=True
        )
        lang = labels.dictionary.take(packed_keys >> 32)
        term = terms.distinct.take(packed_keys & 0xFFFFFFFF)
        yield pa.record_batch({"lang": lang, "term": term, "n": counts})


def fit_language_model(
    docs: DataFrame, pieces: Sequence[bytes], passes: int = 3
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a `lang`, counting duplicate rows each time.

    A single scan computes term counts per language, and each of the `passes` EM iterations reads
    only those counts. Languages whose texts contain no terms are omitted, and empty input produces
    a model with no languages.
    """
    labelled_df = docs.select("lang", "text").toDF("lang", "text").dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_terms, "lang string, term string, n long"
    )
    term_counts_df = materialize(
        partial_counts_df.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    )

    trie = PieceTrie(pieces)
    max_languages = MAX_MODEL_CELLS // len(trie.pieces)
    lang_rows = (
        term_counts_df.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(lang_rows) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a smaller vocabulary"
        )
    languages = sorted(row.lang for row in lang_rows)

    shape = (len(trie.pieces), len(languages))
    uniform_prob = 1 / len(trie.pieces)
    model = LanguageModel(languages, trie, np.full(shape, np.log(uniform_prob)))
    for _ in range(passes):
        partial_counts_df = term_counts_df.mapInArrow(
            model.expected_counts, "cell long, uses double"
        )
        cell_totals = (
            partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.zeros(shape)
        counts.ravel()[cell_totals["cell"].to_numpy()] = cell_totals["uses"].to_numpy()
        probabilities = (1 - _SMOOTHING) * counts / counts.sum(
            axis=0
        ) + _SMOOTHING * uniform_prob
        model = LanguageModel(languages, trie, np.log(probabilities))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, its posterior given the full `text` and a uniform prior.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently, without a
    shuffle. A very long text is held in memory in full, but its lattices are built a few terms at
    a time. Existing columns with the output names are replaced, and empty input gives empty output.
    """
    return_type = "struct<lang_pred: string, score: double>"
    return with_struct_fields(
        docs,
        apply_text_kernel(model.predict, return_type, chunk_bytes=_TEXT_CHUNK_BYTES),
    )
