"""Audit filter interactions: removals per filter in every order, and Shapley attribution.

Filters are modelled as players in a cooperative game, where a coalition's value is the number of
documents that any of its members rejects. A single scan counts documents by the set of filters they
fail, which gives the value of every coalition. The removals at any step of any order are then the
difference between two coalition values, so no order has to be executed. Shapley values are computed
from the same table by weighted least squares (Charnes, Golany, Keane and Rousseau, 1988), using
exact rational arithmetic.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import unique_column_name
from reelrank.llm.words import extract_words
from reelrank.operators.skew import salted_join
from reelrank.session import materialize

# The output has n * n! rows per part, which is 35,280 at this limit.
MAX_FILTERS = 7

# Removals are counted for all documents, good documents and toxic documents.
_DOCUMENT_MEASURES = ("documents", "good", "toxic")
_COUNTS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
    "shapley",
)


def coalition_removals(counts_by_mask: np.ndarray) -> np.ndarray:
    """Convert document counts by failure bitmask to removal counts by coalition bitmask."""
    masks = np.arange(len(counts_by_mask))
    return (masks[:, None] & masks > 0) @ counts_by_mask


def _solve_linear_system(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve the augmented matrix [A | B], with A square, by Gauss-Jordan elimination."""
    size = len(matrix)
    for column in range(size):
        pivot = next(row for row in range(column, size) if matrix[row][column])
        matrix[column], matrix[pivot] = matrix[pivot], matrix[column]
        pivot_row = [value / matrix[column][column] for value in matrix[column]]
        matrix = [
            [a - row[column] * b for a, b in zip(row, pivot_row)] for row in matrix
        ]
        matrix[column] = pivot_row
    return [row[size:] for row in matrix]


class ShapleyFit:
    """Computes Shapley values for `num_players` players by least squares with the Shapley kernel.

    The values x minimise the sum over proper coalitions S of kernel(S) (value(S) - x(S))², subject
    to summing to the value of the grand coalition. Only the right-hand side of the normal equations
    depends on the game, so they are solved once, for a unit value of each coalition.
    """

    def __init__(self, num_players: int):
        full_mask = 2**num_players - 1

        def kernel_weight(coalition: int) -> Fraction:
            size = coalition.bit_count()
            denominator = comb(num_players, size) * size * (num_players - size)
            return (
                Fraction(num_players - 1, denominator) if denominator else Fraction(0)
            )

        matrix = []
        for player in range(num_players):
            weights = [
                kernel_weight(mask) * (mask >> player & 1)
                for mask in range(full_mask + 1)
            ]
            pair_weights = [
                sum(weight for mask, weight in enumerate(weights) if mask >> other & 1)
                for other in range(num_players)
            ]
            matrix.append([*pair_weights, Fraction(1), *weights])
        # The last equation is the sum constraint; the last unknown is its Lagrange multiplier.
        matrix.append(
            list(map(Fraction, [1] * num_players + [0] * (full_mask + 1) + [1]))
        )
        self._solution = _solve_linear_system(matrix)[:num_players]

    def values(self, coalition_values: Sequence[int]) -> list[Fraction]:
        """Return each player's Shapley value, given `coalition_values` indexed by bitmask."""
        return [
            sum(coef * value for coef, value in zip(row, coalition_values))
            for row in self._solution
        ]


class _PermutationSteps:
    """Computes audit metrics for each step of each permutation of the filters in `names`.

    A step is represented by the coalitions before and after it.
    """

    def __init__(self, names: str):
        orders = np.array(list(permutations(range(len(names)))))
        self._orders = [
            "".join(names[i] for i in order) for order in orders for _ in names
        ]
        self._steps = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))
        self._filter = orders.ravel()
        self._after = (1 << orders).cumsum(axis=1).ravel()
        self._players = len(names)
        self._fit = ShapleyFit(len(names))

    def _of_part(self, part: str, mask_counts: list[dict]) -> pa.RecordBatch:
        counts = np.zeros((2**self._players, len(_DOCUMENT_MEASURES)), np.int64)
        for row in mask_counts:
            counts[row["failures"]] = [row[measure] for measure in _DOCUMENT_MEASURES]
        removals = coalition_removals(counts)
        filter_bits = 1 << self._filter
        removed, good_lost, toxic_lost = (
            removals[self._after] - removals[self._after - filter_bits]
        ).T
        doc_removals = removals[:, 0]
        full_mask = len(counts) - 1
        scaled_shapley = [
            int(x * factorial(self._players))
            for x in self._fit.values(doc_removals.tolist())
        ]
        return pa.record_batch(
            {
                "part": pa.repeat(part, len(filter_bits)),
                "filter_order": self._orders,
                "step": self._steps,
                "kept": counts[:, 0].sum() - doc_removals[self._after],
                "removed": removed,
                "redundant": doc_removals[filter_bits] - removed,
                "unique_fails": doc_removals[full_mask]
                - doc_removals[full_mask - filter_bits],
                "good_lost": good_lost,
                "toxic_lost": toxic_lost,
                "shapley": np.array(scaled_shapley)[self._filter],
            }
        )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, mask_counts in zip(batch["part"], batch["tallies"]):
                yield self._of_part(part, mask_counts.as_py())


def _compute_failure_masks(
    docs: DataFrame, rules: Sequence[Column], part_col: str
) -> DataFrame:
    """Return (doc_id, part, failures), with one bit per rule and a final bit for duplicates."""
    text = F.coalesce("text", F.lit(""))
    temp_col = unique_column_name(docs, "part")
    with_part = docs.withColumn(
        temp_col, F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    )
    bits = (F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules))
    evaluated = materialize(
        with_part.withColumns({"text": text, "words": extract_words(text)})
        .select("doc_id", temp_col, sum(bits, F.lit(0)), F.unhex(F.sha2("text", 256)))
        .toDF("doc_id", "part", "failures", "digest")
    )
    digest_stats = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    joined = salted_join(
        evaluated,
        materialize(digest_stats.filter("size > 1")),
        "digest",
        "size",
        "left",
    )
    duplicate_bit = F.when(F.col("doc_id") > F.col("first"), 1 << len(rules)).otherwise(
        0
    )
    return joined.select(
        "doc_id", "part", (F.col("failures") + duplicate_bit).alias("failures")
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column],
    copy_filter: str,
    part_col: str = "source",
) -> DataFrame:
    """Return one row per `part` (a value of `part_col`), `filter_order` and 1-based `step`.

    `rules` maps a single-letter filter name to its failure condition, which may reference the
    document's columns and `words`. `copy_filter` is the letter of the deduplication filter, which
    rejects a document if one with a smaller doc_id, in any part, has the same text.
    The metrics count documents within the part:

    - `kept` and `removed`: documents remaining after the step, and removed by it;
    - `redundant`: documents that fail this filter but were removed by an earlier step;
    - `unique_fails`: documents that fail only this filter;
    - `good_lost` and `toxic_lost`: removed documents with quality or toxic equal to 1 in `labels`;
    - `shapley`: the filter's Shapley value times the number of orders, which is an integer.

    A null text or part is treated as an empty string, and a null condition passes. Repeated rows
    are each counted. Rows with equal or null ids are not treated as duplicates of each other. A
    document has a label if any of its rows in `labels` has it. Other columns are ignored regardless
    of their names, and empty input gives empty output. Even a very long text is held in memory in a
    single row, together with its words.
    """
    names = [*rules, copy_filter]
    if set(map(len, names)) != {1} or copy_filter in rules or len(names) > MAX_FILTERS:
        raise ValueError(
            f"name at most {MAX_FILTERS} filters, each by a letter of its own"
        )
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    labelled = _compute_failure_masks(docs, list(rules.values()), part_col).join(
        doc_labels, "doc_id", "left"
    )
    mask_counts = labelled.groupBy("part", "failures").agg(
        F.count("*").alias("documents"),
        *(F.count_if(label).alias(label) for label in _DOCUMENT_MEASURES[1:]),
    )
    counts_by_part = mask_counts.groupBy("part").agg(
        F.collect_list(F.struct("failures", *_DOCUMENT_MEASURES))
    )
    count_fields = ", ".join(f"{name} long" for name in _COUNTS)
    schema = f"part string, filter_order string, step int, {count_fields}"
    return counts_by_part.toDF("part", "tallies").mapInArrow(
        _PermutationSteps("".join(names)), schema
    )
