"""Distributed operations on a table of vectors and block-partitioned data.

Each vector belongs to a node (kind, id): a user, a film or a feature. In one exchange, every vector
is sent once to each block that needs it, a kernel computes the block's contribution to each vector,
and the contributions are summed by node. Even the most popular film is therefore shuffled only once
per block, and no vector passes through the driver.
"""

from collections.abc import Callable, Iterator, Mapping
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.functions.arrow import flatten_values, from_matrix, to_matrix
from reelrank.functions.numbers import deterministic_randint
from reelrank.session import materialize_bucketed

USER, FILM, CONTEXT, FEATURE, TALLY = range(5)
NODE = ["kind", "id"]
VECTORS = "kind int, id bigint, vector array<double>"

# Examples or edges per block: few enough to fit in a task, but enough to justify its overhead.
MAX_BLOCK_ENTRIES = 2_000_000
MIN_BLOCK_ENTRIES = 250_000

# Above this many blocks, tasks run in enough waves to balance the load without remapping buckets.
_MAX_ADDRESSES = 4_096

# Number of pairs whose vectors are copied per batch, small enough to stay in the CPU cache.
_PAIRS_AT_ONCE = 384

# Dense multiplication is faster when the pair matrix has at most `_MAX_CELLS_PER_PAIR` cells per
# pair. It runs in row strips of about `_CELLS_AT_ONCE` cells.
_MAX_CELLS_PER_PAIR = 64
_CELLS_AT_ONCE = 2**19

# Node ids keyed by kind. The corresponding vectors are concatenated in this order.
Nodes = Mapping[int, np.ndarray]

# Maps node kinds and their summed matrices, keyed by column name, to the output matrices.
Finalizer = Callable[[np.ndarray, dict[str, np.ndarray]], dict[str, np.ndarray]]


def choose_block_count(spark: SparkSession, entries: float) -> int:
    """Return the number of blocks to split `entries` into. Affects performance, not results."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(entries / MIN_BLOCK_ENTRIES)
    )
    return max(1, ceil(entries / MAX_BLOCK_ENTRIES), parallelism)


def assign_block(id_column: str, count: int) -> Column:
    return deterministic_randint(count, 0, id_column).cast("int")


class BlockTable:
    """Rows with a `block` below `count`, materialized as a bucketed table and never reshuffled.

    Spark assigns buckets by hash, so collisions would give some tasks several blocks and others
    none. Each block is therefore mapped to an `address` key that hashes to its own bucket.
    """

    def __init__(self, df: DataFrame, count: int):
        self.count, self._address = count, F.col("block")
        if 1 < count <= _MAX_ADDRESSES:
            candidate_keys = df.sparkSession.range(64 * count, numPartitions=1)
            bucket_keys = (
                candidate_keys.groupBy(F.pmod(F.hash("id"), count)).min("id").collect()
            )
            self._address = F.expr(
                f"array({', '.join(f'{row[1]}L' for row in bucket_keys)})[block]"
            )
        self.rows = materialize_bucketed(
            df.withColumn("address", self._address), "address", count
        )

    def each(self, kernel: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `kernel` to each block independently."""
        return self.rows.groupBy("address").applyInArrow(kernel, schema)

    def meet(
        self,
        other: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the rows of `other` that share its `block`, and apply `kernel`."""
        other_grouped = other.withColumn("address", self._address).groupBy("address")
        return (
            self.rows.groupBy("address")
            .cogroup(other_grouped)
            .applyInArrow(kernel, schema)
        )


def sum_by_node(
    df: DataFrame,
    width: int,
    finalize: Finalizer = lambda _, sums: sums,
    schema: StructType | None = None,
) -> DataFrame:
    """Sum each non-key column (`width` doubles or null) by node, and apply `finalize` to the sums.

    Rows are streamed in node order, so a node may have any number of them.
    """
    value_columns = df.drop(*NODE).columns

    def to_batch(
        nodes: pa.RecordBatch, matrices: dict[str, np.ndarray]
    ) -> pa.RecordBatch:
        list_arrays = map(from_matrix, matrices.values())
        return pa.record_batch([*nodes.columns, *list_arrays], [*NODE, *matrices])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover, pending_result = [], []
        for batch in batches:
            batch = pa.concat_batches(
                [*(row.cast(batch.schema) for row in carryover), batch]
            )
            kinds, ids = (batch[key].to_numpy() for key in NODE)
            is_start = np.append(
                True, (kinds[1:] != kinds[:-1]) | (ids[1:] != ids[:-1])
            )
            nodes = batch.select(NODE).filter(is_start)
            group_ids = is_start.cumsum() - 1
            sums = {}
            for name in value_columns:
                values = flatten_values(batch[name]).reshape(-1, width)
                valid_ids = group_ids[
                    batch[name].is_valid().to_numpy(zero_copy_only=False)
                ]
                offsets = np.flatnonzero(np.diff(valid_ids, prepend=-1))
                sums[name] = np.zeros((len(nodes), width))
                sums[name][valid_ids[offsets]] = np.add.reduceat(values, offsets)
            # The last node may continue in the next batch, so carry its sums and defer its result.
            carryover = [to_batch(nodes, sums)[-1:]]
            result = to_batch(nodes, finalize(kinds[is_start], sums))
            pending_result = [result[-1:]]
            yield result[:-1]
        yield from pending_result

    sorted_df = (
        df.select(*NODE, *value_columns).repartition(*NODE).sortWithinPartitions(NODE)
    )
    return sorted_df.mapInArrow(
        sum_partition, (schema or sorted_df.schema).toNullable()
    )


def places(nodes: pa.Table, kind: int, ids: np.ndarray) -> np.ndarray:
    """Return the row index in `nodes` of each id of `kind`, or -1 if missing. Runs inside a task."""
    rows = np.flatnonzero(nodes["kind"].to_numpy() == kind)
    return np.append(rows, -1)[pd.Index(nodes["id"].to_numpy()[rows]).get_indexer(ids)]


def build_node_table(nodes: Nodes) -> pa.Table:
    kinds = np.repeat(
        np.fromiter(nodes, np.int32), [len(ids) for ids in nodes.values()]
    )
    return pa.table({"kind": kinds, "id": np.concatenate(list(nodes.values()))})


def lookup_vectors(nodes: Nodes, vector_table: pa.Table) -> np.ndarray:
    """Look up each node's vector in the non-empty `vector_table`, using zeros for missing nodes."""
    rows = np.concatenate(
        [places(vector_table, kind, ids) for kind, ids in nodes.items()]
    )
    vectors = to_matrix(vector_table["vector"])[rows]
    vectors[rows < 0] = 0
    return vectors


def _steps(count: int) -> list[slice]:
    return [
        slice(start, start + _PAIRS_AT_ONCE)
        for start in range(0, count, _PAIRS_AT_ONCE)
    ]


def pair_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the dot product of each (`left`, `right`) pair of rows of `vectors`."""
    products = np.empty(len(left))
    for batch in _steps(len(left)):
        products[batch] = np.vecdot(
            vectors.take(left[batch], 0), vectors.take(right[batch], 0)
        )
    return products


def _argsort_rows(rows: np.ndarray, count: int) -> np.ndarray:
    """Argsort row indices below `count`. NumPy sorts narrow integer types in linear time."""
    return np.argsort(rows.astype(np.min_scalar_type(count)), kind="stable")


def spread(
    vectors: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    count: int,
) -> np.ndarray:
    """Scatter-add the weighted `sources` rows of `vectors` into `count` rows indexed by `targets`.

    Entries are sorted by target and processed in batches, each as a small dense matrix product.
    """
    order = _argsort_rows(targets, count)
    is_target = np.bincount(targets, minlength=count) > 0
    sources = sources[order]
    rows = (is_target.cumsum() - 1)[targets[order]]
    weights = weights[order]
    sums = np.zeros((is_target.sum(), vectors.shape[1]))
    for batch in _steps(len(order)):
        offset = rows[batch.start]
        local_rows = rows[batch] - rows[batch.start]
        weight_matrix = np.zeros((local_rows[-1] + 1, len(local_rows)))
        weight_matrix[local_rows, np.arange(len(local_rows))] = weights[batch]
        sums[offset : offset + len(weight_matrix)] += weight_matrix @ vectors.take(
            sources[batch], 0
        )
    result = np.zeros((count, vectors.shape[1]))
    result[is_target] = sums
    return result


def _spread_by_strips(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    order = _argsort_rows(left, len(vectors))
    columns = slice(right.min(), right.max() + 1)
    left = left[order]
    right = right[order] - columns.start
    weights = weights[order]
    sums = np.zeros(vectors.shape)
    width = columns.stop - columns.start
    height = ceil(_CELLS_AT_ONCE / width)
    for start in range(left[0], left[-1] + 1, height):
        rows = slice(start, min(start + height, left[-1] + 1))
        pairs = slice(*np.searchsorted(left, [start, rows.stop]))
        flat_indices = (left[pairs] - start) * width + right[pairs]
        strip = np.bincount(
            flat_indices, weights[pairs], (rows.stop - start) * width
        ).reshape(-1, width)
        sums[rows] += strip @ vectors[columns]
        sums[columns] += strip.T @ vectors[rows]
    return sums


def pair_dot_product_gradient(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the weighted sum of `pair_dot_products` with respect to `vectors`.

    Each row's gradient is the weighted sum of the rows it is paired with.
    """
    if len(left) and (np.ptp(left) + 1) * (
        np.ptp(right) + 1
    ) <= _MAX_CELLS_PER_PAIR * len(left):
        return _spread_by_strips(vectors, left, right, weights)
    sources = np.r_[left, right]
    targets = np.r_[right, left]
    return spread(vectors, sources, targets, np.tile(weights, 2), len(vectors))
