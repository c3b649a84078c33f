"""Compress vectors to a few bytes with product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into subvectors, and each subvector is replaced by the index of its nearest
centroid in a small codebook fitted with k-means. Components are scaled to integers first and all
later arithmetic is exact, so codes do not depend on row order or hardware.

Each k-means iteration is one scan. Tasks pre-aggregate their subvectors by centroid and only those
partial sums are shuffled, so a task's shuffle output is bounded by the codebook size rather than
the number of vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrow import flatten_values, from_matrix, list_lengths
from reelrank.functions.numbers import is_finite
from reelrank.llm.columns import unique_column_name, with_struct_fields
from reelrank.llm.hadamard import select_integer_dtype, nearest_entries
from reelrank.operators.skew import salted_join
from reelrank.session import materialize
from reelrank.sources.model_store import load_config, load_model, save_model

_WIDE_DECIMAL = "decimal(38, 0)"


def _filter_finite_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.forall("embedding", is_finite))


def _to_integer_subvectors(
    vectors: pa.Array, scale: int, num_subspaces: int, sub_dim: int
) -> np.ndarray:
    """Scale, floor and zero-pad `vectors` into an array of shape (subspace, vector, component)."""
    values = np.floor(flatten_values(vectors).astype(np.float64) * scale)
    if np.abs(values).max(initial=0) >= 2**63:
        raise OverflowError(
            f"a component times {scale} does not fit 64 bits; lower the scale"
        )
    padded = np.zeros((len(vectors), num_subspaces * sub_dim), np.int64)
    padded[np.arange(num_subspaces * sub_dim) < list_lengths(vectors)[:, None]] = values
    return padded.reshape(len(vectors), num_subspaces, sub_dim).swapaxes(0, 1)


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Product quantisation codebooks.

    `entries` holds integer centroids of shape (subspace, centroid, component), in units of
    1 / `scale`.
    """

    entries: np.ndarray
    scale: int

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        return _to_integer_subvectors(
            vectors, self.scale, len(self.entries), self.entries.shape[2]
        )

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's `code` (a byte per subspace) and squared `error` (null on overflow)."""
        indices, distances = zip(
            *map(nearest_entries, self._parts(vectors), self.entries)
        )
        codes = [row.tobytes() for row in np.column_stack(indices).astype(np.uint8)]
        errors = sum(distance.astype(object) for distance in distances)
        columns = [
            pa.array(codes, pa.binary()),
            pa.array(errors, pa.int64(), errors >= 2**63),
        ]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    def decode(self, codes: pa.Array) -> pa.ListArray:
        """Reconstruct vectors from non-null `codes`."""
        num_subspaces = len(self.entries)
        indices = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            -1, num_subspaces
        )
        centroids = self.entries[np.arange(num_subspaces), indices]
        return from_matrix(
            centroids.reshape(-1, num_subspaces * self.entries.shape[2]) / self.scale
        )

    def _sum_by_entry(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's partial sums as (cell, total, count), with `cell` a flat `entries` index."""
        totals = np.zeros(self.entries.shape, object)
        counts = np.zeros_like(self.entries)
        for batch in batches:
            for subspace, subvectors in enumerate(self._parts(batch["embedding"])):
                assignments, _ = nearest_entries(subvectors, self.entries[subspace])
                dtype = select_integer_dtype(
                    int(np.abs(subvectors).max()) * len(subvectors)
                )
                sums = np.zeros(totals[subspace].shape, dtype)
                np.add.at(sums, assignments, subvectors.astype(dtype))
                totals[subspace] += sums.astype(object)
                counts[subspace] += np.bincount(assignments, minlength=len(sums))[
                    :, None
                ]
        cells = np.flatnonzero(counts)
        cell_totals = pa.array(totals.flat[cells].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {"cell": cells, "total": cell_totals, "count": counts.flat[cells]}
        )

    def refitted(self, vectors: DataFrame) -> "Codebooks":
        """Return the codebooks after one k-means iteration.

        Each centroid moves to the floored mean of its subvectors, or is unchanged if it has none.
        """
        partial_sums = vectors.mapInArrow(
            self._sum_by_entry, f"cell long, total {_WIDE_DECIMAL}, count long"
        )
        centroids = self.entries.copy()
        for cell, total, count in (
            partial_sums.groupBy("cell").sum("total", "count").collect()
        ):
            centroids.flat[cell] = int(total) // count
        return replace(self, entries=centroids)


def fit_codebooks(
    embeddings: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit `entries` centroids in each of `parts` subspaces with `rounds` iterations of k-means.

    Training uses all (vec_id, embedding) rows except null vectors and those with a null or
    non-finite component. Vectors are zero-padded to the maximum length, rounded up to a multiple of
    `parts`. Centroids are initialised from the rows with the smallest ids, with null ids last and
    ties broken by the smaller vector. With fewer rows than `entries` there are fewer centroids, and
    empty input gives none. Duplicate rows are each counted.
    """
    if min(parts, entries, scale) < 1 or entries > 256 or rounds < 0:
        raise ValueError(
            "parts and scale must be positive, entries in 1..256 and rounds from 0"
        )
    valid_df = _filter_finite_embeddings(embeddings)
    vectors = valid_df.select(F.col("embedding").alias("embedding"))
    sub_dim = ceil((vectors.agg(F.max(F.size("embedding"))).first()[0] or 1) / parts)
    sorted_df = valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(
        "embedding"
    )
    seeds = pa.array(
        [row[0] for row in sorted_df.take(entries)], pa.list_(pa.float64())
    )
    codebooks = Codebooks(_to_integer_subvectors(seeds, scale, parts, sub_dim), scale)
    for _ in range(rounds if len(seeds) else 0):
        codebooks = codebooks.refitted(vectors)
    return codebooks


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `code` (one byte per subspace) and `error` (squared quantisation error in integer units).

    Ties go to the first centroid, and duplicate rows get the same code. Rows whose vector is null,
    or has a null or non-finite component, are dropped. Short vectors are zero-padded, and vectors
    longer than the codebook dimension raise an error. `error` is null on 64-bit overflow. Existing
    `code` and `error` columns are overwritten. Empty input gives empty output.
    """

    @F.arrow_udf("struct<code: binary, error: long>")
    def encode(vectors: pa.Array) -> pa.Array:
        return codebooks.encode(vectors)

    return with_struct_fields(
        _filter_finite_embeddings(embeddings), encode("embedding")
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or overwrite `decoded`, the vector reconstructed from `code` (null if `code` is null)."""

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        return codebooks.decode(codes.drop_null()).take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    return encoded_df.withColumn("decoded", decode("code"))


def save_compressed(embeddings: DataFrame, codebooks: Codebooks, path: str) -> None:
    """Save the output of `encode_vectors`, without `embedding`, together with the codebooks.

    Codes are only valid for their own codebooks, so both are written or replaced atomically.
    """
    shape = codebooks.entries.shape
    entries = codebooks.entries.ravel().tolist()
    encoded_df = encode_vectors(embeddings, codebooks).drop("embedding")
    save_model(
        {"codes": encoded_df},
        path,
        {"scale": codebooks.scale, "shape": shape, "entries": entries},
    )


def load_compressed(spark: SparkSession, path: str) -> tuple[DataFrame, Codebooks]:
    """Load the rows and codebooks of the last completed `save_compressed`; raise if there is none."""
    config = load_config(spark, path)
    entries = np.array(config["entries"], np.int64).reshape(config["shape"])
    return load_model(spark, path)["codes"], Codebooks(entries, config["scale"])


def with_label_error(encoded_df: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` over rows with the same `label` (null on overflow).

    Null labels form one group. The input is materialised first, so pass only the columns you need.
    """
    key_col = unique_column_name(encoded_df, "key")
    size_col = unique_column_name(encoded_df, "size")
    keyed_df = materialize(encoded_df.drop("label_error")).withColumn(
        key_col, F.struct("label")
    )
    total = F.sum(F.col("error").cast(_WIDE_DECIMAL)).try_cast("long")
    total_or_null = F.when(F.count("error") == F.count("*"), total)
    label_stats = keyed_df.groupBy(key_col).agg(
        total_or_null.alias("label_error"), F.count("*").alias(size_col)
    )
    packed = keyed_df.select(
        F.col(key_col), F.struct(F.col("*")).dropFields(key_col).alias(f"{key_col}_row")
    )
    joined = salted_join(packed, materialize(label_stats), key_col, size_col)
    return joined.select(f"{key_col}_row.*", "label_error")
