"""Batched shuffle for records of a few bytes each, produced for every word in the corpus.

Shuffling one row per record would be dominated by row overhead. Instead, the records that a chunk
sends to a bucket are packed into a single row of compressed columns (a packet), and Spark groups
the packets by bucket. With very many buckets, each packet would be nearly empty, so packets are
first shuffled to bucket ranges, where a relay stage merges those of many chunks and re-splits them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKET_SCHEMA = "bucket int, records int, fields array<binary>"

# Maximum number of packets per chunk.
FAN_OUT = 4096

# Records that a relay stage merges at a time, and the size of a relay task in buckets.
_RELAY_RECORDS = 1 << 20
_RELAY_BUCKETS = 16

_MAX_TASKS = 1 << 17


def pack_records(buckets: np.ndarray, fields: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Pack the records' `fields` into one compressed packet per bucket."""
    codec = pa.Codec("zstd", 1)
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    # Split values into byte planes, since the high-order bytes compress to almost nothing.
    planes = [
        field[order].view(np.uint8).reshape(-1, field.itemsize).T for field in fields
    ]
    payloads = [
        [
            codec.compress(field[:, end - count : end].tobytes(), asbytes=True)
            for field in planes
        ]
        for end, count in zip(counts.cumsum().tolist(), counts.tolist())
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "records": counts.astype(np.int32),
            "fields": pa.array(payloads, pa.list_(pa.binary())),
        }
    )


def unpack_records(packets: pa.Table, dtypes: Sequence[type]) -> list[np.ndarray]:
    """Decompress all records in `packets` into one array per field."""
    codec = pa.Codec("zstd")
    counts = packets["records"].to_pylist()
    fields = []
    for dtype, payloads in zip(dtypes, zip(*packets["fields"].to_pylist())):
        width = np.dtype(dtype).itemsize
        planes = [
            np.frombuffer(codec.decompress(payload, count * width), np.uint8).reshape(
                width, count
            )
            for payload, count in zip(payloads, counts)
        ]
        fields.append(np.hstack(planes).T.ravel().view(dtype))
    return fields


def _batch_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group consecutive packets into tables of about `_RELAY_RECORDS` records."""
    buffer, n_records = [], 0
    for batch in batches:
        buffer.append(batch)
        n_records += int(batch["records"].to_numpy().sum())
        if n_records >= _RELAY_RECORDS:
            yield pa.Table.from_batches(buffer)
            buffer, n_records = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records with fields of `dtypes` to `buckets` buckets in one or more shuffle stages.

    `relayed` is the number of relay stages already completed. Each factor of `fan_out` in the
    number of buckets costs one shuffle and does not affect the result.
    """

    dtypes: Sequence[type]
    buckets: int
    fan_out: int = FAN_OUT
    relayed: int = 0

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def span(self) -> int:
        """Number of consecutive buckets that share a packet at this stage."""
        n_shuffles = 1
        while self.fan_out**n_shuffles < self.buckets:
            n_shuffles += 1
        return math.ceil(self.buckets ** (1 / n_shuffles)) ** (
            n_shuffles - 1 - self.relayed
        )

    def send(self, hashes: np.ndarray, fields: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Pack records for the next shuffle, bucketing each by its unsigned hash."""
        buckets = hashes % np.uint64(self.buckets)
        fields = [
            field.astype(dtype, copy=False) for field, dtype in zip(fields, self.dtypes)
        ]
        if self.span == 1:
            return pack_records(buckets, fields)
        range_ids, offsets = np.divmod(buckets, np.uint64(self.span))
        return pack_records(range_ids, [*fields, offsets.astype(np.uint32)])

    def _relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_stage = replace(self, relayed=self.relayed + 1)
        for packets in _batch_packets(batches):
            *fields, offsets = unpack_records(packets, [*self.dtypes, np.uint32])
            range_ids = np.repeat(
                packets["bucket"].to_numpy(), packets["records"].to_numpy()
            )
            yield next_stage.send(
                range_ids.astype(np.uint64) * np.uint64(self.span) + offsets, fields
            )

    def deliver(
        self, packets: DataFrame, kernel: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle `packets` and call `kernel` once per bucket with the fields of its records."""
        if self.span == 1:
            # Partition by id, since hash partitioning so few large groups would skew the tasks.
            partitioned = packets.repartitionById(
                min(self.buckets, _MAX_TASKS), "bucket"
            )
            grouped = partitioned.groupBy("bucket")
            return grouped.applyInArrow(
                lambda bucket: kernel(*unpack_records(bucket, self.dtypes)), schema
            )
        n_ranges = math.ceil(self.buckets / self.span)
        tasks_per_range = math.ceil(
            min(self.span / _RELAY_BUCKETS, _MAX_TASKS / n_ranges)
        )
        # Salt by source partition id, so a retry routes records identically even if it repacks.
        task = (
            F.col("bucket") * tasks_per_range + F.spark_partition_id() % tasks_per_range
        )
        partitioned = packets.withColumn("task", task).repartitionById(
            n_ranges * tasks_per_range, "task"
        )
        merged = partitioned.mapInArrow(self._relay, PACKET_SCHEMA)
        return replace(self, relayed=self.relayed + 1).deliver(merged, kernel, schema)
