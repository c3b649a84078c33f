"""Film co-occurrence counts (users who saw both films), computed as the sparse product X'X.

A self-join of the log would emit every pair of films in every history. Instead, baskets are
partitioned into shards. Each task multiplies its shard in bounded chunks, one source film at a
time, and the shards' sparse rows are summed by tree aggregation. Only baskets and sparse rows are
shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import coalesce_to_empty_array, count_array_elements
from reelrank.functions.arrow import (
    flatten_values,
    list_array_from_rows,
    list_lengths,
    search_sorted_keys,
    split_rows,
    to_rows,
)
from reelrank.functions.hashing import splitmix64
from reelrank.functions.numbers import (
    floor_div,
    deterministic_randint,
    deterministic_uniform,
)
from reelrank.operators.interactions import explode_baskets, user_baskets
from reelrank.session import broadcast_if_small, materialize

# User-film pairs per chunk, and counts that a task buffers for map-side aggregation. Each limit
# keeps a task's arrays within a few hundred megabytes.
CHUNK_PAIRS = 8_000_000
MAX_HELD_COUNTS = 20_000_000

CHUNKS_PER_SHARD = 16
MERGE_FAN_IN = 64

# With fewer shards than cores, a shard is replicated to up to this many tasks that split its films.
_MAX_STRIPES = 16

_ROWS_PER_BATCH = 128
_SCHEMA = "shard int, src_item bigint, src_users bigint, dst_items array<bigint>, counts array<bigint>"


class _CooccurrenceRow(NamedTuple):
    """A sparse row: a source film, its viewer count, and its co-occurring films and their counts."""

    film: int
    n_users: int
    others: np.ndarray
    counts: np.ndarray


def _count_codes(codes: np.ndarray, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct codes and their counts, by sorting if sparse and by `bincount` otherwise."""
    if len(codes) * 16 < n_codes:
        return np.unique(codes, return_counts=True)
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    return distinct_codes, counts[distinct_codes]


def _encode_film_ids(film_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode film ids, returning codes in the smallest dtype and the distinct ids."""
    films = np.unique(
        np.concatenate(
            [pd.unique(flatten_values(chunk)) for chunk in film_lists.chunks]
        )
    )
    index = pd.Index(films)
    dtype = np.min_scalar_type(len(films))
    codes = [
        index.get_indexer(flatten_values(chunk)).astype(dtype)
        for chunk in film_lists.chunks
    ]
    return np.concatenate(codes), films


def _compute_shard_rows(
    sources: pa.ChunkedArray,
    targets: pa.ChunkedArray,
    is_assigned: Callable[[np.ndarray], np.ndarray],
    mask: Mapping[int, np.ndarray] | None,
) -> Iterator[_CooccurrenceRow]:
    """Yield one shard's rows for this task's source films, restricted to `mask` if given."""
    target_codes, target_films = _encode_film_ids(targets)
    baskets = split_rows(target_codes, list_lengths(targets))
    source_codes, source_films = _encode_film_ids(sources)
    film_selected = is_assigned(source_films)
    pair_selected = film_selected[source_codes]
    user_indices = np.arange(len(sources), dtype=np.int32).repeat(
        list_lengths(sources)
    )[pair_selected]
    sorted_users = user_indices[np.argsort(source_codes[pair_selected], kind="stable")]
    users_by_film = split_rows(sorted_users, np.bincount(source_codes)[film_selected])
    # Maps each film in the mask to a 1-based count bin. All other films fall into bin 0.
    bin_indices = np.zeros(len(target_films), np.int64)
    for film, users in zip(source_films[film_selected], users_by_film):
        watched = np.concatenate([baskets[user] for user in users.tolist()])
        if mask is None:
            codes, counts = _count_codes(watched, len(target_films))
        else:
            codes, found = search_sorted_keys(target_films, mask[film])
            codes = codes[found]
            bin_indices[codes] = np.arange(1, len(codes) + 1)
            counts = np.bincount(bin_indices.take(watched), minlength=len(codes) + 1)[
                1:
            ]
            bin_indices[codes] = 0
        yield _CooccurrenceRow(film, len(users), target_films[codes], counts)


def _extract_mask(
    batches: Iterator[pa.RecordBatch],
) -> tuple[dict, Iterator[pa.RecordBatch]]:
    """Read the mask from a partition's leading rows, and return it with the remaining baskets."""
    mask = {}
    for batch in batches:
        mask_rows = batch[: len(batch) - batch["src_item"].null_count]
        mask.update(
            zip(mask_rows["src_item"].to_pylist(), to_rows(mask_rows["item_ids"]))
        )
        if len(mask_rows) < len(batch):
            return mask, chain([batch[len(mask_rows) :]], batches)
    return mask, batches


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_pairs: int
) -> Iterator[pa.Table]:
    buffer, n_pairs = [], 0
    for batch in batches:
        buffer.append(batch)
        n_pairs += int(list_lengths(batch["item_ids"]).sum())
        if n_pairs > chunk_pairs:
            yield pa.Table.from_batches(buffer)
            buffer, n_pairs = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sum_rows(rows: Iterable[_CooccurrenceRow]) -> _CooccurrenceRow:
    films, n_users, dst_items, counts = zip(*rows)
    codes, distinct_items = pd.factorize(np.concatenate(dst_items), sort=True)
    sums = np.bincount(codes, np.concatenate(counts)).astype(np.int64)
    return _CooccurrenceRow(films[0], sum(n_users), distinct_items, sums)


def _combine_rows(rows: Iterable[_CooccurrenceRow]) -> Iterator[_CooccurrenceRow]:
    """Pre-aggregate rows by source film, flushing when the buffer exceeds `MAX_HELD_COUNTS`."""
    buffer, n_counts = {}, 0
    for row in rows:
        if existing := buffer.get(row.film):
            row = _sum_rows([existing, row])
            n_counts = n_counts - len(existing.counts)
        buffer[row.film] = row
        n_counts += len(row.counts)
        if n_counts > MAX_HELD_COUNTS:
            yield from buffer.values()
            buffer, n_counts = {}, 0
    yield from buffer.values()


def _top_neighbours(row: _CooccurrenceRow, neighbours: int) -> _CooccurrenceRow:
    film, n_users, dst_items, counts = row
    top_indices = np.argsort(-counts, kind="stable")[: neighbours + 1]
    top_indices = top_indices[dst_items[top_indices] != film][:neighbours]
    return _CooccurrenceRow(film, n_users, dst_items[top_indices], counts[top_indices])


def _to_batches(
    shard: int, rows: Iterable[_CooccurrenceRow], neighbours: int | None
) -> Iterator[pa.RecordBatch]:
    rows = (
        row if neighbours is None else _top_neighbours(row, neighbours) for row in rows
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        films, n_users, dst_items, counts = zip(*chunk)
        yield pa.record_batch(
            {
                "shard": np.full(len(chunk), shard, np.int32),
                "src_item": np.array(films),
                "src_users": np.array(n_users),
                "dst_items": list_array_from_rows(dst_items),
                "counts": list_array_from_rows(counts),
            }
        )


def _rows_from_table(table: pa.Table | pa.RecordBatch) -> Iterator[_CooccurrenceRow]:
    films = table["src_item"].to_numpy()
    n_users = table["src_users"].to_numpy()
    return map(
        _CooccurrenceRow,
        films,
        n_users,
        to_rows(table["dst_items"]),
        to_rows(table["counts"]),
    )


def _merge_shards(rows: DataFrame, neighbours: int | None) -> DataFrame:
    """Sum each source film's rows across groups of `MERGE_FAN_IN` shards."""

    def sum_group(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        total = _sum_rows(_rows_from_table(group))
        return pa.Table.from_batches(_to_batches(shard, [total], neighbours))

    resharded = rows.withColumn(
        "shard", floor_div(F.col("shard"), MERGE_FAN_IN).cast("int")
    )
    return resharded.groupBy("shard", "src_item").applyInArrow(sum_group, _SCHEMA)


def cooccurrence_rows(
    baskets: DataFrame,
    neighbours: int | None = None,
    chunk_pairs: int = CHUNK_PAIRS,
    mask: DataFrame | None = None,
) -> DataFrame:
    """Return a sparse row per `src_item`: `src_users`, co-occurring `dst_items` and their `counts`.

    `baskets` are materialized (user_id, item_ids) rows. If they have a `sources` column, a user
    counts only towards the rows of those films. Each row is sorted by film id and includes the
    source film; if `neighbours` is set, it instead holds that many other films, by descending
    count. If a materialized `mask` of (src_item, dst_items) rows is given, only those cells are
    counted, buffered and shuffled.
    """
    source_column = "sources" if "sources" in baskets.columns else "item_ids"
    n_pairs = count_array_elements(baskets, "item_ids") or 1
    has_mask = mask is not None
    n_cells = count_array_elements(mask, "dst_items") if has_mask else 0
    n_cores = baskets.sparkSession.sparkContext.defaultParallelism
    n_chunks = ceil(n_pairs / chunk_pairs)
    n_shards = max(min(n_chunks, n_cores), ceil(n_chunks / CHUNKS_PER_SHARD))
    n_stripes = max(
        min(ceil(n_cores / n_shards), _MAX_STRIPES), ceil(2 * n_cells / MAX_HELD_COUNTS)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, stripe = divmod(TaskContext.get().partitionId(), n_stripes)
        task_mask, batches = _extract_mask(batches) if has_mask else (None, batches)

        def is_assigned(films: np.ndarray) -> np.ndarray:
            return (
                np.isin(films, list(task_mask))
                if has_mask
                else splitmix64(films) % n_stripes == stripe
            )

        rows = chain.from_iterable(
            _compute_shard_rows(
                chunk[source_column], chunk["item_ids"], is_assigned, task_mask
            )
            for chunk in _chunk_batches(batches, chunk_pairs)
        )
        if n_chunks == 1:
            return _to_batches(shard, rows, neighbours)
        # With one chunk per shard there is nothing to pre-aggregate, so skip buffering.
        return _to_batches(
            shard, rows if n_chunks <= n_shards else _combine_rows(rows), None
        )

    first_task = (deterministic_randint(n_shards, 0, "user_id") * n_stripes).cast("int")
    shard_tasks = F.explode(F.sequence(first_task, first_task + n_stripes - 1))
    task_rows = baskets.withColumn("task", shard_tasks).drop("user_id")
    if has_mask:
        stripe = deterministic_randint(n_stripes, 0, "src_item").cast("int")
        stripe_tasks = F.explode(
            F.sequence(stripe, F.lit(n_shards * n_stripes - 1), F.lit(n_stripes))
        )
        mask_rows = mask.select("src_item", "dst_items", stripe_tasks).toDF(
            "src_item", "item_ids", "task"
        )
        task_rows = task_rows.unionByName(mask_rows, allowMissingColumns=True)
    task_rows = task_rows.repartitionById(n_shards * n_stripes, "task")
    sorted_rows = (
        task_rows.sortWithinPartitions(F.isnull("src_item")) if has_mask else task_rows
    )
    rows = sorted_rows.mapInArrow(count_partition, _SCHEMA)
    finished = n_chunks == 1
    while not finished:
        n_shards = ceil(n_shards / MERGE_FAN_IN)
        finished = n_shards == 1
        rows = _merge_shards(rows, neighbours if finished else None)
    return rows.drop("shard")


def explode_cooccurrence_rows(rows: DataFrame) -> DataFrame:
    """Explode `cooccurrence_rows` into src_item, rank, dst_item, shared_users and src_users."""
    return rows.select(
        "*", F.posexplode("dst_items").alias("place", "dst_item")
    ).select(
        "src_item",
        (F.col("place") + 1).alias("rank"),
        "dst_item",
        F.col("counts")[F.col("place")].alias("shared_users"),
        "src_users",
    )


def count_film_viewers(baskets: DataFrame) -> DataFrame:
    """Count the viewers of each film as `n_users`."""
    return (
        explode_baskets(baskets).groupBy("item_id").agg(F.count("*").alias("n_users"))
    )


def item_cooccurrence(log: DataFrame, neighbours: int = 20) -> DataFrame:
    """Return each film's top co-occurring films, with the shared and per-film viewer counts."""
    baskets = materialize(user_baskets(log))
    entries = explode_cooccurrence_rows(cooccurrence_rows(baskets, neighbours))
    viewer_counts = count_film_viewers(baskets).toDF("dst_item", "dst_users")
    return entries.join(viewer_counts, "dst_item").select(*entries.columns, "dst_users")


def approx_item_neighbours(
    log: DataFrame, neighbours: int = 20, viewers: int = 500, seed: int = 42
) -> DataFrame:
    """Estimate `item_cooccurrence` from a random sample of about `viewers` users per film.

    This makes the cost of the multiplication independent of the number of users. Films with fewer
    viewers are counted exactly.
    """
    baskets = materialize(user_baskets(log))
    viewer_counts = broadcast_if_small(count_film_viewers(baskets))
    sampled_sources = (
        explode_baskets(baskets)
        .join(viewer_counts, "item_id")
        .where(
            deterministic_uniform(seed, "user_id", "item_id") * F.col("n_users")
            < viewers
        )
        .groupBy("user_id")
        .agg(F.collect_list("item_id").alias("sources"))
    )
    sampled_baskets = materialize(baskets.join(sampled_sources, "user_id"))
    entries = explode_cooccurrence_rows(cooccurrence_rows(sampled_baskets, neighbours))
    estimate = F.col("shared_users") * (F.col("n_users") / F.col("src_users"))
    return entries.join(viewer_counts, F.col("src_item") == F.col("item_id")).select(
        "src_item", "rank", "dst_item", estimate.alias("approx_shared")
    )


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Return `n_users` for every co-occurring pair with item_a <= item_b."""
    entries = explode_cooccurrence_rows(cooccurrence_rows(baskets)).select(
        "src_item", "dst_item", "shared_users"
    )
    return entries.toDF("item_a", "item_b", "n_users").where(
        F.col("item_a") <= F.col("item_b")
    )


def incremental_pair_counts(seen: DataFrame, added: DataFrame) -> DataFrame:
    """Return the `pair_counts` delta for `added` (user_id, item_id) pairs, disjoint from `seen`.

    Only users in `added` are processed. Each new film is paired with all of the user's films, and
    each previously seen film with the new ones.
    """
    new_baskets = user_baskets(added).withColumnRenamed("item_ids", "new")
    old_baskets = user_baskets(seen.join(added, "user_id", "left_semi"))
    old_items = coalesce_to_empty_array("item_ids")
    pairings = F.array(
        F.struct(
            F.col("new").alias("sources"), F.concat(old_items, "new").alias("item_ids")
        ),
        F.struct(old_items.alias("sources"), F.col("new").alias("item_ids")),
    )
    baskets = new_baskets.join(old_baskets, "user_id", "left").select(
        "user_id", F.inline(pairings)
    )
    return pair_counts(materialize(baskets))
