"""Near-duplicate embedding search kernels: LSH bucketing, local joins and link counting."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.functions.arrow import flatten_values, list_lengths, parent_row_indices
from reelrank.functions.hashing import splitmix64
from reelrank.llm.components import resolve_block

# Sentinel below any valid cosine, so a neighbour list that is not full accepts every candidate.
NO_MIN_COSINE = -2.0

# Minimum hyperplanes per hash table, so that small labels are searched the same way as large ones.
_MIN_BITS = 3

# Number of buffered candidate pairs above which a kernel prunes them to the nearest neighbours.
_PAIRS_AT_ONCE = 500_000


def _l2_normalize(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of the L2-normalised vectors and each vector's offset."""
    values = flatten_values(vectors).astype(np.float64)
    lengths = list_lengths(vectors)
    offsets = np.append(0, lengths.cumsum())
    # Divide by the largest magnitude first so that the squares do not overflow or underflow.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths)
    return values, offsets


def _iter_scopes(
    points: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Group points by scope and yield each scope with its rows and their unit vectors."""
    points = points.sort_by("scope")
    scopes, counts = np.unique(points["scope"].to_numpy(), return_counts=True)
    for scope, end, count in zip(
        scopes.tolist(), counts.cumsum().tolist(), counts.tolist()
    ):
        group = points[end - count : end]
        yield scope, group, _l2_normalize(group["vector"])[0].reshape(count, -1)


def _iter_tile_cosines(
    batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's query row indices, candidate row indices and cosine similarity matrix."""
    values, offsets = _l2_normalize(batch["vector"])
    is_query, is_candidate = (
        batch[side].to_numpy(zero_copy_only=False) for side in ("asks", "answers")
    )
    for tile in tiles:
        rows = np.arange(tile.start, tile.stop)
        vectors = values[offsets[tile.start] : offsets[tile.stop]].reshape(
            len(rows), -1
        )
        queries = rows[is_query[tile]]
        candidates = rows[is_candidate[tile]]
        cosines = vectors[is_query[tile]] @ vectors[is_candidate[tile]].T
        cosines[queries[:, None] == candidates] = NO_MIN_COSINE
        yield queries, candidates, cosines


class _Pairs(NamedTuple):
    row: np.ndarray
    other: np.ndarray
    cosine: np.ndarray

    @classmethod
    def joined(cls, chunks: list["_Pairs"]) -> "_Pairs":
        return cls(*map(np.concatenate, zip(*chunks)))

    def take(self, selector: np.ndarray) -> "_Pairs":
        return _Pairs(*(field[selector] for field in self))

    def named(self, ids: np.ndarray) -> pa.Table:
        return pa.table(
            {"id": ids[self.row], "other": ids[self.other], "cosine": self.cosine}
        )


@dataclass(frozen=True)
class NeighbourSearch:
    """Approximate search that links vectors whose cosine similarity is at least `threshold`.

    Each neighbour list has a capacity of `neighbours`, which grows by the same amount whenever
    links fill it, up to `max_neighbours`. The lists are initialised from `seed_tables` LSH tables
    with buckets of about `cell_size` vectors. NN-descent has converged once an iteration updates
    at most the fraction `settled` of all list entries.

    Recall is audited by comparing ids divisible by `audit_every` with every vector in their label.
    A label is complete when at least `min_audited` of those ids have links and their recall
    reaches `target_recall`. Otherwise more hash tables are added, up to `max_tables`, which
    defaults to the number needed to miss a link with probability `miss_chance`. It is an error if
    recall is still below `min_recall` after that.
    """

    threshold: float = 0.93
    neighbours: int = 10
    max_neighbours: int = 40
    seed_tables: int = 3
    cell_size: int = 64
    tile_size: int = 1024
    settled: float = 0.1
    audit_every: int = 20
    min_audited: int = 30
    target_recall: float = 0.99
    min_recall: float = 0.9
    max_tables: int | None = None
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (-1 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold must be in (-1, 1] and miss_chance in (0, 1)")
        if not (1 <= self.neighbours <= self.max_neighbours and self.seed_tables >= 1):
            raise ValueError(
                "neighbours must be in 1..max_neighbours, and seed_tables positive"
            )

    def bits_and_tables(self, scope_size: int) -> tuple[int, int]:
        """Return the hyperplanes per table and the maximum table count for `scope_size` points."""
        bits = max(_MIN_BITS, (max(scope_size - 1, 0) // self.cell_size).bit_length())
        # A random hyperplane separates two vectors with probability angle / pi.
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        tables_needed = (
            math.log(self.miss_chance) / math.log1p(-collision_prob)
            if collision_prob < 1
            else 1
        )
        return bits, self.max_tables or math.ceil(tables_needed)

    def cells(
        self, first_table: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield (pool, id) LSH buckets for the tables from `first_table` to the scope's `tables`."""
        for batch in batches:
            for scope, points, vectors in _iter_scopes(batch):
                bits, max_tables = self.bits_and_tables(points["scope_size"][0].as_py())
                buckets = []
                for table in range(
                    first_table, min(max_tables, points["tables"][0].as_py())
                ):
                    rng = np.random.default_rng([self.seed, table])
                    sign_bits = (
                        vectors @ rng.standard_normal((vectors.shape[1], bits)) > 0
                    )
                    salt = splitmix64(np.array([scope ^ table])).view(np.int64)
                    buckets.append(salt ^ sign_bits @ (1 << np.arange(bits)))
                if buckets:
                    ids = np.tile(points["id"].to_numpy(), len(buckets))
                    yield pa.record_batch({"pool": np.concatenate(buckets), "id": ids})

    def _nearest(self, pairs: _Pairs, ids: np.ndarray) -> _Pairs:
        """Deduplicate pairs and keep each row's nearest up to capacity; smaller ids win ties."""
        pairs = pairs.take(
            np.unique(pairs.row * len(ids) + pairs.other, return_index=True)[1]
        )
        pairs = pairs.take(np.lexsort((ids[pairs.other], -pairs.cosine, pairs.row)))
        link_counts = np.bincount(pairs.row, pairs.cosine >= self.threshold)
        capacity = np.minimum(
            self.neighbours * (link_counts // self.neighbours + 1), self.max_neighbours
        )
        ranks = np.arange(len(pairs.row)) - np.searchsorted(pairs.row, pairs.row)
        return pairs.take(ranks < capacity[pairs.row])

    def join_cells(
        self, batch: pa.RecordBatch, tiles: list[slice]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query row's nearest neighbours in its tile with a cosine of at least `floor`.

        Additional rows with a null cosine preserve the connected components of all links in the
        tiles, including links that do not fit in a neighbour list.
        """
        ids = batch["id"].to_numpy()
        min_cosines = batch["floor"].to_numpy()
        neighbour_pairs, links, num_buffered = [], [], 0
        for tile, (queries, candidates, cosines) in zip(
            tiles, _iter_tile_cosines(batch, tiles)
        ):
            is_link = cosines >= self.threshold
            capacity = np.minimum(
                is_link.sum(axis=1) + self.neighbours, self.max_neighbours
            )
            sorted_cosines = np.sort(np.column_stack([cosines, min_cosines[queries]]))
            cutoffs = sorted_cosines[
                np.arange(len(queries)), -np.minimum(capacity, sorted_cosines.shape[1])
            ]
            is_neighbour = (
                cosines >= np.maximum(min_cosines[queries], cutoffs)[:, None]
            ) & (cosines > NO_MIN_COSINE)
            for buffer, mask in ((neighbour_pairs, is_neighbour), (links, is_link)):
                rows, columns = np.nonzero(mask)
                buffer.append(
                    _Pairs(queries[rows], candidates[columns], cosines[rows, columns])
                )
                num_buffered += len(rows)
            if num_buffered > _PAIRS_AT_ONCE or tile is tiles[-1]:
                yield from self._nearest(_Pairs.joined(neighbour_pairs), ids).named(
                    ids
                ).to_batches()
                star_edges = resolve_block(_Pairs.joined(links).named(ids))
                edge_columns = [
                    *star_edges.columns,
                    pa.nulls(len(star_edges), pa.float64()),
                ]
                yield from pa.table(
                    edge_columns, ["id", "other", "cosine"]
                ).to_batches()
                neighbour_pairs, links, num_buffered = [], [], 0

    def join_neighbourhoods(self, block: pa.Table) -> pa.Table:
        """Return each row's nearest neighbours among same-pool pairs with at least one new member."""
        ids = block["id"].to_numpy()
        min_cosines = block["floor"].to_numpy()
        vectors = _l2_normalize(block["vector"])[0].reshape(len(block), -1)
        memberships = block["pools"].combine_chunks().flatten().flatten()
        pools, is_new = (field.to_numpy(zero_copy_only=False) for field in memberships)
        order = np.argsort(pools)
        members = parent_row_indices(block["pools"])[order]
        is_new = is_new[order]
        _, starts, sizes = np.unique(
            pools[order], return_index=True, return_counts=True
        )
        buffer = []
        for size in np.unique(sizes):
            member_indices = starts[sizes == size, None] + np.arange(size)
            for chunk in np.array_split(
                member_indices, math.ceil(member_indices.size * size / _PAIRS_AT_ONCE)
            ):
                rows, new_mask = members[chunk], is_new[chunk]
                cosines = vectors[rows] @ vectors[rows].swapaxes(1, 2)
                is_new_pair = (new_mask[:, :, None] | new_mask[:, None]) & (
                    rows[:, :, None] != rows[:, None]
                )
                pool, left, right = np.nonzero(
                    is_new_pair & (cosines >= min_cosines[rows][:, :, None])
                )
                buffer.append(
                    _Pairs(
                        rows[pool, left], rows[pool, right], cosines[pool, left, right]
                    )
                )
                if sum(len(pairs.row) for pairs in buffer[1:]) > _PAIRS_AT_ONCE:
                    buffer = [self._nearest(_Pairs.joined(buffer), ids)]
        return self._nearest(_Pairs.joined(buffer), ids).named(ids)

    def count_links(
        self, batch: pa.RecordBatch, tiles: list[slice]
    ) -> Iterator[pa.RecordBatch]:
        """Yield (scope, id, links): each query row's nonzero sum of linked `copies` in its tile."""
        link_counts = np.zeros(len(batch), np.int64)
        copies = batch["copies"].to_numpy()
        for queries, candidates, cosines in _iter_tile_cosines(batch, tiles):
            link_counts[queries] = (cosines >= self.threshold) @ copies[candidates]
        result = batch.select(["scope", "id"]).append_column(
            "links", pa.array(link_counts)
        )
        yield result.filter(link_counts > 0)
