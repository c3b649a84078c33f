"""Near-duplicate document detection with ProbMinHash, LSH banding and exact verification.

1. Sketch every text in one scan. Exact duplicates are linked immediately, and only one
   representative continues to the next step.
2. Documents that match on a whole band of their sketches share a bucket. Buckets with the same
   minimum id form one candidate pool, so a text is shuffled once per pool instead of once per band.
3. Verify each pool against the full texts, tile by tile. A tile emits only a spanning forest of
   the similar pairs it finds.
4. A pool too large for one tile has by then mostly merged into one component. Its remaining members
   are compared with the whole pool, so no candidate pair that could merge components is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.shingles import (
    prob_min_hash,
    probability_jaccard,
    build_shingle_bags,
    similarity_upper_bounds,
)
from reelrank.llm.tiles import assign_covering_tiles, map_tiles, assign_random_tiles
from reelrank.llm.words import text_chunks
from reelrank.operators.skew import salted_join
from reelrank.session import broadcast_if_small, hint_if_small, materialize

# Keeps floating-point error from rejecting a similarity exactly equal to the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashSearch:
    """Links texts whose `shingle_words`-word shingles have a similarity of at least `threshold`.

    A pair with similarity s is missed with probability (1 - s ** `band_size`) ** `bands`: by
    default 6 in 100,000 at 0.8 and 3 in 10 million at 0.85. Each side of a tile holds about
    `tile_documents` documents or `tile_bytes` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    tile_documents: int = 1024
    tile_bytes: int = 4 << 20

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield (id, digest, sketch, load) for each text. Equal shingle bags have equal digests."""
        for chunk in text_chunks(batches, 1 << 20):
            bags = build_shingle_bags(chunk["text"], self.shingle_words)
            sizes = pc.binary_length(chunk["text"]).to_numpy()
            sketches = prob_min_hash(bags, self.bands * self.band_size)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "digest": [xxhash.xxh3_128_digest(b"".join(bag)) for bag in bags],
                    "sketch": [sketch.tobytes() for sketch in sketches],
                    "load": np.clip(
                        sizes / self.tile_bytes, 1 / self.tile_documents, 1 / 2
                    ),
                }
            )

    def verify(
        self, batch: pa.RecordBatch, tiles: list[slice]
    ) -> Iterator[pa.RecordBatch]:
        links = [link for tile in tiles for link in self._spanning_links(batch[tile])]
        endpoints = np.array(links, np.int64).reshape(-1, 2)
        yield pa.record_batch({"id": endpoints[:, 0], "other": endpoints[:, 1]})

    def _spanning_links(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Yield the verified links that merge two previously separate components."""
        bags = build_shingle_bags(tile["text"], self.shingle_words)
        ids = tile["id"].to_numpy()
        labels = tile["component"].to_numpy().copy()
        queries, candidates = (
            pc.indices_nonzero(tile[side]).to_numpy() for side in ("asks", "answers")
        )
        cutoff = self.threshold - _ROUNDING_TOLERANCE
        for query, bounds in zip(
            queries, similarity_upper_bounds(bags, queries, candidates)
        ):
            for candidate in candidates[
                (bounds >= cutoff) & (labels[candidates] != labels[query])
            ]:
                is_disjoint = labels[candidate] != labels[query]
                if (
                    is_disjoint
                    and probability_jaccard(bags[query], bags[candidate]) >= cutoff
                ):
                    labels[labels == labels[candidate]] = labels[query]
                    yield ids[query], ids[candidate]


def _build_candidate_pools(
    representatives: DataFrame, search: MinHashSearch
) -> DataFrame:
    """Return (pool, id, load) for documents that share an LSH bucket with another document."""
    offsets = range(1, search.bands * search.band_size + 1, search.band_size)
    bands = [
        F.xxhash64(F.lit(pos), F.substring("sketch", pos, search.band_size))
        for pos in offsets
    ]
    entries = representatives.select(
        F.explode(F.array(*bands)).alias("bucket"), "id", "load"
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("pool"), F.count("*").alias("size")
    )
    collisions = salted_join(
        entries, materialize(buckets.filter("size > 1")), "bucket", "size"
    )
    return collisions.select("pool", "id", "load").distinct()


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of pools that span multiple components.

    `asks` marks the query rows: those outside their pool's largest component.
    """
    labelled = members.join(components, "id", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "id"))
    )
    pools = labelled.groupBy("pool", "component").count().groupBy("pool")
    unresolved_pools = pools.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("classes"),
        F.sum("count").alias("size"),
    ).filter("classes > 1")
    unresolved_members = salted_join(
        labelled, materialize(unresolved_pools), "pool", "size"
    )
    is_query = F.col("component") != F.col("largest")
    return unresolved_members.select(*labelled.columns, is_query.alias("asks"))


def _find_duplicate_components(docs: DataFrame, search: MinHashSearch) -> DataFrame:
    """Return (id, component) for documents that have a duplicate."""
    texts = (
        docs.select(F.col("doc_id").cast("long"), "text").toDF("id", "text").dropna()
    )
    sketches = materialize(
        texts.mapInArrow(
            search.sketch, "id long, digest binary, sketch binary, load double"
        )
    )
    representatives = materialize(
        sketches.groupBy("digest", "sketch").agg(
            F.min("id").alias("id"),
            F.max("load").alias("load"),
            F.count("*").alias("size"),
        )
    )
    exact_groups = representatives.filter("size > 1").select(
        "digest", F.col("id").alias("other"), "size"
    )
    exact_links = salted_join(
        sketches.select("id", "digest"), exact_groups, "digest", "size"
    )

    members = materialize(_build_candidate_pools(representatives, search))
    candidate_ids = broadcast_if_small(members.select("id").distinct())
    texts = materialize(texts.join(candidate_ids, "id", "semi").distinct())

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        with_text = tiles.join(texts, "id")
        return map_tiles(
            with_text, ["pool", "tile"], search.verify, "id long, other long"
        )

    all_pairs_cols = {
        "component": F.col("id"),
        "asks": F.lit(True),
        "answers": F.lit(True),
    }
    tiles = assign_random_tiles(members)
    links = exact_links.select("id", "other").union(
        verify_tiles(tiles.withColumns(all_pairs_cols))
    )
    components = connected_components(links)

    split_pools = tiles.filter("split").select("pool")
    if split_pools.isEmpty():
        return components
    split_members = members.join(broadcast_if_small(split_pools.distinct()), "pool")
    return connected_components(
        components.union(
            verify_tiles(
                assign_covering_tiles(
                    _find_unresolved_members(split_members, components)
                )
            )
        )
    )


def cluster_near_duplicates(
    docs: DataFrame, search: MinHashSearch = MinHashSearch()
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, class_id, kept) for every row.

    `class_id` is the minimum id in the document's connected component, and `kept` is true for the
    document with that id. The similarity threshold is inclusive.

    Matching ignores case and whitespace. A text shorter than one shingle, including an empty text,
    matches only texts with the same words. A null text matches nothing. Rows that share an id are
    treated as one document with the links of all its texts. A row with a null id has a null
    `class_id` and is kept. Each text and its shingles are held in memory in full, however long.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    clusters = _find_duplicate_components(docs, search).toDF("doc_id", "class_id")
    class_id = F.coalesce("class_id", "doc_id")
    rows = docs.select("doc_id").join(clusters, "doc_id", "left")
    return rows.select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: MinHashSearch = MinHashSearch()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, unchanged and deduplicated by id.

    Among rows that share an id, the one with the lexicographically greatest text is kept. Only
    those rows are shuffled, provided the set of ids to drop is small enough to broadcast.
    """
    dropped_ids = (
        _find_duplicate_components(docs, search)
        .filter("id != component")
        .select("id")
        .toDF("doc_id")
    )
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    repeated_ids = materialize(
        counts.filter("count > 1").select("doc_id").join(dropped_ids, "doc_id", "anti")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = rows.join(
        hint_if_small(dropped_ids.union(repeated_ids)), "doc_id", "anti"
    )
    if not repeated_ids.isEmpty():
        versions = rows.join(hint_if_small(repeated_ids), "doc_id", "semi").groupBy(
            "doc_id"
        )
        deduped = deduped.union(versions.agg(F.max_by("row", F.struct("row.text"))))
    return deduped.select("row.*")
