import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelrank.llm import queries
from reelrank.llm.sharding import assign_shards, write_shards
from reelrank.sources.tables import read_table
from tests.llm.support import (
    assert_keeps_clashing_columns,
    make_documents_df,
    reference_random_fraction,
    make_edge_case_documents,
    spark_hash,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, settings

SOURCES = ["hot"] * 700 + ["warm"] * 251 + [None] * 90 + [f"tiny{n}" for n in range(60)]


@pytest.fixture
def docs(spark):
    return make_documents_df(
        spark, [(n, "text", "en", source) for n, source in enumerate(SOURCES)]
    )


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_assignment_matches_python_reference(docs):
    sort_keys = {}
    expected = []
    shard_sizes = Counter()
    for source in set(SOURCES):
        doc_ids = [n for n, name in enumerate(SOURCES) if name == source]
        for rank, doc_id in enumerate(
            sorted(doc_ids, key=lambda n: reference_random_fraction(3, spark_hash(n)))
        ):
            sort_keys[doc_id] = (
                rank + reference_random_fraction(3, spark_hash(source))
            ) / len(doc_ids)
    for rank, doc_id in enumerate(sorted(sort_keys, key=sort_keys.get)):
        shard = rank * 7 // len(sort_keys)
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert collect_sorted_rows(
        assign_shards(docs, 7, seed=3)["doc_id", "shard", "slot"]
    ) == sorted(expected)


def test_each_shard_preserves_source_distribution(docs):
    rows = assign_shards(
        docs.filter("source IS NULL OR source NOT LIKE 'tiny%'"), 7
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    for source in ("hot", "warm", None):
        assert all(
            abs(counts[shard, source] - SOURCES.count(source) / 7) < 2
            for shard in range(7)
        )


def test_single_row_sources_are_spread_across_shards(docs):
    rows = assign_shards(docs, 4).filter("source LIKE 'tiny%'").collect()
    assert min(Counter(row.shard for row in rows)[shard] for shard in range(4)) >= 5


def test_order_depends_on_seed_but_not_partitioning(spark, docs):
    baseline = collect_sorted_rows(assign_shards(docs, 7))
    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert collect_sorted_rows(assign_shards(docs.repartition(5), 7)) == baseline
    assert collect_sorted_rows(assign_shards(docs, 7, seed=1)) != baseline
    assert len({row[-2] for row in baseline[:50]}) == 7


@pytest.mark.parametrize(
    "rows, shards",
    [(make_edge_case_documents(), 5), (make_edge_case_documents(), 40), ([], 3)],
)
def test_assigns_slot_to_every_edge_case_row(spark, rows, shards):
    result = assign_shards(
        with_clashing_columns(make_documents_df(spark, rows), "Shard", "total"), shards
    )
    assert_shards_balanced_and_contiguous(result.collect(), shards)
    assert result.count() == len(rows)
    if rows:
        assert_keeps_clashing_columns(result)


def test_shard_files_are_in_slot_order(docs, out):
    write_shards(assign_shards(docs, 3), out)
    for shard in range(3):
        files = sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(SOURCES) // 3))


def test_interleaved_shards_job_reports_sizes_and_checksums(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    rows = queries.interleaved_shards(spark, sample_dir).join(docs, "doc_id").collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    for row in rows:
        data = row.text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 16,
            zlib.crc32(data),
            "rows",
        )
