"""Tests for connected components and tile assignment, used by both near-duplicate searches."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.tiles import assign_covering_tiles, assign_random_tiles
from tests.llm.support import least_reachable


@pytest.mark.parametrize("block_links", [10_000, 150])
def test_chain_and_star_components_are_labelled_with_min_id(spark, block_links):
    rng = random.Random(0)
    chain_nodes = rng.sample(range(-200, 0), 200)
    star_edges = [(999, leaf) for leaf in range(500, 650)]
    random_edges = [rng.sample(range(300), 2) for _ in range(120)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *random_edges, (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), block_links
    )
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


@pytest.fixture
def members(spark):
    """Return pools of 100 and 3 rows, with a load that gives each tile a capacity of 10 rows."""
    return spark.range(103).select(
        F.floor(F.col("id") / 100).alias("pool"), "id", F.lit(0.1)
    )


def test_random_tiles_are_bounded_and_each_contains_min_id(members):
    tiles = defaultdict(list)
    for row in assign_random_tiles(members.toDF("pool", "id", "load")).collect():
        tiles[row.pool, row.tile, row.split].append(row.id)
    assert sorted(tiles.pop((1, 0, False))) == [100, 101, 102]
    assert all(0 in ids and len(ids) < 25 for ids in tiles.values())
    assert sorted(n for ids in tiles.values() for n in ids if n) == list(range(1, 100))


def test_covering_tiles_pair_each_query_with_every_pool_member_once(members):
    flagged_df = members.toDF("pool", "id", "load").withColumn(
        "asks", F.col("id") % 3 == 0
    )
    rows = assign_covering_tiles(flagged_df).collect()
    pair_counts = Counter(
        (a.id, b.id)
        for a in rows
        for b in rows
        if a.asks and b.answers and (a.pool, a.tile) == (b.pool, b.tile)
    )
    assert pair_counts == {
        (a, b): 1 for a in range(0, 103, 3) for b in range(103) if a // 100 == b // 100
    }
    assert max(Counter((row.pool, row.tile) for row in rows).values()) < 40
