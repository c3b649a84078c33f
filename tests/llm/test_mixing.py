import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from reelrank.llm import queries
from reelrank.llm.mixing import Mixture, mix_sources, named_weights, plan_mix
from tests.llm.support import (
    pack_int32,
    assert_keeps_clashing_columns,
    assert_no_python_udfs,
    make_documents_df,
    reference_random_fraction,
    make_edge_case_documents,
    spark_hash,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted_rows, settings

DEEP_TREE_MIXTURE = replace(queries.TRAINING_MIXTURE, fan_in=8)


def expected_capped_targets(sizes):
    """Split a 150% budget by weights 3, 1, 2, ..., capping sources at 2x and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, targets = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if scale * weight > 2 * sizes[s]
        }
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
    return targets


def assert_near_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_capped_targets(sizes).items():
        rows = rows_by_source[source]
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size <= 2 * row.size
            assert not row.size or abs(row.copies - target / sizes[source]) < 1
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(r.size for r in rows) / 2 + 1e-6
        )


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["a"] * 500 + ["B"] * 40 + ["é"] * 200 + ["z"] * 90 + ["😀", "￿"] + [None] * 150
    )
    rows = [
        (n, "w " * rng.randrange(200), "en", source) for n, source in enumerate(sources)
    ]
    return make_documents_df(spark, [*rows, (-1, None, "en", "silent")])


def test_each_source_is_within_half_a_document_of_target(docs):
    assert_near_targets(plan_mix(docs, DEEP_TREE_MIXTURE).collect())


def pivot(candidates, selected_units):
    """Run pivotal sampling on (size, unit, mass) candidates, largest first; return the undecided one."""
    current, *remaining = sorted(candidates, reverse=True)
    for other in remaining:
        gain = min(current[0] - current[2], other[2])
        loss = min(other[0] - other[2], current[2])
        current_gains = (
            reference_random_fraction(0, current[1], other[1]) * (gain + loss) < loss
        )
        (size, unit, mass), donor = (
            (current, other) if current_gains else (other, current)
        )
        if donor[2] >= size - mass:
            selected_units.add(unit)
            current = *donor[:2], donor[2] - (size - mass)
        else:
            current = size, unit, mass + donor[2]
    return current


def test_rounding_matches_reference_tree_reduction(spark):
    sizes, selected_units = {n: 1 + n % 17 for n in range(200)}, set()
    candidates = [(size, spark_hash("web", n), size / 4) for n, size in sizes.items()]
    for level, n_nodes in enumerate([25, 4, 1]):
        buckets = defaultdict(list)
        for candidate in candidates:
            buckets[
                spark_hash(pack_int32(0), pack_int32(level), candidate[1]) % n_nodes
            ].append(candidate)
        candidates = [pivot(bucket, selected_units) for bucket in buckets.values()]
    selected_units |= {unit for size, unit, mass in candidates if 2 * mass >= size}
    docs = make_documents_df(spark, [(n, "w " * size) for n, size in sizes.items()])
    plan_df = plan_mix(docs, Mixture(named_weights({"web": 1}), budget=1.25, fan_in=8))
    expected = [(n, 1 + (spark_hash("web", n) in selected_units)) for n in sizes]
    assert collect_sorted_rows(plan_df.select("doc_id", "copies")) == expected


def test_plan_is_deterministic_regardless_of_partitioning(spark, docs):
    baseline = collect_sorted_rows(plan_mix(docs, DEEP_TREE_MIXTURE))
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_sorted_rows(plan_mix(docs.repartition(5), DEEP_TREE_MIXTURE))
            == baseline
        )
    assert (
        collect_sorted_rows(plan_mix(docs, replace(DEEP_TREE_MIXTURE, seed=1)))
        != baseline
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = make_documents_df(
        spark, [(n, "w " * (1, 7, 50)[n % 3]) for n in range(9_000)]
    )
    plan_df = plan_mix(docs, Mixture(named_weights({"web": 1}), budget=0.3))
    for row in plan_df.groupBy("size").avg("copies").collect():
        assert row[1] == pytest.approx(0.3, abs=0.03)


def test_excludes_unweighted_sources_and_caps_at_max_epochs(docs):
    plan_df = plan_mix(
        docs, Mixture(named_weights({"B": 1, None: 5}), max_epochs=3)
    ).filter("size > 0")
    source_copies = {
        (row.source, row.copies)
        for row in plan_df.collect()
        if row.copies or row.target
    }
    assert source_copies == {("B", 3), (None, 3)}


def test_mix_replicates_edge_case_rows_as_planned(spark):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_documents()))
    mixture = Mixture(named_weights({"web": 1, None: 300}), budget=1.5)
    planned_copies = Counter()
    for row in plan_mix(docs, mixture).collect():
        planned_copies[row.doc_id, row.size] += row.copies
    mixed_df = mix_sources(docs, mixture)
    assert (
        Counter((row.doc_id, len(words(row.text))) for row in mixed_df.collect())
        == planned_copies
    )
    assert all(
        bool(copies) == bool(size) for (_, size), copies in planned_copies.items()
    )
    assert mixed_df.columns == docs.columns
    assert_keeps_clashing_columns(mixed_df)


def test_handles_empty_input(spark):
    assert mix_sources(make_documents_df(spark, []), DEEP_TREE_MIXTURE).collect() == []


def test_source_mix_job_meets_targets_without_python_udfs(spark, sample_dir):
    assert_no_python_udfs(lambda: queries.source_mix(spark, sample_dir), spark)
    assert_near_targets(queries.source_mix(spark, sample_dir).collect())


def test_skewed_key_gives_same_mix_without_broadcast_joins(spark, monkeypatch):
    docs = spark.range(300).selectExpr(
        "greatest(id, 100) AS doc_id",
        "'two words' AS text",
        "'web' AS source",
        "id AS salt",
    )
    mixture = Mixture(named_weights({"web": 1}), budget=1.5)
    expected = sorted(mix_sources(docs, mixture).collect())
    monkeypatch.setattr("reelrank.operators.skew.is_small", lambda *_: False)
    assert sorted(mix_sources(docs, mixture).collect()) == expected
    assert abs(len(expected) - 450) <= 51
