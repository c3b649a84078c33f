"""Tests for gradient-trained models: gradients, holdout accuracy, early stopping and resuming."""

from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial
from itertools import combinations, takewhile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.models import blocks, graph
from reelrank.models.blocks import TALLY, USER, sum_by_node
from reelrank.models.candidates import CandidateSearch
from reelrank.models.interface import FitInputs
from reelrank.models.learned import examples
from reelrank.models.learned.examples import Stratum
from reelrank.models.learned.factors import PairwiseFactors
from reelrank.models.learned.features import SIDE_FEATURE_VALUE, feature_entry
from reelrank.models.learned.machine import FactorizationMachine
from reelrank.models.learned.trainer import Trainer, best_epoch
from reelrank.operators.interactions import user_baskets
from reelrank.operators.release import SPAN_BOUND_COLUMNS
from reelrank.plans.experiment import Evaluation, run_experiment
from reelrank.session import materialize, shared_folder
from tests.support import (
    Stopped,
    assert_rows_equal,
    brute_force_top_k_unseen,
    make_ratings_df,
    collect_sorted_rows,
    seen_films_by_user,
    settings,
    inject_crash_before_publish,
    table,
)

VIEWS = [
    (user, (user + step) % 9, step) for user in range(6) for step in range(user % 3 + 2)
]
SMALL_MODEL = PairwiseFactors(size=3, l2=0.1, epochs=2, steps=2)
MODEL_VARIANTS = [
    SMALL_MODEL,
    replace(SMALL_MODEL, layers=2),
    FactorizationMachine(size=3, sampling="popularity"),
]
MODEL_VARIANT_IDS = ["factors", "graph", "machine"]


@pytest.fixture
def inputs(spark, out):
    return FitInputs(
        materialize(make_ratings_df(spark, VIEWS)),
        make_ratings_df(spark, []).limit(0),
        out,
    )


@pytest.fixture
def described(spark, inputs):
    """Extend `inputs` with a context column, film features and recency windows for some films."""
    items_df = spark.createDataFrame(
        [
            (0, ["a", "b"], 1.0),
            (0, ["b"], 1.0),
            (1, ["a"], None),
            (2, None, 7.0),
            (3, None, 9.0),
        ],
        "item_id bigint, tags array<string>, length double",
    )
    spans_df = spark.range(5).selectExpr("id", "1L", "2L", "bigint(NULL)", "9L")
    train_df = inputs.train.withColumn("mood", (F.col("user_id") % 2).cast("string"))
    spans_df = spans_df.toDF("item_id", *SPAN_BOUND_COLUMNS)
    return replace(inputs, train=train_df, items=items_df, recent_spans=spans_df)


def drop_holdout_deciles(films_by_user, num_deciles):
    """Drop the latest `num_deciles` deciles of each user's history, keeping at least one film."""
    holdout_sizes = {
        user: num_deciles * max(1, len(films) // 10)
        for user, films in films_by_user.items()
    }
    return {
        user: films[: max(1, len(films) - holdout_sizes[user])]
        for user, films in films_by_user.items()
    }


def collect_sampled_examples(objective, strata):
    """Return sorted (user, positive film, label, film) examples for the strata across all blocks."""
    rows = objective.table.blocks.rows.toArrow()
    samples = []
    for stratum in strata:
        for block in set(rows["block"].to_pylist()):
            _, users, films, labels = stratum.draw(
                rows.filter(rows["block"].to_numpy() == block)
            )
            samples += zip(
                users, films[labels][labels.cumsum() - 1], labels.astype(int), films
            )
    return sorted(samples)


def vectors_by_id(table, column="embedding"):
    return {row[0]: np.array(row[column]) for row in table.collect()}


def assert_same_model(actual, expected):
    for name in ("users", "films"):
        actual_rows, expected_rows = (
            collect_sorted_rows(model[name]) for model in (actual, expected)
        )
        np.testing.assert_allclose(
            [r[1] for r in actual_rows], [r[1] for r in expected_rows], atol=1e-9
        )


def test_epoch_uses_each_positive_once_and_resamples_negatives(inputs):
    objective = SMALL_MODEL.objective(inputs)
    seen = seen_films_by_user(VIEWS)
    first_epoch, second_epoch = (
        collect_sampled_examples(objective, SMALL_MODEL.strata(epoch))
        for epoch in (1, 2)
    )
    for rows in (first_epoch, second_epoch):
        expected = [
            (user, film, label) for user, film, _ in VIEWS for label in (0, 0, 0, 0, 1)
        ]
        assert [row[:3] for row in rows] == sorted(expected)
        assert all((film in seen[user]) == label for user, _, label, film in rows)
    assert first_epoch != second_epoch and first_epoch == collect_sampled_examples(
        objective, SMALL_MODEL.strata(1)
    )
    first_step_pairs = (
        {
            row[:2]
            for row in collect_sampled_examples(objective, SMALL_MODEL.strata(n)[:1])
        }
        for n in (1, 2)
    )
    assert len(set(map(frozenset, first_step_pairs))) == 2


@pytest.mark.parametrize("sampling", ["uniform", "popularity"])
def test_negatives_follow_sampling_weights_of_unseen_films(spark, out, sampling):
    baskets = {1: [-4, 0, 7, 2**62], 2: [0], 3: [-4, 0], 4: [0, 2**62], 5: [-4, 2**62]}
    ratings_df = make_ratings_df(
        spark, [(user, film, 0) for user, films in baskets.items() for film in films]
    )
    objective = FactorizationMachine(sampling=sampling).objective(
        FitInputs(ratings_df, ratings_df, out)
    )
    rows = collect_sampled_examples(objective, [Stratum(0, 1, 0, 1, negatives=5_000)])
    negative_counts = Counter(
        (user, film) for user, _, label, film in rows if not label
    )
    popularity = Counter(film for films in baskets.values() for film in films)
    for user, films in baskets.items():
        weights = {
            f: n if sampling == "popularity" else 1 for f, n in popularity.items()
        }
        unseen_weight = sum(
            weight for film, weight in weights.items() if film not in films
        )
        for film, weight in weights.items():
            probability = 0 if film in films else weight / unseen_weight
            assert negative_counts[user, film] / (5_000 * len(films)) == pytest.approx(
                probability, rel=0.1
            )


@pytest.mark.parametrize("model", MODEL_VARIANTS, ids=MODEL_VARIANT_IDS)
def test_gradient_matches_finite_difference_of_loss_on_serving_scores(
    spark, described, model
):
    objective = model.objective(described)
    stratum = model.strata(3)[1]
    rows = collect_sampled_examples(objective, [stratum])
    timestamps = {(user, film): ts for user, film, ts in VIEWS}
    nodes = collect_sorted_rows(objective.table.nodes)
    rng = np.random.default_rng(0)
    params, direction = rng.normal(0, 0.5, (2, len(nodes), objective.width))

    def run_forward(values):
        vectors = [(*key, vector) for key, vector in zip(nodes, values.tolist())]
        return objective.forward(spark.createDataFrame(vectors, blocks.VECTORS))

    def compute_losses(values):
        embeddings = objective.embeddings(run_forward(values))
        users, films = map(vectors_by_id, embeddings.values())
        if not isinstance(model, FactorizationMachine):
            margins = [
                users[u] @ (films[p] - films[f]) for u, p, label, f in rows if not label
            ]
            return np.logaddexp(0, np.negative(margins))
        recent_films = vectors_by_id(embeddings["films"], "recent_embedding")
        pairs = (
            (u, (recent_films if f < 5 and timestamps[u, p] == 1 else films)[f])
            for u, p, _, f in rows
        )
        weights = np.array([-model.negatives if row[2] else 1 for row in rows])
        return abs(weights) * np.logaddexp(
            0, np.sign(weights) * [users[u] @ f for u, f in pairs]
        )

    finite_difference = (
        compute_losses(params + 1e-5 * direction)
        - compute_losses(params - 1e-5 * direction)
    ).sum() / 2e-5
    sums_df = sum_by_node(
        objective.gradient(run_forward(params), stratum), objective.width
    )
    node_sums = {row[:2]: row[2] for row in collect_sorted_rows(sums_df)}
    gradient = np.array([node_sums.get(key, [0] * objective.width) for key in nodes])
    assert (gradient * direction).sum() == pytest.approx(finite_difference, rel=1e-6)
    losses = compute_losses(params)
    assert [node_sums[TALLY, n][0] for n in range(2)] == pytest.approx(
        [len(losses), losses.sum()]
    )


@pytest.mark.parametrize("model", MODEL_VARIANTS, ids=MODEL_VARIANT_IDS)
def test_training_step_does_not_shuffle_examples_or_edges(described, model, capsys):
    objective = model.objective(described)
    vectors_df = objective.table.nodes.withColumn(
        "vector", F.lit([0.1] * objective.width)
    )
    for gradient_fn in (
        objective.gradient,
        partial(objective.table.gradient, batch_of=None),
    ):
        gradient_fn(vectors_df, model.strata(1)[0]).explain()
        plan_lines = capsys.readouterr().out.splitlines()
        scan_indices = [
            index for index, line in enumerate(plan_lines) if "FileScan parquet" in line
        ]
        assert scan_indices
        for index in scan_indices:
            downstream_ops = takewhile(
                lambda line: "CoGroups" not in line, reversed(plan_lines[:index])
            )
            assert "Bucketed: true" in plan_lines[index] and not any(
                "Exchange" in op for op in downstream_ops
            )


def test_factorization_machine_score_sums_linear_and_pairwise_terms(spark, out):
    ratings_df = make_ratings_df(spark, [(1, 2, 0)]).withColumn("mood", F.lit("calm"))
    items_df = spark.createDataFrame([(2, "a")], "item_id bigint, tag string")
    objective = FactorizationMachine(size=2).objective(
        FitInputs(ratings_df, ratings_df, out, items=items_df)
    )
    vector_col = F.array([F.sin(F.col("id") % 1_000 + dim) for dim in range(3)])
    vectors_df = objective.table.nodes.withColumn("vector", vector_col)
    film_feature_id = ratings_df.select(
        feature_entry("item_id", "item_id")["feature"]
    ).first()[0]
    features = [
        np.dot(
            row.vector,
            1 if row.kind == USER or row.id == film_feature_id else SIDE_FEATURE_VALUE,
        )
        for row in vectors_df.collect()
    ]
    pairwise_term = sum(
        left[1:] @ right[1:] for left, right in combinations(features, 2)
    )
    users, films = map(vectors_by_id, objective.embeddings(vectors_df).values())
    assert len(features) == 4
    assert users[1] @ films[2] == pytest.approx(
        sum(feature[0] for feature in features) + pairwise_term
    )


def test_each_block_runs_in_a_separate_partition(spark):
    block_table = blocks.BlockTable(
        spark.range(99).selectExpr("int(id % 9) AS block"), 9
    )
    result_df = block_table.each(lambda rows: rows.select(["block"])[:1], "block int")
    assert collect_sorted_rows(result_df.select(F.spark_partition_id())) == [
        (partition,) for partition in range(9)
    ]


def test_sum_by_node_accumulates_across_arrow_batches(spark):
    vectors_df = spark.range(20).selectExpr(
        "0 AS kind", "id % 3 AS id", "array(1D, id) AS vector"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert collect_sorted_rows(sum_by_node(vectors_df, 2)) == [
            (0, 0, [7, 63]),
            (0, 1, [7, 70]),
            (0, 2, [6, 57]),
        ]


@pytest.mark.parametrize("model", MODEL_VARIANTS, ids=MODEL_VARIANT_IDS)
def test_fitted_model_is_independent_of_partitioning(
    spark, described, out, monkeypatch, model
):
    def make_trainer(inputs, name):
        return Trainer(
            model.objective(inputs), replace(model, epochs=1), f"{out}/{name}", None
        )

    single_block = make_trainer(described, "whole")
    monkeypatch.setattr(blocks, "MIN_BLOCK_ENTRIES", 1)
    monkeypatch.setattr(examples, "MAX_SHARED_NODES", 0)
    monkeypatch.setattr(graph, "TILE_SIDE", 5)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        multi_block = make_trainer(
            replace(described, train=described.train.repartition(3)), "cut"
        )
        assert (
            single_block.objective.table.count,
            multi_block.objective.table.count,
        ) == (1, 4)
        assert_same_model(single_block.fit(), multi_block.fit())


def test_two_stage_ranking_matches_full_scoring_restricted_to_candidates(
    spark, awkward, out
):
    model = FactorizationMachine(size=2, epochs=1, candidates=3)
    ratings_df, years_df = (
        table(spark, name, awkward[name]) for name in ("train_ratings", "film_years")
    )
    run = run_experiment(model, ratings_df, out, Evaluation(k=4), years=years_df)
    scores_by_user = defaultdict(dict)
    candidates = defaultdict(set)
    for user, _, film, score in collect_sorted_rows(
        replace(model, candidates=0).recommend(run.model, ratings_df, 99)
    ):
        scores_by_user[user][film] = score
    search = CandidateSearch(3, at_least=4)
    for user, film, _ in collect_sorted_rows(
        search.retrieve(run.model, user_baskets(ratings_df))
    ):
        candidates[user].add(film)
    assert all(
        min(4, len(scores)) <= len(candidates[user]) <= 7
        for user, scores in scores_by_user.items()
    )
    rankings = (
        brute_force_top_k_unseen(user, scores, scores.keys() - candidates[user], 4)
        for user, scores in scores_by_user.items()
    )
    assert_rows_equal(
        run.rank(ratings_df, 4), [row for ranking in rankings for row in ranking]
    )
    final_recall = (
        run.metrics.filter("split = 'valid' AND metric = 'recall'").first().value
    )
    assert 0 < final_recall <= run.model["candidate_recall"].first().recall < 1


def test_resumed_run_matches_uninterrupted_run(inputs, out, monkeypatch):
    uninterrupted_model = SMALL_MODEL.fit(replace(inputs, folder=f"{out}/straight"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_crash_before_publish(patch, "epoch-0002")
        SMALL_MODEL.fit(inputs)
    inject_crash_before_publish(monkeypatch, "epoch-0001")
    assert_same_model(SMALL_MODEL.fit(inputs), uninterrupted_model)


def test_fingerprint_depends_on_data_and_seed_but_not_partitioning_or_epochs(inputs):
    def get_fingerprint(train_df=inputs.train, **overrides):
        return replace(SMALL_MODEL, **overrides).fingerprint(
            replace(inputs, train=train_df)
        )

    assert get_fingerprint(inputs.train.repartition(3), epochs=50) == get_fingerprint()
    assert get_fingerprint() not in (
        get_fingerprint(seed=1),
        get_fingerprint(inputs.train.filter("ts > 0")),
    )


@pytest.mark.parametrize(
    "scores, epochs_run",
    [([0.1, 0.1, 0.1, 0.1, 0.9], 4), ([0.1, 0.1, 0.1, 0.1001, 0.1, 0.1, 0.1, 0.9], 7)],
)
def test_patience_resets_on_any_improvement_and_survives_restart(
    inputs, monkeypatch, scores, epochs_run
):
    model = replace(SMALL_MODEL, epochs=9, patience=3)
    scores_by_epoch = {f"{epoch:04d}": score for epoch, score in enumerate(scores, 1)}
    monkeypatch.setattr(Trainer, "_step", lambda _, state, stratum: state)
    monkeypatch.setattr(
        Trainer, "_score", lambda _, state, path: scores_by_epoch[path.split("-")[-2]]
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_crash_before_publish(patch, "epoch-0003")
        model.fit(inputs)
    progress_df = model.fit(inputs)["progress"].select("epoch", "valid_score")
    assert collect_sorted_rows(progress_df) == list(enumerate(scores[:epochs_run], 1))


def test_best_epoch_is_earliest_on_ties_and_last_without_validation():
    assert [best_epoch(s) for s in ([0.1, 0.3, 0.3, 0.2], [None, None], [])] == [
        2,
        2,
        0,
    ]


def test_70000_films_have_no_embedding_or_feature_collisions(spark, out):
    ratings_df = spark.range(70_000).selectExpr(
        "id % 7000 AS user_id", "id AS item_id", "id AS ts"
    )
    model = replace(SMALL_MODEL, epochs=1, negatives=1).fit(
        FitInputs(ratings_df, ratings_df.limit(0), out)
    )
    assert model["films"].select("embedding").distinct().count() == 70_000

    items_df = ratings_df.select("item_id", F.col("item_id").alias("director"))
    fm_objective = FactorizationMachine(negatives=1).objective(
        FitInputs(ratings_df, ratings_df, out, items=items_df)
    )
    assert fm_objective.table.nodes.count() == 7_000 + 2 * 70_000


def list_checkpoint_epochs(output_dir):
    return sorted(
        int(path.parent.name[-4:]) for path in Path(output_dir).glob("*/epoch-*/state")
    )


def test_run_retains_only_best_and_latest_checkpoints(spark, inputs, out, monkeypatch):
    model = replace(SMALL_MODEL, epochs=4)
    scores = iter([0.1, 0.3, 0.2, 0.2])
    monkeypatch.setattr(Trainer, "_score", lambda *_: next(scores))
    trainer = Trainer(model.objective(inputs), model, f"{out}/run", None)
    checkpoint_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    assert trainer.fit()["users"].count() == 6
    assert list_checkpoint_epochs(out) == [2, 4]
    assert (
        existing_checkpoints
        and len(set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints) <= 1
    )


def test_run_without_validation_retains_one_checkpoint_and_allows_shorter_rerun(
    inputs, out
):
    one_epoch_model = replace(SMALL_MODEL, epochs=1)
    SMALL_MODEL.fit(inputs)
    assert list_checkpoint_epochs(out) == [2]
    assert_same_model(
        one_epoch_model.fit(inputs),
        one_epoch_model.fit(replace(inputs, folder=f"{out}/fresh")),
    )
    assert list_checkpoint_epochs(out) == [2]


def test_map_side_candidate_scoring_matches_join_scoring(
    described, monkeypatch, capsys
):
    fm = FactorizationMachine(size=2, epochs=1, steps=1, candidates=3)
    spans_df = described.recent_spans.withColumn(
        SPAN_BOUND_COLUMNS[1], F.lit(3).cast("bigint")
    )
    model = fm.fit(replace(described, recent_spans=spans_df))
    map_side_df = fm.recommend(model, described.train, 2)
    map_side_df.explain()
    assert "zip_with" not in capsys.readouterr().out
    monkeypatch.setattr("reelrank.models.learned.model.is_small", lambda _: False)
    joined_rows = collect_sorted_rows(fm.recommend(model, described.train, 2))
    assert len(joined_rows) == 12
    assert_rows_equal(map_side_df, joined_rows)


@pytest.mark.parametrize("largest_mass", [1, 10**7])
def test_interval_lookup_avoids_binary_search_for_most_negatives(
    monkeypatch, largest_mass
):
    rng = np.random.default_rng(0)
    searchsorted = np.searchsorted
    search_sizes = []
    interval_ends = rng.integers(1, largest_mass + 1, 100).cumsum()
    points = np.r_[
        0,
        interval_ends - 1,
        interval_ends[:-1],
        rng.integers(0, interval_ends[-1], 50_000),
    ]

    def spy_searchsorted(sorted_array, values, side):
        search_sizes.append(len(values))
        return searchsorted(sorted_array, values, side)

    monkeypatch.setattr(np, "searchsorted", spy_searchsorted)
    assert (
        examples._find_intervals(interval_ends, points).tolist()
        == searchsorted(interval_ends, points, "right").tolist()
    )
    assert sum(search_sizes) < len(points) / 5


def test_dense_and_sparse_pair_gradients_match_matrix_product(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 3))
    weights = rng.normal(size=2_000)
    left = rng.integers(5, 280, 2_000)
    right = rng.integers(250, 299, 2_000)
    matrix = np.zeros((300, 300))
    np.add.at(matrix, (left, right), weights)
    monkeypatch.setattr(blocks, "_CELLS_AT_ONCE", 500)
    for cells_per_pair, unused_function in ((64, "spread"), (0, "_spread_by_strips")):
        with monkeypatch.context() as patch:
            patch.setattr(blocks, "_MAX_CELLS_PER_PAIR", cells_per_pair)
            patch.delattr(blocks, unused_function)
            gradient = blocks.pair_dot_product_gradient(vectors, left, right, weights)
        np.testing.assert_allclose(gradient, (matrix + matrix.T) @ vectors, atol=1e-12)
