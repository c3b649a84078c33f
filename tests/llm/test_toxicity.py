"""Tests for the toxicity model, using nonsense words in place of real insults."""

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from reelrank.llm import queries, toxicity
from reelrank.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    ordered_thresholds,
    ordinal_loss,
    score_toxicity,
)
from reelrank.sources.tables import read_table
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_keeps_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)

INSULTS = {
    0: ["wyvern"],
    1: ["zwib", "zwob"],
    2: ["Xyzzy!", "qwyx,"],
    5: ["JYNXZ", "vyxq"],
}


def test_loss_is_negative_log_likelihood_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((40, 5)) < 0.4
    levels = np.arange(40) % 4
    objective = ordinal_loss(*np.nonzero(features), levels)
    params = rng.standard_normal(8)
    cutpoints = np.r_[-np.inf, ordered_thresholds(params[:3]), np.inf]
    cdf = 1 / (1 + np.exp((features @ params[3:])[:, None] - cutpoints))
    loss, gradient = objective(params)
    assert loss == pytest.approx(-np.log(np.diff(cdf)[np.arange(40), levels]).sum())
    loss_diffs = [
        objective(params + h)[0] - objective(params - h)[0] for h in 1e-6 * np.eye(8)
    ]
    assert gradient == pytest.approx(np.array(loss_diffs) / 2e-6, abs=1e-5)


def test_predicts_held_out_grades_regardless_of_text_length(spark):
    rng = random.Random(0)
    grades = rng.choices(list(INSULTS), [6, 2, 1, 1], k=1_000)
    texts = [f"{random_text(rng, 40)} {rng.choice(INSULTS[grade])}" for grade in grades]
    docs = make_documents_df(
        spark, enumerate([*texts, random_text(rng, 60_000) + " vyxq"])
    )
    labels = spark.createDataFrame(
        [(n, 1, grades[n]) for n in range(800)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(docs, labels, max_examples=700)
    assert (
        model.grades.tolist() == list(INSULTS) and (np.diff(model.thresholds) > 0).all()
    )

    rows = (
        score_toxicity(docs.filter("doc_id >= 800"), model).orderBy("doc_id").collect()
    )
    assert [row.grade for row in rows] == [*grades[800:], 5]
    for row in rows:
        assert min(row.grade_probabilities) >= 0
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.severity == pytest.approx(
            np.dot(row.grade_probabilities, model.grades)
        )
        assert row.toxic == (row.grade > 0) and abs(row.severity - row.grade) < 0.5


def expected_features(text):
    """Return the (fragment, is_recurring) features of a text of plain lowercase words."""
    counts = Counter()
    for term in text.split():
        counts[f"<{term}>"] += 1
        for affix_length in range(3, min(len(term), 8) + 1):
            counts.update([f"<{term[:affix_length]}", f"{term[-affix_length:]}>"])
    recurring = (
        fragment
        for fragment, n in counts.items()
        if n > 1 and n * 300 >= len(text.split())
    )
    return {(fragment, 0) for fragment in counts} | {
        (fragment, 1) for fragment in recurring
    }


def test_fit_satisfies_l1_optimality_conditions_and_scores_match_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "_FIRST_INTAKE", 20)
    rng = random.Random(2)
    grades = rng.choices(range(3), k=120)
    texts = [
        random_text(rng, 12, "abcd") + " zwib" * rng.choice([grade] * 4 + [1])
        for grade in grades
    ]
    docs = make_documents_df(spark, enumerate(texts))
    labels = spark.createDataFrame(
        [(n, 1, grade) for n, grade in enumerate(grades)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(docs, labels, tolerance=0.01)
    weights = dict(zip(product(model.fragments, (0, 1)), model.weights))
    cutpoints = np.r_[-np.inf, model.thresholds, np.inf]
    gradients = Counter()
    for row in score_toxicity(docs, model).collect():
        features, grade = expected_features(row.text), grades[row.doc_id]
        tail_probs = 1 / (
            1 + np.exp(cutpoints - sum(weights.get(feature, 0) for feature in features))
        )
        assert row.severity == pytest.approx(tail_probs[1:].sum())
        gradients.update(
            dict.fromkeys(features, tail_probs[grade] + tail_probs[grade + 1] - 1)
        )
    assert model.slope_left <= 0.01 and len(gradients) > 10 * len(model.fragments) > 200
    for feature, gradient in gradients.items():
        weight = weights.get(feature, 0)
        l1_penalty = (0.5, 0.75)[feature[1]]
        assert abs(gradient + l1_penalty * np.sign(weight)) <= 0.02 + l1_penalty * (
            weight == 0
        )


def test_probability_tie_resolves_to_lower_grade(spark):
    model = ToxicityModel(
        ["<zwib>"], np.array([1.5, 0.5]), np.array([0, 1]), np.array([2.0])
    )
    row = score_toxicity(make_documents_df(spark, [(1, "zwib zwib")]), model).first()
    assert (row.severity, row.grade, row.toxic) == (0.5, 0, False)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_documents()), "Toxic", "grade"
    )
    labels = [
        (None, 1, 1),
        (-5, 1, 0),
        (-3, 1, None),
        (-2, 1, 0),
        (-2, 1, 1),
        (-1, None, 1),
    ]
    result = score_toxicity(
        docs, fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert_keeps_clashing_columns(result)
    assert [row.severity for row in result.collect()] == pytest.approx(
        [0.75] * 12, abs=0.01
    )


@pytest.mark.parametrize("labels, grade", [([], 0), ([(1, 1, 3)], 3)])
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, labels, grade):
    docs = make_documents_df(spark, [(1, "zwib"), (2, None)])
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.severity for row in score_toxicity(docs, model).collect()] == [
        grade
    ] * 2
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_flags_unseen_insult_variants_but_not_single_occurrences(spark):
    rng = random.Random(1)

    def make_text(n_insults):
        return " ".join(
            [
                random_text(rng, 80),
                *(f"zwyx{random_text(rng, 1)}" for _ in range(n_insults)),
            ]
        )

    insult_counts = [rng.choice([0, 0, 1, 3]) for _ in range(500)]
    docs = make_documents_df(spark, enumerate(map(make_text, insult_counts)))
    labels = spark.createDataFrame(
        [(n, 1, int(insult_counts[n] > 1)) for n in range(400)], LABELS_SCHEMA
    )
    scored = score_toxicity(
        docs.filter("doc_id >= 400"), fit_toxicity_model(docs, labels)
    )
    assert all(row.toxic == (insult_counts[row.doc_id] > 1) for row in scored.collect())


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs, labels.filter("doc_id % 3 > 0"))
    # Exclude low-quality documents: some are labelled toxic although no insult remains in the text.
    ground_truth = labels.filter("doc_id % 3 = 0 AND quality = 1").selectExpr(
        "doc_id", "toxic AS truth"
    )
    scored = score_toxicity(docs.join(ground_truth, "doc_id"), model)
    positive_rates = dict(scored.groupBy("truth").avg("grade").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.01
    assert queries.toxicity_grades(spark, sample_dir).count() == 200
