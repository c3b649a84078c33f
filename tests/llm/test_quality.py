import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries
from reelrank.llm.quality import (
    SEVERITY_STEPS,
    max_allowed_rejections,
    apply_thresholds,
    calibrate_thresholds,
    add_quality_signals,
)
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_keeps_clashing_columns,
    assert_no_python_udfs,
    make_documents_df,
    reference_random_fraction,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_matches_sql

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * len(repeat_positions) > 20 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        failed,
    ]


def test_signals_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "b\r\n", "\n", "<é> "]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(80)]
    boundary_texts = [
        f"a b c d e {random_text(rng, length)} a b c d e" for length in (39, 40)
    ] + ["a " * 6]
    rows = [*make_edge_case_documents(), *enumerate(texts + boundary_texts)]
    actual = add_quality_signals(make_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [row[name] for name in BASE_SIGNAL_COLUMNS] == expected_base_signals(
            row.text
        )


def test_max_allowed_rejections_matches_exact_binomial_test(spark):
    def critical_value(n, rate=Fraction(1, 20)):
        pmf = (
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
            for k in range(n // 10 + 1)
        )
        return sum(cdf <= Fraction(1, 40) for cdf in accumulate(pmf)) - 1

    sample_sizes = [0, 1, 71, 72, 109, 110, 1_000, 3_000]
    df = spark.createDataFrame([(size,) for size in sample_sizes], "n long")
    actual = df.select(max_allowed_rejections(F.col("n"), 0.05, 0.025)).collect()
    assert [row[0] for row in actual] == [critical_value(size) for size in sample_sizes]


def make_labelled_corpus(seed, sizes_by_lang):
    """Build rows and labels where junk is symbol-heavy, as are many good 'code' documents."""
    rng, rows, labels = random.Random(seed), [], []
    for lang, size in sizes_by_lang.items():
        for _ in range(size):
            is_good = rng.random() < 0.6
            n_symbols = (
                rng.randrange(90 if lang == "code" else 3)
                if is_good
                else rng.randrange(40, 150)
            )
            labels.append((len(rows), int(is_good), 0))
            rows.append((len(rows), f"{random_text(rng, 30)} {'#' * n_symbols}", lang))
    return rows, labels


@pytest.fixture(scope="module")
def thresholds(spark):
    rows, labels = make_labelled_corpus(
        0, {"en": 6_000, "code": 900, "rare": 110, None: 110}
    )
    return calibrate_thresholds(
        make_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_false_rejection_rate_is_bounded_per_stratum_on_unseen_documents(
    spark, thresholds
):
    rows, labels = make_labelled_corpus(
        1, {"code": 20_000, "en": 1_000, "unseen": 1_000, None: 1_000}
    )
    kept_by_id = dict(
        apply_thresholds(make_documents_df(spark, rows), thresholds)[
            "doc_id", "kept"
        ].collect()
    )

    def rejection_rate(lang, quality):
        ids = [
            row[0]
            for row, label in zip(rows, labels)
            if (row[2], label[1]) == (lang, quality)
        ]
        return sum(not kept_by_id[doc_id] for doc_id in ids) / len(ids)

    assert 0 < rejection_rate("code", 1) <= 0.05 and rejection_rate("code", 0) > 0.4
    for lang in ("en", "unseen", None):
        assert rejection_rate(lang, 1) == 0 and rejection_rate(lang, 0) > 0.95


def test_filter_decisions_match_brute_force_slack_search(spark, thresholds):
    def passes_filter(text, slack):
        symbol_ratio, cutoffs = (
            text.count("#") / len("".join(words(text))),
            thresholds.cutoffs.values(),
        )
        return all(
            (symbol_ratio - cutoff) / (1 - cutoff) * SEVERITY_STEPS <= slack
            for cutoff in cutoffs
        )

    def passes_binomial_test(texts, slack):
        n = len(texts)
        n_rejected = sum(not passes_filter(text, slack) for text in texts)
        p_value = sum(
            math.comb(n, k) * Fraction(19 ** (n - k), 20**n)
            for k in range(n_rejected + 1)
        )
        return p_value <= Fraction(1, 10) / 4

    assert set(thresholds.cutoffs) == {"symbols", "non_letters"}
    rows, labels = make_labelled_corpus(
        0, {"en": 6_000, "code": 900, "rare": 110, None: 110}
    )
    holdout = [
        row
        for row, label in zip(rows, labels)
        if label[1] and reference_random_fraction(0, row[1]) < 0.75
    ]
    slacks = {}
    for pool in (["en"], ["code"], ["rare", None]):
        texts = [text for _, text, lang in holdout if lang in pool]
        slacks |= dict.fromkeys(
            pool,
            next(
                s for s in range(SEVERITY_STEPS + 1) if passes_binomial_test(texts, s)
            ),
        )
    decisions = apply_thresholds(make_documents_df(spark, rows), thresholds)[
        "doc_id", "kept"
    ].collect()
    assert dict(decisions) == {
        doc_id: passes_filter(text, slacks[lang]) for doc_id, text, lang in rows
    }


def test_pools_small_strata_and_relaxes_thresholds_for_symbol_heavy_stratum(thresholds):
    strata = {
        row.stratum and row.stratum.value: row for row in thresholds.strata.collect()
    }
    assert set(strata) == {"en", "code", None}
    assert (
        strata["en"].slack
        == strata[None].slack
        == 0
        < strata["code"].slack
        < SEVERITY_STEPS
    )
    assert all(
        0 <= stratum.n_rejected <= stratum.n_allowed for stratum in strata.values()
    )


@pytest.mark.parametrize("n_labels", [0, 60])
def test_falls_back_to_base_rules_with_too_few_distinct_labelled_documents(
    spark, n_labels
):
    rows, labels = make_labelled_corpus(2, {"en": 200})
    docs = make_documents_df(spark, rows * 5)
    fallback_thresholds = calibrate_thresholds(
        docs, spark.createDataFrame(labels[:n_labels] * 5, LABELS_SCHEMA)
    )
    assert [
        row.kept for row in apply_thresholds(docs, fallback_thresholds).collect()
    ] == [True] * 1_000


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_documents()), "Kept", "good", "n_words"
    )
    labels = spark.createDataFrame(
        [(None, 1, 0), (-2, None, 0), (-3, 1, None), (-3, 0, 0)], LABELS_SCHEMA
    )
    result = apply_thresholds(docs, calibrate_thresholds(docs, labels))
    assert_keeps_clashing_columns(result)
    matches = [row.kept == (len(words(row.text)) >= 10) for row in result.collect()]
    assert matches == [True] * len(make_edge_case_documents())


def test_empty_input_returns_no_rows(spark, thresholds):
    assert apply_thresholds(make_documents_df(spark, []), thresholds).collect() == []


def test_quality_rules_job_uses_no_python_udfs(spark, sample_dir):
    assert_no_python_udfs(lambda: queries.quality_rules(spark, sample_dir), spark)


def test_quality_rules_job_matches_reference_sql(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir)
    assert_matches_sql(
        result.drop("kept"), queries.BASE_QUALITY_SIGNALS_SQL, sample_dir
    )
    assert result.filter("kept AND base_failed").isEmpty()
