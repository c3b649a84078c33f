import random
from fractions import Fraction
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries
from reelrank.llm.audit import ShapleyFit, audit_filters
from tests.llm.support import (
    LABELS_SCHEMA,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize("players", [1, 2, 3, 5, 6])
def test_shapley_fit_matches_mean_marginal_contribution(players):
    payoffs = [0, *random.Random(players).sample(range(10**18), 2**players - 1)]
    orders = list(permutations(range(players)))
    totals = [0] * players
    for order in orders:
        coalition = 0
        for player in order:
            totals[player] += payoffs[coalition | 1 << player] - payoffs[coalition]
            coalition |= 1 << player
    assert ShapleyFit(players).values(payoffs) == [
        Fraction(x, len(orders)) for x in totals
    ]


def test_audit_matches_hand_computed_example(spark):
    docs = make_documents_df(
        spark, [(1, "x"), (2, "x"), (3, "a b"), (4, "a b"), (5, "c d"), (6, "y")]
    )
    labels = spark.createDataFrame([(2, 1, 0), (4, 0, 1), (5, 1, 1)], LABELS_SCHEMA)
    clashing_df = with_clashing_columns(
        docs, "words", "part", "failures", "digest", "good"
    )
    assert collect_sorted_rows(
        audit_filters(clashing_df, labels, {"S": F.size("words") < 2}, "X")
    ) == [
        ("web", "SX", 1, 3, 3, 0, 2, 1, 0, 5),
        ("web", "SX", 2, 2, 1, 1, 1, 0, 1, 3),
        ("web", "XS", 1, 4, 2, 0, 1, 1, 1, 3),
        ("web", "XS", 2, 2, 2, 1, 2, 0, 0, 5),
    ]


def make_rule_failure_texts():
    """Build synthetic documents that fail each combination of rules, plus threshold boundary cases."""
    rng, texts = random.Random(0), []
    for is_short, is_repetitive, is_uppercase, has_symbol in product(
        [False, True], repeat=4
    ):
        text = random_text(rng, 10 if is_short else 60) + " & co" * has_symbol
        text = f"{text} {text}" if is_repetitive else text
        texts += [text.upper() if is_uppercase else text] * rng.randint(1, 3)
    texts += [
        random_text(rng, 49),
        random_text(rng, 50),
        "A" + "😀" * 19,
        "A" + "é" * 18,
    ]
    texts += [
        " ".join(f"w{min(n, n_distinct)}" for n in range(1, 101))
        for n_distinct in (64, 65)
    ]
    return [
        (n, text, "en", rng.choice(["web", "", None, "é"]))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "rows", [[], make_rule_failure_texts() + make_edge_case_documents()], ids=len
)
def test_edge_case_and_empty_tables_match_sql(spark, tmp_path, rows):
    labels = [(n // 2, n % 3 or None, n % 5) for n in range(-6, 60)] + [(None, 1, 1)]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result_df = queries.filter_audit(spark, str(tmp_path))
    assert_matches_sql(result_df, queries.FILTER_AUDIT_SQL, str(tmp_path))


def test_filter_audit_job_matches_sql(spark, sample_dir):
    result_df = queries.filter_audit(spark, sample_dir)
    assert_matches_sql(result_df, queries.FILTER_AUDIT_SQL, sample_dir)


@pytest.mark.parametrize("names", [["AB"], ["E"], "ABCDFGH"])
def test_rejects_invalid_filter_names_and_too_many_filters(spark, names):
    with pytest.raises(ValueError, match="letter"):
        audit_filters(None, None, dict.fromkeys(names, F.lit(True)), "E")
