"""Test sampled training examples for correct distributions, leakage and determinism."""

from collections import Counter
from math import sqrt

import pytest

from reelrank.operators import negatives
from reelrank.operators.sequences import (
    latest_sequences,
    masked_sequences,
    pad_sequences,
)
from reelrank.queries import catalogue, examples
from tests.support import (
    view_histories_by_user,
    make_ratings_df,
    collect_sorted_rows,
    seen_films_by_user,
)


@pytest.mark.parametrize(
    "sample, mass",
    [
        (negatives.sample_negatives_uniform, lambda n_viewers: 1),
        (negatives.sample_negatives_popularity, lambda n_viewers: n_viewers),
    ],
)
def test_negative_samples_match_expected_distribution(spark, awkward, sample, mass):
    rows, n_negatives = awkward["train_ratings"], 100
    seen = seen_films_by_user(rows)
    weights = {
        f: mass(n)
        for f, n in Counter(f for films in seen.values() for f in films).items()
    }
    assert any(films == set(weights) for films in seen.values())
    expected, keys = Counter(), []
    for user, films in sorted(seen.items()):
        unseen = {film: weight for film, weight in weights.items() if film not in films}
        for film, weight in unseen.items():
            expected[film] += n_negatives * len(films) * weight / sum(unseen.values())
        keys += [
            (user, f, n)
            for f in sorted(films)
            for n in range(1, n_negatives + 1)
            if unseen
        ]

    sampled_rows = collect_sorted_rows(
        sample(make_ratings_df(spark, rows), n_negatives)
    )
    assert [row[:3] for row in sampled_rows] == keys
    assert not any(film in seen[user] for user, _, _, film in sampled_rows)
    counts = Counter(row[3] for row in sampled_rows)
    assert all(
        abs(counts[film] - mean) <= 4 * sqrt(mean) for film, mean in expected.items()
    )
    assert (
        collect_sorted_rows(
            sample(make_ratings_df(spark, reversed(rows)).repartition(3), n_negatives)
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(sample(make_ratings_df(spark, rows), n_negatives, seed=1))
        != sampled_rows
    )


def test_single_unseen_film_is_always_sampled(spark):
    ratings_df = make_ratings_df(
        spark, [(1, film, 0) for film in range(500) if film != 250] + [(2, 250, 0)]
    )
    negatives_df = negatives.sample_negatives_uniform(ratings_df).filter("user_id = 1")
    assert Counter(row.negative_id for row in negatives_df.collect()) == {250: 499}


def test_labelled_row_features_match_film_profiles(spark, awkward, awkward_dir):
    seen = seen_films_by_user(awkward["train_ratings"])
    all_films = set().union(*seen.values())
    profiles = {
        row[0]: row[2:]
        for row in collect_sorted_rows(catalogue.film_profiles(spark, awkward_dir))
    }
    rows = collect_sorted_rows(examples.labelled_feature_rows(spark, awkward_dir))
    assert [row[:3] for row in rows] == sorted(
        (user, film, label)
        for user, films in seen.items()
        for film in films
        for label in ([1] if films == all_films else [0, 1])
    )
    for user, positive, label, film, *features in rows:
        assert film == positive if label else film in all_films - seen[user]
        assert None not in features[1:]
        assert film not in profiles or tuple(features) == profiles[film]


def test_labels_restore_masked_sequences(spark, awkward, awkward_dir):
    views = view_histories_by_user(awkward["train_ratings"])
    rows = collect_sorted_rows(examples.masked_sequences(spark, awkward_dir))
    assert [row[0] for row in rows] == sorted(views)
    for user, films, masked, positions, labels in rows:
        assert films == [film for _, film in views[user][-50:]]
        assert positions == [
            position for position, film in enumerate(masked, 1) if film is None
        ]
        label_iter = iter(labels)
        assert [next(label_iter) if film is None else film for film in masked] == films


def test_positions_are_masked_uniformly(spark):
    sequences_df = spark.range(5_000).selectExpr(
        "id AS user_id", "array_repeat(0L, 6) AS item_ids"
    )
    rows = collect_sorted_rows(masked_sequences(sequences_df))
    mask_counts = Counter(position for row in rows for position in row[3])
    assert all(
        abs(mask_counts[position] - 1_000) <= 2 * sqrt(5_000)
        for position in range(1, 7)
    )
    assert collect_sorted_rows(masked_sequences(sequences_df.repartition(3))) == rows


def test_padding_is_distinct_from_film_id_zero(spark):
    sequences_df = latest_sequences(
        make_ratings_df(spark, [(1, 0, 5), (2, 7, 1), (2, 8, 2), (2, 9, 3)]), 2
    )
    assert collect_sorted_rows(pad_sequences(sequences_df, 2)) == [
        (1, [0, None], 1, 5),
        (2, [8, 9], 2, 3),
    ]


@pytest.mark.parametrize(
    "job",
    [
        examples.masked_sequences,
        examples.sample_negatives_uniform,
        examples.sample_negatives_popularity,
        examples.labelled_feature_rows,
    ],
)
def test_empty_input_returns_no_examples(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []
