"""Tests that run jobs on small synthetic tables with hand-computed expected rows."""

import hashlib
from datetime import date

import pytest

from reelrank.queries import all_jobs
from tests.datasets import DAY, START, write_tables
from tests.support import assert_rows_equal

# START is 2019-01-01. Film 4 has no title, film 5 has no views, and user 3 has no timestamped views.
FEBRUARY_START = START + 31 * DAY
VIEW_LOG = [
    (1, 1, START - 1),
    (1, 2, START + 9),
    (1, 2, START + 9),
    (1, 3, START + 9),
    (2, 1, FEBRUARY_START - 1),
    (2, 2, FEBRUARY_START),
    (3, 1, None),
    (4, 4, FEBRUARY_START),
    (None, 3, START),
    (2, None, START),
]
SMALL_TABLES = {
    "train_ratings": VIEW_LOG,
    "film_titles": [(1, "One"), (2, "Two"), (3, "Three"), (5, "Five")],
    "film_years": [(1, 2019), (2, 2019), (3, 20190), (4, 2018), (5, None)],
    "film_genres": [
        *[(1, "Drama"), (1, "Drama"), (1, "War"), (2, "Drama"), (3, "War"), (3, None)],
        (5, "war"),
    ],
    "film_directors": [(1, "nm01"), (1, " nm1 "), (1, "nm2"), (2, "NM3"), (4, "nm4")],
    "film_writers": [(1, "nm0"), (3, None)],
    "heldout_ratings": [
        *[
            (1, 5, START + 9, "public"),
            (1, 5, START, "private"),
            (2, 3, START, "public"),
        ],
        *[(9, 1, START, "public"), (9, None, START, "private")],
    ],
    "model_rankings": [
        *[(1, "ease", 2, 5, 0.5), (1, "ease", 2, 5, 0.7), (1, "ease", 9, 5, 0.9)],
        *[(1, "ease", 2, 1, None), (1, "ease", 1, None, 1.0), (1, "ease", 21, 4, 0.1)],
        *[(9, "bpr", 20, 1, -1.0), (2, "s3rec", 1, 3, 2.0)],
    ],
}
DRAMA = "000000010000000000"
WAR = "000000000000000010"
NEITHER = "0" * 18
BOTH = "000000010000000010"


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    return write_tables(SMALL_TABLES, tmp_path_factory.mktemp("small"))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, write_tables(tables, tmp_path)
    )


def test_activity_filter_keeps_users_with_45_to_334_rows(run):
    ratings = [(n, 1, 0) for n in (44, 45, 334, 335) for _ in range(n)]
    ratings += [(44, 1, None), (334, None, 0)]
    expected = [(n, 1, 0, n) for n in (45, 334) for _ in range(n)]
    assert_rows_equal(run("filter_users_by_activity", train_ratings=ratings), expected)


def test_daily_activity_samples_ten_users_and_splits_days_at_midnight(run):
    ratings = [
        (user, 1, ts) for user in range(12) for ts in (START - 1, START, START, None)
    ]
    sampled_users = sorted(
        range(12), key=lambda user: hashlib.md5(f"42:{user}".encode()).digest()
    )[:10]
    daily_counts = [(date(2018, 12, 31), 1), (date(2019, 1, 1), 2)]
    expected = [
        (user, *daily_count) for user in sampled_users for daily_count in daily_counts
    ]
    assert_rows_equal(run("daily_user_activity", train_ratings=ratings), expected)


def test_ten_views_30_minutes_apart_form_a_bulk_session(run):
    ratings = [(1, film, 1_800 * film) for film in range(10)] + [(1, 0, 18_001)]
    ratings += [(2, film, 0) for film in range(9)] * 2
    genres = [(0, "Drama"), (0, "War"), (9, "War")]
    expected = [("bulk", "Drama", 1, 1 / 3), ("bulk", "War", 2, 2 / 3)]
    expected += [("sporadic", "Drama", 2, 0.5), ("sporadic", "War", 2, 0.5)]
    assert_rows_equal(
        run("bulk_genre_share", train_ratings=ratings, film_genres=genres), expected
    )


def test_remainder_views_are_assigned_to_earliest_periods(run):
    ratings = [(1, film, 0) for film in range(7)]
    genres = [(1, "War"), (2, "War"), (3, "War"), (4, "x")]
    expected = [(1, 1, "War", 1, 50.0), (1, 2, "War", 2, 100.0), (1, 3, "x", 1, 100.0)]
    assert_rows_equal(
        run("preference_evolution", train_ratings=ratings, film_genres=genres), expected
    )


def test_genre_distance_is_zero_for_identical_and_maximal_for_disjoint_audiences(run):
    ratings = [(1, 1, 0), (1, 9, 0), (1, 9, 0), (2, 2, 0)]
    max_distance = (1 / 9 + 1) ** 0.5
    expected = [("a", "b", 0.0, 1), ("b", "a", 0.0, 1), ("c", "a", max_distance, 1)]
    expected += [
        ("a", "c", max_distance, 2),
        ("b", "c", max_distance, 2),
        ("c", "b", max_distance, 2),
    ]
    genres = [(1, "a"), (1, "b"), (2, "c")]
    assert_rows_equal(
        run("genre_distances", train_ratings=ratings, film_genres=genres), expected
    )
