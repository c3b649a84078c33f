"""Test report options, and validate sketches and clusters against exact results."""

import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pytest

from reelrank.analytics.activity import user_activity_histogram
from reelrank.analytics.films import estimate_audience, item_bursts
from reelrank.analytics.genres import genre_trends
from reelrank.queries import behaviour, genres
from tests.datasets import DAY, START, write_tables
from tests.support import make_ratings_df, collect_sorted_rows, table


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Return a data directory with too many users for exact sketches, and its rows by period."""
    rng = random.Random(5)
    ratings = [
        (user, int(rng.paretovariate(1)) % 30, START + rng.randrange(700 * DAY))
        for user in range(30_000)
        for _ in range(min(int(rng.paretovariate(1.5)), 200))
    ]
    views_by_period = defaultdict(list)
    for user, film, ts in ratings:
        for period in ("all", str(datetime.fromtimestamp(ts, UTC).year)):
            views_by_period[period].append((user, film))
    ratings += [(None, 1, START), (1, None, START), (1, 1, None)]
    return (
        write_tables({"train_ratings": ratings}, tmp_path_factory.mktemp("crowd")),
        views_by_period,
    )


def test_reports_support_custom_bin_widths_and_periods(spark):
    months = [0, 3, 6, 9, 10, 11, 11, 11]
    ratings_df = make_ratings_df(
        spark, [(n // 3, 1, START + 31 * month * DAY) for n, month in enumerate(months)]
    )
    assert collect_sorted_rows(user_activity_histogram(ratings_df, bin_width=3)) == [
        (0, 1, 1 / 3),
        (3, 2, 1.0),
    ]
    trends_df = genre_trends(
        ratings_df, table(spark, "film_genres", [(1, "War")]), "quarter"
    )
    assert [(row[0].month, row[2]) for row in collect_sorted_rows(trends_df)] == [
        (1, 1),
        (4, 1),
        (7, 1),
        (10, 5),
    ]
    assert collect_sorted_rows(item_bursts(ratings_df, "quarter", 1.5)) == [
        (1, date(2019, 10, 1), 2, 1.25, 1.6)
    ]
    with pytest.raises(ValueError, match="fortnight"):
        item_bursts(ratings_df, "fortnight")


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, crowd):
    data_dir, views_by_period = crowd
    rows = collect_sorted_rows(behaviour.approx_activity_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (p, top) for p in sorted(views_by_period) for top in (10, 20, 30)
    ]
    for period, top_percent, n_users, cutoff in rows:
        activity = np.array(
            list(Counter(user for user, _ in views_by_period[period]).values())
        )
        quantile = 1 - top_percent / 100
        assert n_users == len(activity) and cutoff in activity
        assert (
            (activity < cutoff).mean() - 0.001
            <= quantile
            <= (activity <= cutoff).mean() + 0.001
        )


def test_audience_estimates_are_accurate_and_match_stored_sketches(spark, crowd, out):
    data_dir, views_by_period = crowd
    viewers = defaultdict(list)
    for period, views in views_by_period.items():
        for user, film in views:
            viewers[film, period].append(user)
    rows = collect_sorted_rows(behaviour.approx_film_audience(spark, data_dir, out))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(users)) for key, users in viewers.items()
    )
    for film, period, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(viewers[film, period])), rel=0.04, abs=1
        )
    sketches_df = spark.read.parquet(f"{out}/sketches")
    assert max(len(row.users) for row in sketches_df.collect()) < 9_000
    single_year_df = estimate_audience(sketches_df.where("year = 2019")).where(
        "period = 'all'"
    )
    assert [row[2] for row in collect_sorted_rows(single_year_df)] == [
        row[2] for row in rows if row[1] == "2019"
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_users_are_assigned_to_nearest_centroid(spark, request, out, tables):
    data_dir = request.getfixturevalue(tables)
    shares = genres.user_genre_preference(spark, data_dir).toPandas()
    vectors = shares.pivot(index="user_id", columns="genre", values="share").fillna(0)
    rows = collect_sorted_rows(genres.user_taste_clusters(spark, data_dir, out))
    users, clusters, distances = map(np.array, zip(*rows))
    assert list(users) == list(vectors.index) and list(dict.fromkeys(clusters)) == [
        0,
        1,
        2,
    ]

    centroids = vectors.groupby(clusters).mean().to_numpy()
    squared_distances = np.square(vectors.to_numpy()[:, None] - centroids).sum(axis=2)
    np.testing.assert_allclose(distances, squared_distances.min(axis=1), atol=1e-9)
    assert distances.sum() < 0.85 * np.square(vectors - vectors.mean()).to_numpy().sum()
    profiles = spark.read.parquet(f"{out}/profiles").orderBy("cluster_id").collect()
    assert [row.n_users for row in profiles] == list(np.bincount(clusters))
    np.testing.assert_allclose([row.mean_shares for row in profiles], centroids)


def test_cluster_count_is_capped_by_distinct_preference_vectors(spark, tmp_path):
    tables = {
        "train_ratings": [(user, 1, 0) for user in range(1, 50)]
        + [(0, 2, 0), (99, 3, 0)],
        "film_genres": [(1, "Drama"), (2, "War")],
    }
    rows = collect_sorted_rows(
        genres.user_taste_clusters(spark, write_tables(tables, tmp_path))
    )
    assert rows == [(user, min(user, 1), 0.0) for user in range(50)]


@pytest.mark.parametrize(
    "job",
    [
        behaviour.approx_activity_percentiles,
        behaviour.approx_film_audience,
        genres.user_taste_clusters,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []
