"""Test point-in-time release features for leakage from held-out or future views."""

from dataclasses import dataclass

from reelrank.models.recommenders import Popularity
from reelrank.operators.release import ReleaseHistory
from tests.datasets import DAY, START
from tests.support import make_ratings_df, collect_sorted_rows, table


def test_as_of_features_exclude_future_views(spark):
    early_ts = START - DAY
    anchor_ts = START + 10 * DAY
    history_df = make_ratings_df(
        spark,
        [(1, film, ts) for film in (1, 2) for ts in (early_ts, early_ts, anchor_ts)],
    )
    releases = ReleaseHistory(
        history_df, table(spark, "film_years", [(1, 2019), (2, 20190), (3, 2018)])
    )
    expected = [
        (1, early_ts - 1, None, 0),
        (1, early_ts, None, 0),
        (1, anchor_ts - 1, None, 0),
        (1, anchor_ts, anchor_ts, 1),
        (1, anchor_ts + 91 * DAY - 1, anchor_ts, 1),
        (1, anchor_ts + 91 * DAY, anchor_ts, 0),
        (2, anchor_ts, early_ts, 0),
        (3, START + 90 * DAY - 1, None, 1),
        (3, START + 90 * DAY, None, 0),
    ]
    query_df = make_ratings_df(spark, [(9, film, ts) for film, ts, *_ in expected])
    assert collect_sorted_rows(releases.as_of(query_df).drop("user_id")) == expected


@dataclass(frozen=True)
class SpyModel(Popularity):
    """Popularity model that records its training inputs in the fitted output."""

    def fit(self, inputs):
        return {
            **super().fit(inputs),
            "train": inputs.train,
            "spans": inputs.recent_spans,
        }
