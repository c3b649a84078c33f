"""Estimate film release times from first views and derive time features from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.calendar import (
    SECONDS_PER_DAY,
    elapsed_days,
    epoch_to_timestamp,
    date_to_unix_seconds,
    year_start_seconds,
    valid_release_year,
    year_diff,
    year_end,
    year_start,
)
from reelrank.operators.catalogue import join_attributes
from reelrank.operators.interactions import VIEW_KEY, all_not_null
from reelrank.operators.skew import salted_join
from reelrank.session import materialize

# A film counts as a recent release for this many days.
RECENT_DAYS = 90
RECENT_FLAG = "recent_release"

# The two half-open intervals, in Unix seconds, in which a film is recent under the calendar rule.
RECENT_SPANS = (("recent_from", "recent_until"), ("again_from", "again_until"))
SPAN_BOUND_COLUMNS = [name for span in RECENT_SPANS for name in span]


def lookup_item_attributes(log: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join `attributes` (one row per film) to the log, broadcasting them if small."""
    return salted_join(log, materialize(attributes), "item_id", how="left")


def first_rating_times(log: DataFrame) -> DataFrame:
    """Return each watched film's earliest timestamp across all users as `first_ts`."""
    return (
        log.filter(all_not_null("item_id", "ts"))
        .groupBy("item_id")
        .agg(F.min("ts").alias("first_ts"))
    )


def after_first_interaction(log: DataFrame) -> DataFrame:
    """Keep the rows strictly later than their film's first view."""
    joined = lookup_item_attributes(log, first_rating_times(log))
    return joined.filter(F.col("ts") > F.col("first_ts")).select(log.columns)


def film_rating_times(log: DataFrame) -> DataFrame:
    """Return `first_ts`, the next distinct `second_ts`, `later_rows` and `last_ts` per film."""
    later_ts = F.when(F.col("ts") > F.col("first_ts"), F.col("ts"))
    return (
        lookup_item_attributes(
            log.filter(all_not_null("item_id", "ts")), first_rating_times(log)
        )
        .groupBy("item_id", "first_ts")
        .agg(
            F.min(later_ts).alias("second_ts"),
            F.count(later_ts).alias("later_rows"),
            F.max("ts").alias("last_ts"),
        )
    )


def attach_rating_times(films: DataFrame, log: DataFrame) -> DataFrame:
    """Join `film_rating_times` to `films`. Unwatched films get null times and 0 `later_rows`."""
    return join_attributes(films, film_rating_times(log).drop("last_ts")).fillna(
        {"later_rows": 0}
    )


def release_anchor(films: DataFrame, log: DataFrame) -> DataFrame:
    """Estimate the release time `anchor_ts` for each (item_id, release_year) row.

    The anchor is the first view. If that precedes the release year, `replaced` is set and the
    second distinct timestamp is used instead, even if it is null or also too early.
    """
    is_too_early = F.coalesce(
        year_diff(F.col("first_ts"), F.col("release_year")) < 0, F.lit(False)
    )
    release_years = films.select(
        "item_id", valid_release_year(F.col("release_year")).alias("release_year")
    )
    return attach_rating_times(release_years, log).withColumns(
        {
            "replaced": is_too_early,
            "anchor_ts": F.when(is_too_early, F.col("second_ts")).otherwise(
                F.col("first_ts")
            ),
        }
    )


def flag_recent_release(log: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Flag each row that lies within `days` of its film's first view."""
    days_since_first = elapsed_days(F.col("ts"), F.col("first_ts"))
    return lookup_item_attributes(log, first_rating_times(log)).select(
        *VIEW_KEY,
        days_since_first.alias("days_since_first"),
        F.when(days_since_first <= days, 1).otherwise(0).alias(RECENT_FLAG),
    )


def _anchored_spans(
    log: DataFrame, years: DataFrame, days: int, year_gap: int
) -> DataFrame:
    """Return item_id, anchor_ts and `SPAN_BOUND_COLUMNS` for every film in `log` or `years`."""
    # Each task keeps only a film's two earliest timestamps, so a single pass finds both.
    ts_rank = F.dense_rank().over(Window.partitionBy("item_id").orderBy("ts"))
    valid_views = log.select("item_id", "ts").filter(all_not_null("item_id", "ts"))
    earliest_views = (
        valid_views.withColumn("turn", ts_rank).filter("turn <= 2").groupBy("item_id")
    )
    earliest_times = earliest_views.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("next_ts")
    )

    year = F.col("release_year").cast("bigint")
    recent_seconds = F.lit((days + 1) * SECONDS_PER_DAY)
    is_too_early = F.col("first_ts") < year_start_seconds(year)
    anchor = F.when(is_too_early, F.nullif("next_ts", "first_ts")).otherwise(
        F.col("first_ts")
    )
    recent_end = F.try_add(anchor, recent_seconds)
    bounds = [
        year_start_seconds(year),
        F.when(
            recent_end.isNotNull(), F.least(recent_end, year_start_seconds(year + 1))
        ),
        year_start_seconds(year + year_gap),
        F.least(
            year_start_seconds(year + 1) - SECONDS_PER_DAY + recent_seconds,
            year_start_seconds(year + year_gap + 1),
        ),
    ]
    films = years.join(earliest_times, "item_id", "full")
    return films.select("item_id", anchor, *bounds).toDF(
        "item_id", "anchor_ts", *SPAN_BOUND_COLUMNS
    )


def recent_spans(
    log: DataFrame, years: DataFrame, days: int = RECENT_DAYS, year_gap: int = 1
) -> DataFrame:
    """Return item_id and the `RECENT_SPANS` intervals in which each film is a recent release.

    In its release year (which is not validated), a film is recent until `days` after the anchor.
    In the year `year_gap` years later, it is recent until `days` after the release year's last
    day. Films without a release year are never recent.
    """
    return _anchored_spans(log, years, days, year_gap).drop("anchor_ts")


class ReleaseHistory:
    """Point-in-time release features computed from `known_views`.

    An as-of join would have to sort each film's views. The features depend only on the anchor,
    which is unknown before its own timestamp, so each film's history reduces to a single row.
    That row is joined on item_id and compared with each input row's timestamp.
    """

    def __init__(
        self, known_views: DataFrame, years: DataFrame, days: int = RECENT_DAYS
    ):
        release_years = years.select(
            "item_id", valid_release_year(F.col("release_year")).alias("release_year")
        )
        recent_start = F.when(
            F.isnotnull("recent_from"), F.greatest("recent_from", "anchor_ts")
        )
        film_spans = _anchored_spans(known_views, release_years, days, year_gap=1)
        self._films = materialize(film_spans.withColumn("recent_from", recent_start))

    def spans(self) -> DataFrame:
        """Return `recent_spans` for valid years, with `recent_from` no earlier than the anchor."""
        return self._films.drop("anchor_ts")

    def as_of(self, df: DataFrame) -> DataFrame:
        """Add `anchor_ts` and the recent-release flag, using only views up to each row's `ts`."""
        ts, anchor = F.col("ts"), F.col("anchor_ts")
        joined = salted_join(df, self._films, "item_id", how="left")
        features = {
            "anchor_ts": F.when(anchor <= ts, anchor),
            RECENT_FLAG: is_recent(ts),
        }
        return joined.withColumns(features).drop(*SPAN_BOUND_COLUMNS)


def is_recent(ts: Column) -> Column:
    """Return 1 if `ts` is in one of the row's `RECENT_SPANS`, else 0. Nulls never match."""
    span_matches = [
        F.when((ts >= F.col(start)) & (ts < F.col(end)), 1)
        for start, end in RECENT_SPANS
    ]
    return F.coalesce(*span_matches, F.lit(0))


def flag_recent_release_calendar(
    log: DataFrame, years: DataFrame, days: int = RECENT_DAYS, year_gap: int = 1
) -> DataFrame:
    """Flag each row whose timestamp falls within its film's `recent_spans`."""
    joined = lookup_item_attributes(log, recent_spans(log, years, days, year_gap))
    return joined.select(*VIEW_KEY, is_recent(F.col("ts")).alias(RECENT_FLAG))


def time_features(log: DataFrame, years: DataFrame) -> DataFrame:
    """Return each view with a `rated_at` timestamp and its offsets from the film's release year."""
    ts, year = F.col("ts"), F.col("release_year")
    year_bounds = years.select(
        "item_id",
        valid_release_year(year).alias("release_year"),
        year_start(year).alias("year_start"),
        year_end(year).alias("year_end"),
    )
    return salted_join(log, year_bounds, "item_id", how="left").select(
        *VIEW_KEY,
        epoch_to_timestamp(ts).alias("rated_at"),
        "release_year",
        "year_start",
        "year_end",
        year_diff(ts, year).alias("year_diff"),
        elapsed_days(ts, date_to_unix_seconds(F.col("year_end"))).alias(
            "days_after_year_end"
        ),
    )
