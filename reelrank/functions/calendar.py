"""UTC calendar arithmetic on Unix seconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.numbers import floor_div

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

PERIODS = ("year", "quarter", "month", "week")

# Release years outside this range are treated as data errors.
MIN_RELEASE_YEAR = 1678
MAX_RELEASE_YEAR = 2261

# Spark stores timestamps as 64-bit microsecond counts and dates as 32-bit day counts.
_MAX_SECONDS = (2**63 - 1) // 1_000_000
_MAX_YEAR = 5_800_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(floor_div(ts, SECONDS_PER_DAY).try_cast("int"))


def period_start(ts: Column, period: str) -> Column:
    """Return the first day of the calendar period containing `ts`."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    return F.trunc(utc_date(ts), period)


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def epoch_to_timestamp(ts: Column) -> Column:
    """Convert Unix seconds to a UTC `timestamp_ntz`, or null on overflow."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.when(
        ts.between(-_MAX_SECONDS, _MAX_SECONDS), F.timestamp_add("SECOND", ts, epoch)
    )


def date_to_unix_seconds(date: Column) -> Column:
    """Return the Unix seconds at 00:00 UTC on `date`."""
    return F.unix_date(date).cast("bigint") * SECONDS_PER_DAY


def year_start_seconds(year: Column) -> Column:
    """Return the Unix seconds at the start of `year`, or null if it overflows the date type.

    `year` does not have to be a valid release year.
    """
    bounded_year = F.when(year.between(-_MAX_YEAR, _MAX_YEAR), year.cast("int"))
    return date_to_unix_seconds(F.make_date(bounded_year, F.lit(1), F.lit(1)))


def valid_release_year(year: Column) -> Column:
    """Return `year`, or null if it is outside the valid release year range."""
    return F.when(year.between(MIN_RELEASE_YEAR, MAX_RELEASE_YEAR), year)


def year_start(year: Column) -> Column:
    """Return 1 January of `year`, or null if it is not a valid release year."""
    return F.make_date(valid_release_year(year), F.lit(1), F.lit(1))


def year_end(year: Column) -> Column:
    """Return 31 December of `year`, or null if it is not a valid release year."""
    return F.make_date(valid_release_year(year), F.lit(12), F.lit(31))


def year_diff(ts: Column, year: Column) -> Column:
    """Return the calendar years from a valid release `year` to `ts`; negative if `ts` is earlier."""
    return utc_year(ts) - valid_release_year(year)


def elapsed_days(end_ts: Column, start_ts: Column) -> Column:
    """Return the number of 24-hour periods between two Unix timestamps, rounded down.

    For example, an `end_ts` one second before `start_ts` returns -1.
    """
    return floor_div(F.try_subtract(end_ts, start_ts), SECONDS_PER_DAY)
