"""Test column functions on edge cases. All credits, titles and lines are synthetic."""

import csv
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelrank.functions import calendar, text
from reelrank.functions.numbers import floor_div, is_finite


def apply(spark, function, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_results(spark, function, data_type, cases):
    assert apply(spark, function, data_type, cases) == list(cases.values())


def test_floor_div_is_exact_at_int64_bounds(spark):
    values = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert_function_results(
        spark, lambda value: floor_div(value, 7), "bigint", {v: v // 7 for v in values}
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    cases = {
        0.0: True,
        -1e308: True,
        float("nan"): False,
        float("-inf"): False,
        None: None,
    }
    assert_function_results(spark, is_finite, "double", cases)


def test_dates_are_utc_and_round_down(spark):
    cases = {-1: date(1969, 12, 31), 86_399: date(1970, 1, 1), 2**62: None, None: None}
    assert_function_results(spark, calendar.utc_date, "bigint", cases)


def test_timestamps_are_timezone_naive(spark):
    cases = {
        -1: datetime(1969, 12, 31, 23, 59, 59),
        2**32: datetime(2106, 2, 7, 6, 28, 16),
    }
    assert_function_results(
        spark, calendar.epoch_to_timestamp, "bigint", cases | {2**62: None}
    )


def test_elapsed_days_floors_to_24_hour_periods(spark):
    cases = {99: -1, 100: 0, 86_499: 0, 86_500: 1}
    assert_function_results(
        spark, lambda ts: calendar.elapsed_days(ts, F.lit(100)), "bigint", cases
    )


def test_out_of_range_years_return_null(spark):
    assert_function_results(
        spark, calendar.year_start, "int", {1677: None, 1678: date(1678, 1, 1), 0: None}
    )
    assert_function_results(
        spark,
        calendar.year_end,
        "int",
        {2261: date(2261, 12, 31), 2262: None, 2**31 - 1: None},
    )


def test_parse_person_id(spark):
    valid = {"nm0000123": 123, " nm 5 ": 5, "1nm2": 12, "nm" + "9" * 18: 10**18 - 1}
    invalid = [
        "NM1",
        "nm",
        "",
        None,
        "nm1\n",
        "nm\t1",
        "nm-1",
        "nm٣",
        "nnmm1",
        "nm" + "0" * 19,
    ]
    assert_function_results(
        spark, text.parse_person_id, "string", valid | dict.fromkeys(invalid)
    )


def test_strict_parse_person_id_raises_on_invalid_input(spark):
    def parse_strict(credit):
        return text.parse_person_id(credit, strict=True)

    assert apply(spark, parse_strict, "string", ["nm7"]) == [7]
    with pytest.raises(SparkRuntimeException, match="bad person id: NM7"):
        apply(spark, parse_strict, "string", ["NM7"])


def test_year_in_title_extracts_last_parenthesized_year(spark):
    cases = {
        "Abc (2007-2009)": 2007,
        "2201: Abc (1400 Def) (2004)": 2004,
        "Abc (1999) (20001)": 1999,
        "Abc\n(2019": 2019,
        "Abc 1999": None,
        "Abc (٢٠٠٤)": None,
    }
    assert_function_results(spark, text.year_in_title, "string", cases)


@pytest.mark.parametrize("separator", [",", "\t"])
def test_split_fields_matches_csv_module_on_all_short_lines(spark, separator):
    def parse_fields(line):
        return F.transform(text.split_fields(line, separator), text.unquote)

    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in product(f'a "{separator}', repeat=n)
    ]
    expected = [next(csv.reader([line], delimiter=separator)) for line in lines]
    assert apply(spark, parse_fields, "string", lines) == expected
