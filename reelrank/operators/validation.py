"""Row-level data quality checks on the interaction log and the film tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.calendar import valid_release_year, year_diff
from reelrank.functions.text import parse_person_id
from reelrank.operators.catalogue import CREDIT_TABLES, join_attributes
from reelrank.operators.interactions import all_not_null
from reelrank.sources.tables import Tables

VALIDATED_TABLES = (
    "train_ratings",
    "film_years",
    "film_directors",
    "film_writers",
    "film_genres",
)


def _build_checks(table_name: str, columns: list[str]) -> dict[str, Column]:
    """Map each check name to an expression counting a distinct row's failing `copies`."""
    failure_conditions = {
        "null_value": ~all_not_null(*columns),
        "unknown_film": all_not_null("item_id") & ~all_not_null("title"),
    }
    if table_name == "train_ratings":
        failure_conditions["before_release"] = (
            year_diff(F.col("ts"), F.col("film_year")) < 0
        )
    if table_name == "film_years":
        failure_conditions["bad_year"] = (
            all_not_null("release_year")
            & valid_release_year(F.col("release_year")).isNull()
        )
    for role, credit_table in CREDIT_TABLES.items():
        if table_name == credit_table:
            failure_conditions["bad_person_id"] = (
                all_not_null(role) & parse_person_id(F.col(role)).isNull()
            )
    row_count = F.col("copies")
    failure_counts = {
        name: F.when(condition, row_count)
        for name, condition in failure_conditions.items()
    }
    return {**failure_counts, "repeated_row": row_count - 1}


def _find_table_failures(tables: Tables, table_name: str) -> DataFrame:
    columns = tables[table_name].columns
    lookup_tables = [tables["film_titles"]]
    if table_name == "train_ratings":
        lookup_tables.append(
            tables["film_years"].withColumnRenamed("release_year", "film_year")
        )
    distinct_rows = join_attributes(
        tables[table_name].groupBy(columns).agg(F.count("*").alias("copies")),
        *lookup_tables
    )
    checks = _build_checks(table_name, columns)
    return (
        distinct_rows.withColumns(checks)
        .unpivot(columns, list(checks), "check_name", "n_rows")
        .filter(F.col("n_rows") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            "check_name",
            F.to_json(F.struct(columns), {"ignoreNullFields": "false"}).alias("row"),
            "n_rows",
        )
    )


def find_failing_rows(tables: Tables) -> DataFrame:
    """Return each check's distinct failing rows as table_name, check_name, row (JSON), n_rows."""
    return reduce(
        DataFrame.unionByName,
        (_find_table_failures(tables, name) for name in VALIDATED_TABLES),
    )


def count_failures(tables: Tables, failures: DataFrame) -> DataFrame:
    """Count the failing rows per table and check, including checks with no failures."""
    checks = [
        F.struct(F.lit(table_name), F.lit(check_name), F.lit(0))
        for table_name in VALIDATED_TABLES
        for check_name in _build_checks(table_name, tables[table_name].columns)
    ]
    zero_counts = failures.sparkSession.tvf.inline(F.array(checks))
    return (
        failures.select("table_name", "check_name", "n_rows")
        .union(zero_counts)
        .groupBy("table_name", "check_name")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
