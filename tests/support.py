"""Helpers for building test inputs and comparing results with SQL or Python references."""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def make_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "train_ratings", rows)


def _order(row: tuple) -> list:
    """Return a null-safe sort key that ignores floats, so rounding error cannot affect the order."""
    return [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_order)


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 2e-9
) -> None:
    """Assert that `df` has the expected rows in any order, comparing floats within `tolerance`."""

    def approx_if_float(value: object) -> object:
        is_float = isinstance(value, float)
        return pytest.approx(value, abs=tolerance, nan_ok=True) if is_float else value

    assert collect_sorted_rows(df) == [
        tuple(map(approx_if_float, row)) for row in sorted(expected, key=_order)
    ]


def get_reference_sql(job: Callable) -> str | None:
    return getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL", None)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as `sql` run in DuckDB."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        expected = conn.sql(sql).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    assert_rows_equal(df, (tuple(row.values()) for row in expected.to_pylist()))


def seen_films_by_user(interactions: Iterable[tuple]) -> dict[int, set[int]]:
    seen = defaultdict(set)
    for user, film, _ in interactions:
        if user is not None and film is not None:
            seen[user].add(film)
    return dict(seen)


def view_histories_by_user(
    interactions: Iterable[tuple],
) -> dict[int, list[tuple[int, int]]]:
    """Return each user's distinct (ts, film) views in chronological order."""
    views_by_user = defaultdict(set)
    for user, film, ts in interactions:
        if None not in (user, film, ts):
            views_by_user[user].add((ts, film))
    return {user: sorted(views) for user, views in views_by_user.items()}


def ordered_films_by_user(interactions: Iterable[tuple]) -> dict[int, list[int]]:
    """Return each user's distinct films, ordered by first view."""
    return {
        user: [*dict.fromkeys(f for _, f in views)]
        for user, views in view_histories_by_user(interactions).items()
    }


def mean_recall(
    recommendations: Iterable[tuple], truth: Mapping[int, set[int]]
) -> float:
    hits = (
        1 / len(truth[user])
        for user, _, film, *_ in recommendations
        if film in truth.get(user, ())
    )
    return sum(hits) / len(truth)


def usable(vectors: Iterable[tuple]) -> dict[int, list[float]]:
    return {
        key: vector
        for key, vector in vectors
        if len(vector or ()) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def brute_force_top_k_unseen(
    user: int, scores: Mapping[int, float], seen: Iterable[int], k: int = 10
) -> list:
    """Return (user, rank, film, score) rows for the top `k` unseen films using a full sort."""
    films = sorted(set(scores) - set(seen), key=lambda film: (-scores[film], film))[:k]
    return [
        (user, rank, film, float(scores[film])) for rank, film in enumerate(films, 1)
    ]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(content)
    return str(directory)


def read_part_file_lines(output_dir: str | Path) -> list[list[str]]:
    """Return the lines of each part file in an output directory."""
    return [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).glob("part-*"))
    ]


def read_latest_submission(output_dir: str) -> dict[int, list[int]]:
    """Return each user's films from the latest submission, validating its header and grouping by user."""
    films_by_user = defaultdict(list)
    previous_user = None
    for header, *lines in read_part_file_lines(
        max(Path(output_dir).glob("submission-*.csv"))
    ):
        assert header == "user,item"
        for user, film in (map(int, line.split(",")) for line in lines):
            assert user == previous_user or user not in films_by_user
            films_by_user[user].append(film)
            previous_user = user
    return dict(films_by_user)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_crash_before_publish(
    monkeypatch: pytest.MonkeyPatch, path_fragment: str
) -> None:
    """Raise Stopped just before publishing any output whose path contains `path_fragment`."""
    files_module = sys.modules["reelrank.sources.files"]
    original_rename = files_module._rename

    def rename_or_crash(spark: SparkSession, source: str, target: str) -> None:
        if path_fragment in target:
            raise Stopped(target)
        original_rename(spark, source, target)

    monkeypatch.setattr(files_module, "_rename", rename_or_crash)
