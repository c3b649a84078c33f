"""Synthetic documents and shared helpers for the corpus tests."""

import io
import random
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout

import pytest
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_COLUMNS = (
    "added row id key rank place places owner signals slack unit copies size count stratum_key a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 40)
    null_id_text = random_text(rng, 30)
    return [
        (-(2**63), None, "en", "web"),
        (-5, "", "en", None),
        (-4, " \t\n\x0b\x0c\r ", None, "web"),
        (-3, random_text(rng, 60_000), None, None),
        (-2, duplicate_text, "en", "web"),
        (-2, duplicate_text, "en", "web"),
        (-1, random_text(rng, 25), "en", "web"),
        (-1, random_text(rng, 5) + " " + duplicate_text, "en", "web"),
        (None, null_id_text, "en", "web"),
        (None, null_id_text, "en", "web"),
        (None, None, None, None),
        (2**63 - 1, "née là   漢字 😀\x00 \x1c\x85 " + duplicate_text, "fr", "web"),
    ]


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns)),
    )


def assert_keeps_clashing_columns(result_df: DataFrame) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    distinct_rows = (
        result_df.select([f"`{name}`" for name in CLASHING_COLUMNS])
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def least_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def spark_hash(*values: int | str | bytes | None) -> int:
    """Compute Spark's xxhash64 of longs, strings and nulls. Wrap int column values in `pack_int32`."""
    state = 42
    for value in values:
        if isinstance(value, int):
            value = struct.pack("<q", value)
        state = state if value is None else xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def pack_int32(value: int) -> bytes:
    return struct.pack("<i", value)


def reference_random_fraction(seed: int, *keys: int | str) -> float:
    """Reference implementation of `functions.numbers.deterministic_uniform`."""
    return spark_hash(pack_int32(seed), *keys) % 2**53 / 2**53


def assert_no_python_udfs(job: Callable[[], DataFrame], spark: SparkSession) -> None:
    """Assert that the physical plans of `job`'s checkpoints and result contain no Python UDFs."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    plans = io.StringIO()
    with pytest.MonkeyPatch.context() as patch, redirect_stdout(plans):
        patch.setattr(
            df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
        )
        job().explain()
    assert plans.getvalue().count("Physical Plan") > 1
    assert not re.search("Python|Arrow|Pandas", plans.getvalue())
