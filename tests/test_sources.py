"""Tests for lossless file format round trips and atomic writes."""

from functools import partial
from pathlib import Path

import pytest
from reelrank.sources.delimited import (
    TableNameCollisionError,
    load_directory,
    read_input_folder,
    scan_csv,
    scan_tsv,
    write_input_folder,
)
from reelrank.sources.model_store import (
    load_model,
    load_table,
    save_model,
    initialize_table,
    save_table,
)
from reelrank.sources.tables import (
    TRAINING_TABLES,
    SchemaError,
    parquet_tables,
    require_tables,
)
from tests.support import (
    Stopped,
    assert_rows_equal,
    collect_sorted_rows,
    inject_crash_before_publish,
    write_files,
)


def test_input_folders_round_trip(spark, awkward, awkward_dir, out):
    write_input_folder(parquet_tables(spark, awkward_dir), TRAINING_TABLES, out)
    tables = read_input_folder(spark, out)
    require_tables(tables, TRAINING_TABLES)
    for name in TRAINING_TABLES:
        assert_rows_equal(tables[name], awkward[name])


def test_scans_infer_schema_or_apply_it_by_position(spark, tmp_path):
    write_files(tmp_path, {"a.csv": 'x,y\n1,"p, ""q"""\n', "b.tsv": "x\ty\n2\t r\\ \n"})
    inferred_df = scan_csv(spark, f"{tmp_path}/a.csv")
    assert inferred_df.dtypes == [("x", "int"), ("y", "string")]
    assert collect_sorted_rows(inferred_df) == [(1, 'p, "q"')]
    explicit_schema_df = scan_tsv(spark, f"{tmp_path}/b.tsv", "id bigint, name string")
    assert explicit_schema_df.first().asDict() == {"id": 2, "name": " r\\ "}


def test_load_directory_names_tables_by_file_stem(spark, tmp_path):
    filenames = [
        "a.csv",
        "b.c.tsv",
        "twice.csv",
        "twice.tsv",
        "UP.CSV",
        "notes.txt",
        "old/d.csv",
    ]
    tables = load_directory(
        spark, write_files(tmp_path, dict.fromkeys(filenames, "x\n1\n"))
    )
    assert sorted(tables) == ["a", "b.c", "twice"]
    assert collect_sorted_rows(tables["b.c"]) == [(1,)]
    with pytest.raises(TableNameCollisionError):
        tables["twice"]


def test_rejects_file_with_mismatched_columns(spark, tmp_path):
    tables = read_input_folder(
        spark, write_files(tmp_path, {"train_ratings.csv": "u,i\n1,2\n"})
    )
    with pytest.raises(SchemaError, match="train_ratings.csv"):
        tables["train_ratings"]


@pytest.mark.parametrize(
    "schema, message",
    [
        (None, "is missing"),
        ("item_id bigint", "lacks title"),
        ("item_id int, title string", "int"),
    ],
)
def test_rejects_missing_tables_missing_columns_and_wrong_types(spark, schema, message):
    tables = {"film_titles": spark.createDataFrame([], schema)} if schema else {}
    with pytest.raises(SchemaError, match=message):
        require_tables(tables, ["film_titles"])


def test_overwriting_table_backs_up_previous_version(spark, tmp_path, out):
    save_table(spark.range(1), out)
    assert collect_sorted_rows(save_table(spark.range(5, 6), out)) == [(5,)]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(backup_dir))) == [(0,)]


def test_save_does_not_overwrite_unmanaged_files(spark, tmp_path):
    folder = write_files(tmp_path / "mine", {"notes.txt": "keep"})
    for target in (folder, f"{folder}/notes.txt"):
        with pytest.raises(FileExistsError):
            save_table(spark.range(1), target)
    assert [path.name for path in tmp_path.rglob("*")] == ["mine", "notes.txt"]


def test_failed_save_preserves_previous_model(spark, out):
    with pytest.raises(FileNotFoundError):
        load_model(spark, out)
    save_model({"a": spark.range(1)}, out)
    with pytest.raises(Exception, match="disk on fire"):
        failing_df = spark.range(1).selectExpr("int(raise_error('disk on fire')) AS id")
        save_model({"a": spark.range(2), "b": failing_df}, out)
    assert {
        name: collect_sorted_rows(df) for name, df in load_model(spark, out).items()
    } == {"a": [(0,)]}


def test_crash_between_renames_preserves_previous_model(spark, out, monkeypatch):
    for version in (1, 2):
        save_model({"a": spark.range(version)}, out)
    inject_crash_before_publish(monkeypatch, out)
    for _ in range(2):
        with pytest.raises(Stopped):
            save_model({"a": spark.range(3)}, out)
        assert not Path(out).exists() and load_model(spark, out)["a"].count() == 2


def test_table_is_initialized_once_and_can_be_rebuilt_from_itself_after_crash(
    spark, out
):
    for n_rows in (1, 5):
        initialize_table(spark, out, partial(spark.range, n_rows))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_crash_before_publish(patch, out)
        save_table(spark.range(9), out)
    initialize_table(spark, out, partial(spark.range, 7))
    save_table(load_table(spark, out).union(spark.range(3, 4)), out)
    assert collect_sorted_rows(load_table(spark, out)) == [(0,), (3,)]
