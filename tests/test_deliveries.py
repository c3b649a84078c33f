"""Test batch file ingestion and incremental table merges. All input lines are synthetic."""

import csv
import json
import re
from collections import Counter
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from reelrank.plans.ingest import RatingIngest
from reelrank.plans.merges import CooccurrenceCounts, TitleCatalogue, ViewingHistory
from reelrank.queries import deliveries
from reelrank.sources.delimited import TableNameCollisionError
from reelrank.sources.deliveries import (
    LINE_END,
    DelimitedFileTables,
    write_lines_as_files,
    read_text_lines,
)
from reelrank.sources.tables import SchemaError, read_table
from tests.datasets import UPLOADS
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    make_ratings_df,
    collect_sorted_rows,
    seen_films_by_user,
    settings,
    inject_crash_before_publish,
    table,
    read_part_file_lines,
    write_files,
)


def test_folder_ingestion_matches_csv_module(spark, awkward_dir, out):
    expected_report, expected_quarantine = [], []
    for (batch, name), lines in UPLOADS.items():
        separator = {".csv": ",", ".tsv": "\t"}.get(name[-4:])
        if separator and "/" not in name and any(lines):
            header, *data_lines = filter(None, lines)
            fields = {
                line: next(csv.reader([line], delimiter=separator)) for line in lines
            }
            malformed = [
                (batch, name, line)
                for line in data_lines
                if len(fields[line]) != len(fields[header])
            ]
            counts = (len(data_lines) - len(malformed), len(malformed))
            has_collision = name.startswith("years")
            expected_report.append(
                (batch, name, name[:-4], fields[header], *counts, has_collision)
            )
            expected_quarantine += malformed
    assert_rows_equal(
        deliveries.load_input_folders(spark, awkward_dir, out), expected_report
    )
    assert_rows_equal(spark.read.parquet(f"{out}/quarantine"), expected_quarantine)


def test_plain_folders_load_as_named_tables(spark, tmp_path):
    files = {
        "3/years.csv": '\r\nitem,"the year"\r\n1,1999\r\n2,soon\r\n3\r\n',
        "3/old/years.tsv": "a\n",
        "4/years.csv": "a\n",
        "4/years.tsv": "a\n",
        "stray.csv": "a\n",
    }
    source = DelimitedFileTables(spark, write_files(tmp_path, files))
    untyped_df = source.table(3, "years")
    assert untyped_df.columns == ["item", "the year"]
    assert collect_sorted_rows(untyped_df) == [("1", "1999"), ("2", "soon")]
    assert collect_sorted_rows(source.table(3, "years", "id bigint, year int")) == [
        (1, 1999),
        (2, None),
    ]
    with pytest.raises(TableNameCollisionError):
        source.table(4, "years")
    with pytest.raises(SchemaError):
        source.table(3, "titles")


def test_multipart_file_has_single_first_line_and_header(spark, out):
    lines = [(1, "a.csv", n, "" if n < 1_200 else f"line {n}") for n in range(1, 3_001)]
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    with settings(spark, small_partition_conf):
        write_lines_as_files(table(spark, "upload_lines", reversed(lines)), out)
        rows = read_text_lines(spark, out, [".csv"], LINE_END).collect()
    parts = read_part_file_lines(f"{out}/batch_id=1/file_name=a.csv")
    assert len(parts) > 1 and sum(parts, []) == [line[3] for line in lines]
    assert len(rows) == len(lines)
    assert [row.line_text for row in rows if row.is_first] == [""]
    assert [row.line_text for row in rows if row.is_header] == ["line 1200"]


def test_missing_first_line_causes_no_data_loss(spark, tmp_path, out):
    write_lines_as_files(
        table(spark, "upload_lines", [(1, "train_ratings.csv", 2, "1,2,3")]), out
    )
    ingest = RatingIngest(spark, str(tmp_path))
    ingest.load(out)
    assert collect_sorted_rows(ingest.read("log")) == [(1, 1, 2, 3)]


def test_attribute_lines_are_fully_accepted_or_quarantined(spark, awkward_dir, out):
    attributes_df = deliveries.item_attribute_rows(spark, awkward_dir, out)
    assert collect_sorted_rows(attributes_df) == [
        (1, -3, 1),
        (1, 2, 4),
        (1, 7, 1),
        (8, 2**40, 1),
    ]
    lines = UPLOADS[1, "item_attributes.json"]
    quarantined = [
        row.line_text for row in spark.read.parquet(f"{out}/quarantine").collect()
    ]
    assert sorted(quarantined) == sorted([*lines[2:9], "null"])


def test_attribute_parsing_matches_json_module(spark, sample_dir):
    attribute_counts = Counter()
    lines_df = read_table(spark, sample_dir, "upload_lines")
    for line in lines_df.filter("file_name = 'item_attributes.json'").collect():
        if line.line_text.endswith("}"):
            for key, values in json.loads(line.line_text).items():
                if re.fullmatch("[0-9]{1,18}", key):
                    attribute_counts.update(
                        (int(key), v) for v in values or () if v is not None
                    )
    assert attribute_counts
    expected = [(*pair, count) for pair, count in attribute_counts.items()]
    assert_rows_equal(deliveries.item_attribute_rows(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "job", [deliveries.load_input_folders, deliveries.item_attribute_rows]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []


def test_rating_batches_load_exactly_once_across_crashes_and_reruns(
    spark, tmp_path, out, monkeypatch
):
    input_dir = write_files(
        tmp_path / "in", {"1/train_ratings.csv": "u,i,t\n1,2,3\n1,2,3\nbad\n"}
    )
    ingest = RatingIngest(spark, out)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_crash_before_publish(patch, "/log/")
        ingest.load(input_dir)
    write_files(tmp_path / "in", {"2/train_ratings.csv": "u,i,t\n4,5,6\nworse\n"})
    for _ in range(2):
        ingest.load(input_dir)
        assert collect_sorted_rows(ingest.read("log")) == [
            (1, 1, 2, 3),
            (1, 1, 2, 3),
            (2, 4, 5, 6),
        ]
        assert collect_sorted_rows(ingest.read("quarantine")) == [
            (1, "bad"),
            (2, "worse"),
        ]


def test_title_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, out, monkeypatch
):
    catalogue = TitleCatalogue(spark, out)
    lines_df = read_table(spark, awkward_dir, "upload_lines")
    catalogue.initialize(read_table(spark, awkward_dir, "film_titles"))
    before = collect_sorted_rows(catalogue.read())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_crash_before_publish(patch, "/titles")
        catalogue.merge(lines_df)
    assert collect_sorted_rows(catalogue.read()) == before
    for batch in (10, 1, 10):
        catalogue.merge(lines_df.filter(F.col("batch_id") == batch))
    assert_matches_sql(
        catalogue.read(), deliveries.MERGE_TITLE_UPDATES_SQL, awkward_dir
    )
    quarantined = collect_sorted_rows(spark.read.parquet(catalogue.quarantine))
    assert [row[1] for row in quarantined] == [6, 7, 8, 9, 10, 11]


def test_interrupted_history_merge_completes_on_retry(
    spark, awkward_dir, out, monkeypatch
):
    history = ViewingHistory(spark, out)
    history.initialize(read_table(spark, awkward_dir, "train_ratings"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_crash_before_publish(patch, history.path)
        deliveries.merge_new_ratings(spark, awkward_dir, out)
    assert {row[-1] for row in collect_sorted_rows(history.read())} == {"unchanged"}
    for _ in range(2):
        history.merge(read_table(spark, awkward_dir, "rating_feed"))
        assert_matches_sql(
            history.read(), deliveries.MERGE_NEW_RATINGS_SQL, awkward_dir
        )


def test_incremental_counts_match_full_recompute_after_crash(
    spark, awkward, out, monkeypatch
):
    ratings = awkward["train_ratings"]
    feed = [row[1:4] for row in awkward["rating_feed"]]
    counts = CooccurrenceCounts(spark, out)
    counts.initialize(make_ratings_df(spark, ratings))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_crash_before_publish(patch, counts.path)
        counts.update(make_ratings_df(spark, feed[:100]))
    for batch in (feed[:100], feed, feed):
        counts.update(make_ratings_df(spark, batch))

    def count_pairs(rows):
        baskets = map(sorted, seen_films_by_user(rows).values())
        return Counter(
            p for films in baskets for p in combinations_with_replacement(films, 2)
        )

    before = count_pairs(ratings)
    after = count_pairs(ratings + feed)
    assert_rows_equal(counts.read(), [(*pair, n) for pair, n in after.items()])
    assert_rows_equal(
        counts.growth(), [(*pair, before[pair], after[pair]) for pair in after - before]
    )
