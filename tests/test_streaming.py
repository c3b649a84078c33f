"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelrank.queries import streams
from reelrank.streaming.feed import read_feed
from reelrank.streaming.serving import LatestSequences
from reelrank.streaming.views import LiveSessions
from tests.datasets import DAY, arrival_time, write_table, write_tables
from tests.support import (
    assert_matches_sql,
    make_ratings_df,
    collect_sorted_rows,
    get_reference_sql,
    inject_crash_before_publish,
)

JOBS = [
    streams.stream_ingest_ratings,
    streams.stream_sessions,
    streams.stream_genre_trends,
    streams.stream_first_rated,
    streams.stream_latest_sequences,
    streams.stream_refresh_recommendations,
]


def deliver(feed_dir: Path, rows: list[tuple]) -> None:
    feed_dir.mkdir(exist_ok=True)
    write_table(
        rows, "rating_feed", feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("job", JOBS)
def test_restarts_do_not_drop_or_duplicate_records(spark, awkward, tmp_path, out, job):
    tables = dict(awkward)
    feed = tables.pop("rating_feed")
    feed_dir = tmp_path / "data" / "rating_feed.parquet"
    data_dir = write_tables(tables, feed_dir.parent)
    deliver(feed_dir, feed[0::3])
    job(spark, data_dir, out)
    # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
    for commit_file in Path(out).glob("checkpoints/*/commits/*"):
        commit_file.unlink()
    deliver(feed_dir, feed[1::3])
    if job is not streams.stream_ingest_ratings:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            inject_crash_before_publish(patch, "/batch=1")
            job(spark, data_dir, out)
    deliver(feed_dir, feed[2::3])
    assert_matches_sql(job(spark, data_dir, out), get_reference_sql(job), data_dir)

    expected_side_outputs = {
        "quarantine": [row[0] for row in feed if None in row],
        "late": [
            row[0]
            for row in feed
            if None not in row and row[4] > arrival_time(row[3], DAY)
        ],
    }
    for name, delivery_ids in expected_side_outputs.items():
        if Path(out, name).exists():
            assert [
                row[0]
                for row in collect_sorted_rows(spark.read.parquet(f"{out}/{name}"))
            ] == delivery_ids


def test_out_of_order_view_merges_sessions_in_running_stream(spark, tmp_path, out):
    feed_dir = tmp_path / "inbox"
    job = LiveSessions(spark, out, bulk_views=3)
    deliver(
        feed_dir,
        [(0, 1, 10, 0, arrival_time(0, 0)), (1, 1, 20, 3_600, arrival_time(3_600, 0))],
    )
    query, late_rows_query = job.start(
        read_feed(spark, str(feed_dir), files_per_batch=1)
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == [
            (1, 0, 0, 1, False),
            (1, 3_600, 3_600, 1, False),
        ]
        deliver(
            feed_dir,
            [
                (2, 1, 30, 1_800, arrival_time(1_800, DAY)),
                (3, 1, 10, 0, arrival_time(0, 9)),
            ],
        )
        query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == [(1, 0, 3_600, 3, True)]
    finally:
        query.stop()
        late_rows_query.stop()


def test_micro_batch_writes_only_changed_rows(spark, tmp_path, out):
    feed_dir = tmp_path / "inbox"
    job = LatestSequences(spark, out, max_length=2)
    job.initialize(
        make_ratings_df(spark, [(user, ts, ts) for user in range(4) for ts in (10, 20)])
    )
    # Send an empty batch, then a duplicate, a view too old to keep and a late view that is kept.
    for views in ([], [(1, 20, 20), (2, 5, 5), (3, 15, 15)]):
        deliver(
            feed_dir, [(n, *view, arrival_time(0, 0)) for n, view in enumerate(views)]
        )
        result_df = job.catch_up(read_feed(spark, str(feed_dir)))
    assert [
        row.user_id for row in spark.read.parquet(f"{out}/changes/batch=1").collect()
    ] == [3]
    assert [row[1] for row in collect_sorted_rows(result_df)] == [[10, 20]] * 3 + [
        [15, 20]
    ]
