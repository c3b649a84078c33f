"""Tests that streaming state scales with user count by adding partitions, not enlarging them."""

from pathlib import Path

from reelrank import session
from reelrank.streaming.feed import read_feed
from reelrank.streaming.serving import LatestSequences
from tests.support import make_ratings_df, collect_sorted_rows, table


def test_state_partition_count_scales_with_stored_views_and_survives_restart(
    spark, tmp_path, monkeypatch
):
    feed_dir = f"{tmp_path}/feed"
    output_dir = f"{tmp_path}/out"
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    job = LatestSequences(spark, output_dir, max_length=3)
    job.initialize(
        make_ratings_df(spark, [(user, n, n) for user in range(14) for n in range(5)])
    )

    def ingest_and_check_partitions(user, task_rows):
        monkeypatch.setattr(session, "TASK_ROWS", task_rows)
        table(spark, "rating_feed", [(user, user, 9, 9, None)]).write.parquet(
            feed_dir, "append"
        )
        sequences_df = job.catch_up(read_feed(spark, feed_dir))
        assert (
            len(list(Path(output_dir).glob("checkpoints/changes/state/0/[0-9]*"))) == 7
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
        assert sequences_df.rdd.getNumPartitions() == 14 * 3 // task_rows
        return collect_sorted_rows(sequences_df)

    initial_rows = [(user, [2, 3, 4], 3, 4) for user in range(14)]
    updated_rows = [(user, [3, 4, 9], 3, 9) for user in range(14)]
    assert (
        ingest_and_check_partitions(0, task_rows=6)
        == updated_rows[:1] + initial_rows[1:]
    )
    assert (
        ingest_and_check_partitions(1, task_rows=7)
        == updated_rows[:2] + initial_rows[2:]
    )
