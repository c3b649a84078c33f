"""Test that each job with reference SQL matches its results and uses a scalable query plan."""

import pytest

from reelrank.queries import all_jobs
from reelrank.session import map_concurrently
from tests.support import assert_matches_sql, get_reference_sql

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}

# Physical operators for joins without a join key and for row-at-a-time Python UDFs.
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, capsys, name
):
    def check_job(data_dir):
        result_df = JOBS[name](spark, data_dir)
        result_df.explain()
        assert_matches_sql(result_df, get_reference_sql(JOBS[name]), data_dir)

    map_concurrently(spark, check_job, [sample_dir, awkward_dir, empty_dir])
    plans = capsys.readouterr().out
    assert (
        plans and [operator for operator in UNSCALABLE_STEPS if operator in plans] == []
    )
