"""Predefined jobs over a folder of Parquet tables, each a function of `(spark, data_dir)`.

Jobs that write output also take `out_dir`, which defaults to a new folder under
`spark.checkpoint.dir`. If a job can be expressed in SQL, the `JOB_NAME_SQL` constant next to it
holds the equivalent DuckDB query, and the tests assert that both return the same result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelrank.queries import (
    behaviour,
    catalogue,
    datasets,
    deliveries,
    examples,
    genres,
    recommendations,
    streams,
)

QUERY_MODULES = (
    deliveries,
    datasets,
    catalogue,
    examples,
    recommendations,
    behaviour,
    genres,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in QUERY_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
