"""Exact integer division, shares of totals, deterministic random numbers and vector checks."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide `value` by a positive `divisor` without converting to floating point."""
    divisor = F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("bigint")


def share_of_total(column: str, *partition_cols: str) -> Column:
    """Divide `column` by its sum within each `partition_cols` group; null if the sum is 0.

    Intended for pre-aggregated report tables, since each group is processed by a single task.
    """
    return F.try_divide(column, F.sum(column).over(Window.partitionBy(*partition_cols)))


def deterministic_randint(
    upper_bound: Column | int, seed: int, *keys: Column | str
) -> Column:
    """Return a uniform integer in [0, upper_bound) that depends only on `seed` and `keys`.

    Unlike `rand`, the result is unaffected by partitioning, row order and task retries.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(upper_bound))


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform number in [0, 1) that depends only on `seed` and `keys`."""
    return deterministic_randint(2**53, seed, *keys) / 2**53


def is_finite(value: Column) -> Column:
    """Check that `value` is not NaN or infinite; null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def is_finite_vector(vector: Column, size: int) -> Column:
    return (F.size(vector) == size) & F.forall(vector, is_finite)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length vectors in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
