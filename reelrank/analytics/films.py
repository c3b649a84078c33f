"""Reports on film popularity and audience size over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.analytics.activity import WHOLE_LOG
from reelrank.functions.calendar import MAX_RELEASE_YEAR, period_start, utc_year
from reelrank.functions.numbers import share_of_total
from reelrank.operators.catalogue import join_attributes
from reelrank.operators.interactions import drop_null_rows
from reelrank.session import broadcast_if_small

# 2^13 HyperLogLog buckets: at most 8 KB per sketch, with a standard error of about 1.1%.
SKETCH_BITS = 13


def _with_month_start(interactions: DataFrame) -> DataFrame:
    return drop_null_rows(interactions).withColumn(
        "month_start", period_start(F.col("ts"), "month")
    )


def top_items_monthly(
    interactions: DataFrame, titles: DataFrame, n: int = 5
) -> DataFrame:
    """Count monthly interactions for the top `n` films by total interaction count."""
    order = [F.desc("count"), "item_id"]
    top_items = (
        drop_null_rows(interactions).groupBy("item_id").count().orderBy(*order).limit(n)
    )
    ranks = top_items.select(
        "item_id", F.row_number().over(Window.orderBy(*order)).alias("item_rank")
    )
    monthly = (
        _with_month_start(interactions)
        .join(broadcast_if_small(ranks), "item_id")
        .groupBy("item_id", "month_start", "item_rank")
        .agg(F.count("*").alias("n_rows"))
    )
    return join_attributes(monthly, titles).select(
        "item_id", "month_start", "item_rank", "title", "n_rows"
    )


def release_decay(interactions: DataFrame, release_years: DataFrame) -> DataFrame:
    """Count interactions by calendar months since each film's first view.

    Only films released after the first year of the log are included.
    """
    first_log_year = drop_null_rows(interactions).agg(utc_year(F.min("ts"))).scalar()
    year = F.col("release_year")
    monthly = (
        _with_month_start(interactions)
        .join(
            release_years.filter((year > first_log_year) & (year <= MAX_RELEASE_YEAR)),
            "item_id",
            "left_semi",
        )
        .groupBy("item_id", "month_start")
        .count()
    )
    first_view_month = F.min("month_start").over(Window.partitionBy("item_id"))
    age_months = F.months_between("month_start", first_view_month).cast("int")
    return (
        monthly.withColumn("months_since_release", age_months)
        .groupBy("months_since_release")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_films"))
        .withColumn("share", share_of_total("n_rows"))
    )


def item_bursts(
    interactions: DataFrame, period: str = "month", factor: float = 3
) -> DataFrame:
    """Find periods where a film's distinct user count is at least `factor` times its mean.

    The mean covers only the periods in which the film was viewed.
    """
    n_users = F.col("n_users")
    item_window = Window.partitionBy("item_id")
    audiences = (
        drop_null_rows(interactions)
        .groupBy("item_id", period_start(F.col("ts"), period).alias(f"{period}_start"))
        .agg(F.count_distinct("user_id").alias("n_users"))
        .withColumns(
            {
                "total": F.sum(n_users).over(item_window),
                "periods": F.count("*").over(item_window),
            }
        )
    )
    mean = F.col("total") / F.col("periods")
    return (
        audiences.filter(n_users * F.col("periods") >= factor * F.col("total"))
        .withColumns({"mean_users": mean, "burst_ratio": n_users / mean})
        .drop("total", "periods")
    )


def audience_sketches(interactions: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of users per film and year."""
    return (
        drop_null_rows(interactions)
        .groupBy("item_id", utc_year(F.col("ts")).alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Estimate each film's distinct users per year and across all years in `sketches`."""
    yearly = sketches.select(
        "item_id", F.col("year").cast("string").alias("period"), "n_rows", "users"
    )
    overall = sketches.groupBy("item_id", F.lit(WHOLE_LOG).alias("period")).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("users").alias("users")
    )
    estimate = F.least(F.hll_sketch_estimate("users"), F.col("n_rows"))
    return (
        yearly.unionByName(overall).withColumn("approx_users", estimate).drop("users")
    )
