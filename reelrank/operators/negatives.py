"""Exact negative sampling of unseen films, using inverse CDF sampling instead of rejection.

Each film occupies an interval of the cumulative weight range, sized by its `mass`. A point is
drawn from that range with the user's seen films excluded; adding back the excluded weight before
the point maps it to a film in the full range. Every draw succeeds, even with only one unseen film.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import floor_div, deterministic_randint
from reelrank.operators.catalogue import lookup_film_features
from reelrank.operators.interactions import explode_baskets, user_baskets
from reelrank.operators.numbering import with_offset
from reelrank.operators.skew import salted_join
from reelrank.session import materialize, repartition_by_user
from reelrank.sources.tables import Tables

# Maps each sampling strategy to a SQL aggregate over a film's viewers that gives its weight.
SAMPLING_WEIGHTS = {"uniform": "1", "popularity": "count(*)"}


def film_sampling_weights(baskets: DataFrame, strategy: str) -> DataFrame:
    """Compute each seen film's unnormalized sampling weight as `mass`."""
    return (
        explode_baskets(baskets)
        .groupBy("item_id")
        .agg(F.expr(SAMPLING_WEIGHTS[strategy]).alias("mass"))
    )


def _sample_points(
    positives: DataFrame, total_weight: int, draws: int, seed: int
) -> DataFrame:
    """Sample `draws` points in unseen films' intervals per positive; draw 0 is its own offset."""
    offset_window = Window.partitionBy("user_id").orderBy("offset")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    positives = positives.withColumns(
        {
            "cut": F.sum("mass").over(offset_window.rowsBetween(start, 0)),
            "unseen": total_weight
            - F.sum("mass").over(offset_window.rowsBetween(start, end)),
        }
    )
    is_positive = F.col("draw_no") == 0
    n_draws = F.when(F.col("unseen") > 0, draws).otherwise(0)
    unseen_range_point = F.when(
        is_positive, F.col("offset") + F.col("mass") - F.col("cut")
    ).otherwise(
        deterministic_randint(F.col("unseen"), seed, "user_id", "item_id", "draw_no")
    )
    points = positives.withColumn(
        "draw_no", F.explode(F.sequence(F.lit(0), n_draws))
    ).withColumn("point", unseen_range_point)
    running_window = (
        Window.partitionBy("user_id").orderBy("point", "draw_no").rowsBetween(start, 0)
    )
    excluded_weight = F.max(F.when(is_positive, F.col("cut")).otherwise(0)).over(
        running_window
    )
    return points.select(
        "user_id",
        F.col("item_id").alias("positive_id"),
        "draw_no",
        F.when(is_positive, F.col("offset"))
        .otherwise(F.col("point") + excluded_weight)
        .alias("point"),
    )


def _sample_films(log: DataFrame, strategy: str, draws: int, seed: int) -> DataFrame:
    """Return user_id, positive_id, draw_no and the sampled item_id; draw 0 is the positive."""
    baskets = materialize(user_baskets(log))
    intervals = materialize(
        with_offset(
            film_sampling_weights(baskets, strategy), ["item_id"], F.col("mass")
        )
    )
    n_films, total_weight = intervals.agg(
        F.count("*"), F.zeroifnull(F.sum("mass"))
    ).first()
    positives = salted_join(
        explode_baskets(repartition_by_user(baskets)), intervals, "item_id"
    )
    points = _sample_points(positives, total_weight, draws, seed)

    # Bins of the mean weight turn the range join into an equi-join with about two films per bin.
    bin_width = max(1, total_weight // max(1, n_films))
    lower_bound = F.col("offset")
    upper_bound = F.col("offset") + F.col("mass") - 1
    bins = F.explode(
        F.sequence(floor_div(lower_bound, bin_width), floor_div(upper_bound, bin_width))
    )
    binned_points = points.withColumn("cell", floor_div(F.col("point"), bin_width))
    return (
        salted_join(binned_points, intervals.withColumn("cell", bins), "cell")
        .filter(F.col("point").between(lower_bound, upper_bound))
        .select("user_id", "positive_id", "draw_no", "item_id")
    )


def _negatives(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("draw_no") > 0).withColumnRenamed(
        "item_id", "negative_id"
    )


def sample_negatives_uniform(
    log: DataFrame, draws: int = 1, seed: int = 42
) -> DataFrame:
    """Sample `draws` negatives per user and seen film, uniformly from films only others have seen."""
    return _negatives(_sample_films(log, "uniform", draws, seed))


def sample_negatives_popularity(
    log: DataFrame, draws: int = 1, seed: int = 42
) -> DataFrame:
    """Sample like `sample_negatives_uniform`, weighting each film by its distinct viewer count."""
    return _negatives(_sample_films(log, "popularity", draws, seed))


def labelled_rows(
    log: DataFrame, n_negatives: int = 1, seed: int = 42, strategy: str = "uniform"
) -> DataFrame:
    """Return positives (label 1) with `n_negatives` each (label 0), using `SAMPLING_WEIGHTS`."""
    return _sample_films(log, strategy, n_negatives, seed).select(
        "user_id",
        "positive_id",
        (F.col("draw_no") == 0).cast("int").alias("label"),
        "item_id",
    )


def labelled_feature_rows(
    log: DataFrame,
    tables: Tables,
    n_negatives: int = 1,
    seed: int = 42,
    strategy: str = "uniform",
) -> DataFrame:
    """Return `labelled_rows` joined with each film's features."""
    return lookup_film_features(labelled_rows(log, n_negatives, seed, strategy), tables)
