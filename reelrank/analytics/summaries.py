"""Data profiling reports on the size, completeness and overlap of the input tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalogue import join_attributes
from reelrank.operators.interactions import USER_ITEM_KEY, all_not_null
from reelrank.sources.tables import FILM_TABLES, Tables

# Maps each film attribute to its source (table, column).
ATTRIBUTES = {
    "year": ("film_years", "release_year"),
    "director": ("film_directors", "director"),
    "writer": ("film_writers", "writer"),
    "genre": ("film_genres", "genre"),
}


def _interaction_log_stats(interactions: DataFrame) -> DataFrame:
    user_counts = interactions.groupBy("user_id").agg(
        F.count("*").alias("rows"), F.size(F.collect_set("item_id")).alias("films")
    )
    has_user_id = all_not_null("user_id")
    totals = user_counts.agg(
        F.zeroifnull(F.sum("rows")).alias("n_rows"),
        F.count("user_id").alias("n_users"),
        F.sum(F.when(has_user_id, F.col("rows"))).alias("user_rows"),
        F.sum(F.when(has_user_id, F.col("films"))).alias("n_pairs"),
    ).withColumn("n_films", interactions.agg(F.count_distinct("item_id")).scalar())
    density = F.try_divide(
        "n_pairs", F.col("n_users").cast("double") * F.col("n_films")
    )
    return totals.withColumns(
        {"mean_activity": F.try_divide("user_rows", "n_users"), "sparsity": 1 - density}
    )


def dataset_summary(
    tables: Tables, film_tables: Sequence[str] = FILM_TABLES
) -> DataFrame:
    """Return row, column and film counts per table.

    The interaction log also gets its user count, mean activity and sparsity.
    """
    count_exprs = [
        F.count("*").alias("n_rows"),
        F.count_distinct("item_id").alias("n_films"),
    ]
    table_stats = {"train_ratings": _interaction_log_stats(tables["train_ratings"])}
    table_stats.update({name: tables[name].agg(*count_exprs) for name in film_tables})
    summaries = [
        stats.withColumns(
            {"table_name": F.lit(name), "n_columns": F.lit(len(tables[name].columns))}
        )
        for name, stats in table_stats.items()
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    ).select(
        "table_name",
        "n_rows",
        "n_columns",
        "n_films",
        "n_users",
        "mean_activity",
        "sparsity",
    )


def null_profile(tables: Tables) -> DataFrame:
    """Return the count and share of films missing each attribute, and the ratings affected."""
    non_null_attributes = reduce(
        DataFrame.unionByName,
        (
            tables[table]
            .filter(all_not_null(column))
            .select("item_id", F.lit(name).alias("attribute"))
            for name, (table, column) in ATTRIBUTES.items()
        ),
    )
    films = join_attributes(
        tables["film_titles"],
        non_null_attributes.groupBy("item_id")
        .pivot("attribute", list(ATTRIBUTES))
        .count(),
        tables["train_ratings"].groupBy("item_id").agg(F.count("*").alias("views")),
    ).fillna({"views": 0})
    profiles = []
    for name in ATTRIBUTES:
        is_missing = F.col(name).isNull()
        profiles.append(
            F.struct(
                F.lit(name).alias("attribute"),
                F.count_if(is_missing).alias("films_missing"),
                F.try_divide(F.count_if(is_missing), F.count("*")).alias(
                    "share_missing"
                ),
                F.zeroifnull(F.sum(F.when(is_missing, F.col("views")))).alias(
                    "ratings_affected"
                ),
            )
        )
    return films.agg(F.array(profiles).alias("profiles")).select(F.inline("profiles"))


def split_summary(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return each split's size and its user overlap with the 'train' split."""
    combined = reduce(
        DataFrame.unionByName,
        (
            split.filter(all_not_null(*USER_ITEM_KEY)).select(
                "user_id", F.lit(name).alias("split")
            )
            for name, split in splits.items()
        ),
    )
    user_counts = combined.groupBy("user_id").agg(
        *(F.count_if(F.col("split") == name).alias(name) for name in splits)
    )
    in_split = {name: F.col(name) > 0 for name in splits}
    summaries = [
        F.struct(
            F.lit(name).alias("split"),
            F.zeroifnull(F.sum(name)).alias("n_rows"),
            F.count_if(in_split[name]).alias("n_users"),
            F.try_divide(F.sum("train"), F.sum(name)).alias("train_ratio"),
            F.count_if(in_split[name] & ~in_split["train"]).alias("users_not_in_train"),
            F.count_if(in_split["train"] & ~in_split[name]).alias(
                "train_users_missing"
            ),
            F.count_if(F.array_min(F.array(*splits)) > 0).alias("users_in_all"),
        )
        for name in splits
    ]
    return user_counts.agg(F.array(summaries).alias("summaries")).select(
        F.inline("summaries")
    )
