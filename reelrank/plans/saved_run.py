"""Batch inference with a run's saved model, without repeating data preparation or training."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reelrank.models.interface import Recommender
from reelrank.models.recommenders import make_recommender
from reelrank.operators.interactions import USER_ITEM_KEY, all_not_null
from reelrank.operators.ranking import TOP_K, resolve_top_k
from reelrank.operators.skew import salted_join
from reelrank.plans.experiment import submit
from reelrank.session import materialize, run_concurrently
from reelrank.sources.files import qualify_url
from reelrank.sources.model_store import load_config, load_model, save_table
from reelrank.sources.tables import Tables

logger = logging.getLogger(__name__)

_FILM_COLUMNS = ("item_id", "src_item", "dst_item")


def load_run(spark: SparkSession, run_folder: str) -> tuple[str, Recommender, Tables]:
    """Load a run's model name, recommender and tables. Raise if it is missing or incomplete."""
    config = load_config(spark, f"{run_folder}/model")
    return (
        config["name"],
        make_recommender(**config),
        load_model(spark, f"{run_folder}/model"),
    )


def _get_model_films(model: Tables) -> DataFrame:
    id_dfs = (
        df.select(name)
        for df in model.values()
        for name in df.columns
        if name in _FILM_COLUMNS
    )
    return materialize(reduce(DataFrame.union, id_dfs).toDF("item_id").distinct())


def recommend_from_run(
    run_folder: str,
    interactions: DataFrame,
    folder: str,
    k: int | Sequence[int] = TOP_K,
    fold_in: bool = False,
) -> DataFrame:
    """Submit the top `k` unseen films for each user in `interactions`, using the run's saved model.

    A user is eligible only if they have seen at least one film known to the model. Also writes
    `unserved_users` (users without recommendations) and `unknown_films` (seen films missing from
    the model) to `folder`, which must be outside `run_folder`. A factor model serves only the users
    it was trained on, unless `fold_in` is set, which folds in all users from their `interactions`.
    """
    spark = interactions.sparkSession
    k = resolve_top_k(k)
    if f"{qualify_url(spark, folder)}/".startswith(
        f"{qualify_url(spark, run_folder)}/"
    ):
        raise ValueError(f"{folder} lies in the saved run, which has to stay as it is")
    name, recommender, model = load_run(spark, run_folder)
    interactions, known_films = interactions.filter(
        all_not_null(*USER_ITEM_KEY)
    ), _get_model_films(model)
    if fold_in:
        model = recommender.fold_in(model, interactions)
    eligible_users = (
        salted_join(interactions.select(USER_ITEM_KEY), known_films, "item_id")
        .select("user_id")
        .distinct()
    )
    ranked = recommender.recommend(model, interactions, k).join(
        eligible_users, "user_id", "left_semi"
    )
    recommendations = submit(ranked, folder, name)

    def save_unmatched_keys(
        table_name: str, join_key: str, reference: DataFrame
    ) -> None:
        unmatched = (
            interactions.select(join_key)
            .distinct()
            .join(reference, join_key, "left_anti")
        )
        logger.info(
            "%d %s", save_table(unmatched, f"{folder}/{table_name}").count(), table_name
        )

    report_specs = ("unserved_users", "user_id", recommendations), (
        "unknown_films",
        "item_id",
        known_films,
    )
    run_concurrently(
        spark, *(partial(save_unmatched_keys, *args) for args in report_specs)
    )
    return recommendations
