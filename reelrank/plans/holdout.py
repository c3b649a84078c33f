"""Split an interaction log into a training set and two test sets, and save them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.interactions import VIEW_KEY, drop_null_rows, first_views
from reelrank.operators.splits import BOARDS, TRAIN, hide_test_pairs
from reelrank.operators.timeline import number_first_views
from reelrank.session import materialize, task_count_for
from reelrank.sources.model_store import save_model


def write_test_sets(
    log: DataFrame, output_dir: str, train_ratio: int = 100, seed: int = 42
) -> DataFrame:
    """Write all splits together to `output_dir` and return each user-film pair with its `split`.

    The `train_ratings` and `heldout_ratings` tables let other jobs use the directory as input.
    `summary` holds the row and user counts of each split.
    """
    num_tasks = task_count_for(log)
    numbered = number_first_views(
        first_views(drop_null_rows(log), num_tasks), tasks=num_tasks
    )
    pairs = materialize(hide_test_pairs(numbered, train_ratio, seed))
    split = F.col("split")
    count_exprs = F.count("user_id").alias("n_rows"), F.count_distinct("user_id").alias(
        "n_users"
    )
    split_names = log.sparkSession.tvf.explode(F.lit([TRAIN, *BOARDS])).toDF("split")
    tables = {
        "train_ratings": pairs.filter(split == TRAIN).select(VIEW_KEY),
        "heldout_ratings": pairs.filter(split != TRAIN).select(
            *VIEW_KEY, split.alias("board")
        ),
        "summary": split_names.join(
            pairs.groupBy("split").agg(*count_exprs), "split", "left"
        ).fillna(0),
    }
    save_model({f"{name}.parquet": df for name, df in tables.items()}, output_dir)
    return pairs
