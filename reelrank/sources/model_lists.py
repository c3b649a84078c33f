"""Read and write ranked lists as Parquet partitioned by model, with one ordered list per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs
from reelrank.sources.files import publishing

_SCHEMA = (
    "model_name string, user_id bigint, item_ids array<bigint>, scores array<double>"
)


def write_model_lists(rankings_df: DataFrame, folder: str) -> None:
    """Write (model_name, user_id, rank, item_id, score) rows under `folder/model=NAME`."""
    ranked_items = collect_sorted_structs("rank", "item_id", "score").alias("places")
    lists_df = rankings_df.groupBy("model_name", "user_id").agg(ranked_items)
    # Also store the model name as a data column, since not every string round-trips through a
    # partition path.
    output_df = lists_df.select(
        "model_name",
        "user_id",
        F.col("places.item_id").alias("item_ids"),
        F.col("places.score").alias("scores"),
        F.col("model_name").alias("model"),
    )
    with publishing(rankings_df.sparkSession, folder) as staging:
        output_df.write.partitionBy("model").parquet(staging)


def read_model_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read every model's ranked lists in `folder` as (model_name, user_id, item_ids, scores)."""
    return spark.read.schema(_SCHEMA).parquet(folder).drop("model")
