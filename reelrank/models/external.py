"""Batch inference with an externally trained model saved where every executor can read it.

A saved model is a folder of Parquet weight tables plus the function that builds a scorer from them.
Each task loads the folder once; to replace the model, save a new one to the same folder. A mounted
folder is read in place. For any other store, Spark downloads the files once per machine using its
own connectors and credentials. The function is pickled, so loading it can execute arbitrary code:
only load folders that you trust.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import filterfalse
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrow import (
    flatten_values,
    search_sorted_keys,
    parent_row_indices,
)
from reelrank.models.retrieval import RANKED_SCHEMA, rank_block
from reelrank.operators.interactions import interaction_matrix
from reelrank.operators.ranking import TOP_K
from reelrank.session import repartition_by_user
from reelrank.sources.files import total_bytes
from reelrank.sources.model_store import load_model, save_model
from reelrank.sources.tables import Tables, require_columns

Weights = Mapping[str, pa.Table]

# Maps a binary user-by-film matrix (the model's `films`, in id order) to scores of the same shape.
HistoryScorer = Callable[[np.ndarray], np.ndarray]

# Maps a batch of feature rows to one score per row.
RowScorer = Callable[[pa.RecordBatch], np.ndarray]

# Maximum total size of the model files that every task loads.
MAX_MODEL_BYTES = 1 << 30

# This table is keyed by user_id and grows with the log, so Spark joins it to the rows being scored.
USER_TABLE = "users"
_CODE_TABLE = "scorer"

_DECIMALS = 9


def save_scorer(
    build_scorer: Callable[[Weights], HistoryScorer | RowScorer],
    tables: Tables,
    folder: str,
) -> None:
    """Save a model's `tables` together with the function that builds a scorer from them."""
    spark = next(iter(tables.values())).sparkSession
    code_df = spark.range(1, numPartitions=1).select(
        F.lit(cloudpickle.dumps(build_scorer)).alias("code")
    )
    save_model({**tables, _CODE_TABLE: code_df}, folder)


def _is_local_url(url: str) -> bool:
    return urlsplit(url).scheme == "file"


def _read_parquet_file(url: str) -> pa.Table:
    path = unquote(urlsplit(url).path)
    local_path = path if _is_local_url(url) else SparkFiles.get(path.rpartition("/")[2])
    return pq.ParquetFile(local_path).read(use_threads=False)


@dataclass(frozen=True)
class _ModelFiles:
    """File URLs of each table that tasks load. File names are unique, so versions never mix."""

    urls: Mapping[str, list[str]]

    @classmethod
    def of(cls, spark: SparkSession, model: Tables) -> "_ModelFiles":
        require_columns(model, [_CODE_TABLE], "the saved model")
        urls = {
            name: sorted(model[name].inputFiles())
            for name in model
            if name != USER_TABLE
        }
        all_urls = [url for table_urls in urls.values() for url in table_urls]
        if sum(total_bytes(spark, unquote(url)) for url in all_urls) > MAX_MODEL_BYTES:
            raise ValueError(
                "the model is too large for a task; rank it with rank_catalogue"
            )
        for url in filterfalse(_is_local_url, all_urls):
            spark.sparkContext.addFile(url)
        return cls(urls)

    def load(self) -> tuple[Weights, Callable]:
        """Load the tables, with `films` sorted by id, and the scorer factory. Runs on executors."""
        tables = {
            name: pa.concat_tables(map(_read_parquet_file, urls))
            for name, urls in self.urls.items()
        }
        if "films" in tables:
            tables["films"] = tables["films"].sort_by("item_id")
        return tables, pickle.loads(tables.pop(_CODE_TABLE)["code"][0].as_py())


def score_histories(log: DataFrame, model_folder: str, k: int = TOP_K) -> DataFrame:
    """Return each user's top `k` unseen films according to a saved `HistoryScorer`.

    The model covers the item_ids in its `films` table. Users who have seen none of them get no
    rows. Scores are rounded to nine decimals, and films with a non-finite score are excluded.
    """
    model = load_model(log.sparkSession, model_folder)
    require_columns(model["films"].columns, ["item_id"], "the model's table of films")
    model_files = _ModelFiles.of(log.sparkSession, model)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, build_scorer = model_files.load()
        if not len(film_ids := weights["films"]["item_id"].to_numpy()):
            return
        scorer = build_scorer(weights)

        def get_seen_indices(users: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            columns, is_known = search_sorted_keys(
                film_ids, flatten_values(users["seen"])
            )
            return parent_row_indices(users["seen"])[is_known], columns[is_known]

        def score_batch(users: pa.RecordBatch) -> np.ndarray:
            matrix = np.zeros((len(users), len(film_ids)))
            matrix[get_seen_indices(users)] = 1
            return np.asarray(scorer(matrix), np.float64).reshape(matrix.shape)

        eligible_users = (
            batch.take(np.unique(get_seen_indices(batch)[0])) for batch in batches
        )
        films = pa.table({"item_id": film_ids})
        yield from rank_block(
            eligible_users, films, lambda _: score_batch, k, _DECIMALS
        )

    histories = interaction_matrix(log).select(
        "user_id", F.col("item_ids").alias("seen")
    )
    return repartition_by_user(histories).mapInArrow(rank_partition, RANKED_SCHEMA)


def score_rows(df: DataFrame, model_folder: str, keep: list[str]) -> DataFrame:
    """Score each feature row with a saved `RowScorer`, returning the `keep` columns and `score`.

    The scorer also receives the columns of the model's `USER_TABLE`, which are null for unknown
    users. Scores are rounded to nine decimals, and NaN scores become null.
    """
    model = load_model(df.sparkSession, model_folder)
    model_files = _ModelFiles.of(df.sparkSession, model)
    schema = df.select(*keep, F.lit(None).cast("double").alias("score")).schema
    if USER_TABLE in model:
        df = df.join(model[USER_TABLE], "user_id", "left")

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, build_scorer = model_files.load()
        scorer = build_scorer(weights)
        for batch in batches:
            scores = np.asarray(scorer(batch), np.float64).round(_DECIMALS) + 0.0
            yield batch.select(keep).append_column(
                "score", pa.array(scores, from_pandas=True)
            )

    return df.mapInArrow(score_partition, schema)
