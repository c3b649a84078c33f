"""Base class for gradient-trained recommenders: fitting, validation, ranking and reranking."""

import hashlib
from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import flatten_values, list_lengths, to_matrix
from reelrank.functions.numbers import dot
from reelrank.models.blocks import pair_dot_products
from reelrank.models.candidates import CandidateSearch, candidate_recall
from reelrank.models.inner_products import InnerProductSearch
from reelrank.models.interface import FitInputs, Ranker, Recommender
from reelrank.models.learned.trainer import (
    Objective,
    TrainingSchedule,
    Trainer,
    Validator,
)
from reelrank.models.retrieval import RANKED_ARROW_SCHEMA, RANKED_SCHEMA, top_k_per_row
from reelrank.operators.interactions import explode_baskets, user_baskets
from reelrank.operators.metrics import ground_truth_sets, user_metrics
from reelrank.operators.ranking import top_k_per_user
from reelrank.operators.skew import salted_join
from reelrank.session import (
    materialize_bucketed,
    is_small,
    run_concurrently,
    repartition_by_user,
)
from reelrank.sources.tables import Tables


@dataclass(frozen=True)
class LearnedRecommender(TrainingSchedule, Recommender):
    """An embedding model of dimension `size`. It only serves users seen during training.

    By default it ranks the full catalogue. If `candidates` is set, it scores only that many
    co-watched films per user, plus enough popular films to fill the top k.
    """

    size: int = 64
    candidates: int = 0

    def __post_init__(self):
        super().__post_init__()
        if self.size < 1 or self.candidates < 0:
            raise ValueError("size must be at least 1, and candidates at least 0")

    @abstractmethod
    def objective(self, inputs: FitInputs) -> Objective: ...

    def search(self, films: DataFrame) -> Ranker:
        """Return a ranker over all `films`. Its input has the user columns and `seen` films."""
        return InnerProductSearch(films).top_k

    def film_vector(self, pairs: DataFrame) -> Column:
        """Return the film embedding column used to score joined user-film rows."""
        return F.col("embedding")

    def film_choices(
        self,
        films: pa.Table,
        film_rows: np.ndarray,
        users: pa.RecordBatch,
        user_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Executor-side `film_vector`: return an embedding matrix and each pair's index into it."""
        return to_matrix(films["embedding"]), film_rows

    def fit(self, inputs: FitInputs) -> Tables:
        objective, (retrieval_tables, validate), fingerprint = run_concurrently(
            inputs.train.sparkSession,
            partial(self.objective, inputs),
            partial(self._prepare_ranking, inputs),
            partial(self.fingerprint, inputs),
        )
        trainer = Trainer(objective, self, f"{inputs.folder}/{fingerprint}", validate)
        return {**retrieval_tables, **trainer.fit()}

    def ranker(self, model: Tables) -> Ranker:
        serve = self._server(model)
        return lambda history, k: serve(
            repartition_by_user(self._requests(model, history, k)), k
        )

    def fold_in(self, model: Tables, history: DataFrame) -> Tables:
        raise ValueError(f"{type(self).__name__} cannot fold in users; train it again")

    def fingerprint(self, inputs: FitInputs) -> str:
        """Hash the data and settings, so that only a matching training run is resumed."""
        tables = (inputs.train, inputs.valid, inputs.items, inputs.recent_spans)
        tagged_tables = (
            (F.lit(tag), df) for tag, df in enumerate(tables) if df is not None
        )
        row_hashes = (df.select(F.xxhash64(tag, "*")) for tag, df in tagged_tables)
        distinct_hashes = reduce(DataFrame.union, row_hashes).toDF("hash").distinct()
        content_hash = distinct_hashes.agg(F.bit_xor("hash")).first()[0]
        settings = replace(self, epochs=1, patience=1), inputs.k, inputs.valid_metric
        return hashlib.sha256(f"{settings} {content_hash}".encode()).hexdigest()[:16]

    def _requests(
        self, retrieval_tables: Tables, history: DataFrame, k: int
    ) -> DataFrame:
        """Build ranking requests from `history`: each user's `seen` films, or their candidates."""
        baskets = user_baskets(history)
        if self.candidates:
            retrieved = CandidateSearch(self.candidates, at_least=k).retrieve(
                retrieval_tables, baskets
            )
            return user_baskets(retrieved)
        return baskets.withColumnRenamed("item_ids", "seen")

    def _best_candidates(
        self, batches: Iterator[pa.RecordBatch], films: pa.Table, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each user's top `k` candidates in `films`, on an executor.

        `item_ids` must be sorted in ascending order.
        """
        film_ids = pd.Index(films["item_id"].to_numpy())
        for users in (batch for batch in batches if len(batch) and len(films)):
            lengths = list_lengths(users["item_ids"])
            is_candidate = np.arange(lengths.max()) < lengths[:, None]
            film_rows = np.full(is_candidate.shape, -1)
            film_rows[is_candidate] = film_ids.get_indexer(
                flatten_values(users["item_ids"])
            )
            is_known = film_rows >= 0
            scores = np.full(film_rows.shape, -np.inf)
            user_rows = np.nonzero(is_known)[0]
            film_vectors, vector_indices = self.film_choices(
                films, film_rows[is_known], users, user_rows
            )
            vectors = np.vstack([film_vectors, to_matrix(users["embedding"])])
            scores[is_known] = pair_dot_products(
                vectors, len(film_vectors) + user_rows, vector_indices
            )
            user_rows, positions, ranks = top_k_per_row(scores, k)
            top_item_ids = film_ids.to_numpy()[film_rows[user_rows, positions]]
            columns = [
                users["user_id"].to_numpy()[user_rows],
                ranks,
                top_item_ids,
                scores[user_rows, positions],
            ]
            yield pa.record_batch(columns, schema=RANKED_ARROW_SCHEMA)

    def _server(self, model: Tables) -> Ranker:
        users, films = model["users"], model["films"]

        def rerank_with_join(candidates: DataFrame, k: int) -> DataFrame:
            user_embeddings = users.withColumnRenamed("embedding", "user_embedding")
            pairs = salted_join(
                explode_baskets(candidates).join(user_embeddings, "user_id"),
                films,
                "item_id",
            )
            score = dot("user_embedding", self.film_vector(pairs)).alias("score")
            return top_k_per_user(pairs.select("user_id", "item_id", score), k)

        def rerank_with_broadcast(candidates: DataFrame, k: int) -> DataFrame:
            sorted_candidates = candidates.withColumn(
                "item_ids", F.sort_array("item_ids")
            )
            return sorted_candidates.join(users, "user_id").mapInArrow(
                lambda batches: self._best_candidates(
                    batches, broadcast_films.value, k
                ),
                RANKED_SCHEMA,
            )

        # Broadcast a small film table to avoid exploding the candidate arrays. Join a large one.
        if self.candidates and is_small(films):
            broadcast_films = films.sparkSession.sparkContext.broadcast(
                films.toArrow().combine_chunks()
            )
            return rerank_with_broadcast
        if self.candidates:
            return rerank_with_join
        search = self.search(films)
        return lambda seen, k: search(seen.join(users, "user_id"), k)

    def _prepare_ranking(self, inputs: FitInputs) -> tuple[Tables, Validator | None]:
        """Return the retrieval tables and a validator whose inputs are materialized only once."""
        tables, k = {}, inputs.k
        if self.candidates:
            tables |= CandidateSearch(self.candidates, at_least=k).fit(inputs.baskets())
        if inputs.valid.isEmpty():
            return tables, None
        # Force a bucketed sort-merge join, even if the files look small enough to broadcast.
        requests = materialize_bucketed(
            self._requests(tables, inputs.train, k), "user_id"
        ).hint("merge")
        ground_truth = materialize_bucketed(
            ground_truth_sets(inputs.valid), "user_id"
        ).hint("merge")
        if self.candidates:
            tables["candidate_recall"] = candidate_recall(
                explode_baskets(requests), inputs.valid
            )

        def validate(embeddings: Tables) -> DataFrame:
            metrics = user_metrics(
                self._server(embeddings)(requests, k), ground_truth, k
            )
            score = F.col(inputs.valid_metric).alias("score")
            return metrics.select("user_id", "item_ids", "recall", score)

        return tables, validate
