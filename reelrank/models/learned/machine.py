"""A second-order factorization machine (Rendle, 2010) trained with logistic loss.

Every feature has a linear weight and a factor vector, stored as one array. An example consists of
three feature bags: user, film and context. Each bag is sum-pooled once, so an example costs three
dot products regardless of its feature count. The context is the remaining columns of the
interaction log. Negative samples inherit it from their positive, except for the recent-release
flag, which is computed per film. A positive has the same total weight as all of its negatives.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_sorted_structs
from reelrank.functions.arrow import (
    flatten_values,
    from_matrix,
    parent_row_indices,
    to_matrix,
)
from reelrank.models.blocks import (
    CONTEXT,
    FEATURE,
    FILM,
    NODE,
    USER,
    pair_dot_products,
    places,
    spread,
    pair_dot_product_gradient,
)
from reelrank.models.interface import FitInputs, Ranker
from reelrank.models.learned.examples import (
    Batch,
    Examples,
    ExampleTable,
    Stratum,
    BlockTask,
)
from reelrank.models.learned.features import (
    SIDE_FEATURE_VALUE,
    entries,
    feature_entry,
    film_feature_entries,
)
from reelrank.models.learned.model import LearnedRecommender
from reelrank.models.learned.trainer import Objective
from reelrank.models.retrieval import CatalogueRanker, Scorer
from reelrank.models.vectors import dot_product
from reelrank.operators.catalogue import join_attributes
from reelrank.operators.interactions import VIEW_KEY, first_views
from reelrank.operators.negatives import SAMPLING_WEIGHTS, film_sampling_weights
from reelrank.operators.release import (
    RECENT_FLAG,
    RECENT_SPANS,
    SPAN_BOUND_COLUMNS,
    is_recent,
)
from reelrank.session import materialize
from reelrank.sources.tables import Tables

# Sentinel for a null timestamp: it falls in no span, and a span that starts at it is empty.
_NEVER_TS = np.iinfo(np.int64).max

_EMBEDDING_SCHEMA = (
    "kind int, id bigint, ts bigint, recent_from bigint, recent_until bigint, again_from bigint,"
    " again_until bigint, embedding array<double>, recent_embedding array<double>"
)


def _recent_release_mask(
    films: pa.Table, rows: np.ndarray | slice, timestamps: np.ndarray
) -> np.ndarray:
    """Return a mask of which `rows` of `films` are recent releases at `timestamps`."""
    span_masks = []
    for start_col, end_col in RECENT_SPANS:
        starts = films[start_col].fill_null(_NEVER_TS)
        ends = films[end_col].fill_null(-_NEVER_TS)
        span_masks.append(
            (starts.to_numpy()[rows] <= timestamps)
            & (timestamps < ends.to_numpy()[rows])
        )
    return np.logical_or(*span_masks)


class _FeatureBags:
    """Sparse feature bags: one per user, followed by one per selected row of a block."""

    def __init__(self, user_ids: np.ndarray, block: pa.Table, rows: np.ndarray):
        feature_lists = block["features"].take(rows)
        user_indices = np.arange(len(user_ids))
        feature_codes, feature_ids = pd.factorize(flatten_values(feature_lists))
        self.nodes = {USER: user_ids, FEATURE: feature_ids}
        self.count = len(user_indices) + len(rows)
        self.bag = np.r_[
            user_indices, len(user_indices) + parent_row_indices(feature_lists)
        ]
        self._feature = np.r_[user_indices, len(user_indices) + feature_codes]
        self._value = np.r_[
            np.ones(len(user_indices)), flatten_values(block["values"].take(rows))
        ]

    def summed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's factor sum and its score (linear plus within-bag pairwise terms)."""
        weights = vectors[:, 0]
        factors = vectors[:, 1:].copy()
        values = self._value
        sums = spread(factors, self._feature, self.bag, values, self.count)
        squared_norms = np.vecdot(factors, factors)[self._feature]
        unary_terms = values * weights[self._feature] - values**2 * squared_norms / 2
        return (
            sums,
            np.bincount(self.bag, unary_terms, self.count) + np.vecdot(sums, sums) / 2,
        )

    def gradient(
        self, vectors: np.ndarray, sum_grad: np.ndarray, bag_grad: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the gradients of the bags' factor sums and weights to each node."""
        features = self._feature
        values = self._value
        n_nodes = len(vectors)
        weight_grad = bag_grad[self.bag] * values
        factor_grad = spread(sum_grad, self.bag, features, values, n_nodes)
        factor_grad -= (
            vectors[:, 1:]
            * np.bincount(features, weight_grad * values, n_nodes)[:, None]
        )
        return np.column_stack(
            [np.bincount(features, weight_grad, n_nodes), factor_grad]
        )


def _build_logistic_batch(negatives: int, block: pa.Table, examples: Examples) -> Batch:
    film_rows = places(block, FILM, examples.item_ids)
    recent_mask = _recent_release_mask(
        block, film_rows, flatten_values(block["times"])[examples.pairs]
    )
    context_rows = places(
        block, CONTEXT, flatten_values(block["contexts"])[examples.pairs] + recent_mask
    )
    users, user_ids = pd.factorize(examples.user_ids)
    codes, rows = pd.factorize(np.r_[film_rows, context_rows])
    bags, (films, contexts) = _FeatureBags(user_ids, block, rows), np.split(
        len(user_ids) + codes, 2
    )

    # Each example has a user-film term, plus user-context and film-context terms if it has context.
    with_context = np.flatnonzero(np.bincount(bags.bag, minlength=bags.count)[contexts])
    example_indices = np.r_[np.arange(len(users)), with_context, with_context]
    left = np.r_[users, users[with_context], films[with_context]]
    right = np.r_[films, contexts[with_context], contexts[with_context]]
    signed_weights = np.where(examples.positive, -negatives, 1)

    def loss(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums, bag_scores = bags.summed(vectors)
        cross_terms = np.bincount(example_indices, pair_dot_products(sums, left, right))
        signed_logits = np.sign(signed_weights) * (
            cross_terms + bag_scores[users] + bag_scores[films] + bag_scores[contexts]
        )
        logit_grad = signed_weights * (0.5 + 0.5 * np.tanh(signed_logits / 2))
        bag_grad = sum(
            np.bincount(indices, logit_grad, bags.count)
            for indices in (users, films, contexts)
        )
        sum_grad = bag_grad[:, None] * sums + pair_dot_product_gradient(
            sums, left, right, logit_grad[example_indices]
        )
        return np.abs(signed_weights) * np.logaddexp(0, signed_logits), bags.gradient(
            vectors, sum_grad, bag_grad
        )

    return Batch(bags.nodes, loss)


def _embed_block(block: pa.Table) -> BlockTask:
    """Build the task that computes embeddings for a block's users and the films it owns.

    Users are embedded in their latest context, and films both with and without the recent flag.
    An embedding is a bag's factor sum plus its score as a bias term. Users append `score, 1` and
    films append `1, score`, so their dot product equals the full model score.
    """
    users = np.flatnonzero(block["kind"].to_numpy() == USER)
    films = np.flatnonzero(block["own"].fill_null(False).to_numpy())
    rows = block.select([*NODE, "ts", *SPAN_BOUND_COLUMNS, "context"]).take(
        np.r_[users, films]
    )
    context_codes, context_rows = pd.factorize(
        places(block, CONTEXT, rows["context"].to_numpy())
    )
    bags = _FeatureBags(
        rows["id"].to_numpy()[: len(users)], block, np.r_[films, context_rows]
    )
    row_bags = np.arange(len(rows))
    is_user = rows["kind"].to_numpy() == USER

    def append_bias(sums: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [sums, np.where(is_user, scores, 1), np.where(is_user, 1, scores)]
        )

    def compute(vectors: np.ndarray) -> pa.Table:
        (sums, bag_scores), context_bags = (
            bags.summed(vectors),
            len(row_bags) + context_codes,
        )
        joint_scores = (
            bag_scores[row_bags]
            + bag_scores[context_bags]
            + pair_dot_products(sums, row_bags, context_bags)
        )
        context_embeddings = append_bias(
            sums[row_bags] + sums[context_bags], joint_scores
        )
        base_embeddings = np.where(
            is_user[:, None],
            context_embeddings,
            append_bias(sums[row_bags], bag_scores[row_bags]),
        )
        embedded = rows.drop_columns("context").append_column(
            "embedding", from_matrix(base_embeddings)
        )
        return embedded.append_column(
            "recent_embedding", from_matrix(context_embeddings)
        )

    return BlockTask(bags.nodes, compute)


def _context_id(feature_entries: Column) -> Column:
    """Hash a context to an even ID. ID + 1 identifies the same context with the recent flag."""
    return F.xxhash64(feature_entries).bitwiseAND(-2)


def _bag_columns(feature_entries: Column) -> list[Column]:
    return [
        feature_entries["feature"].alias("features"),
        feature_entries["value"].alias("values"),
    ]


class _LogisticLoss(Objective):
    def __init__(self, model: "FactorizationMachine", inputs: FitInputs):
        self.width = model.size + 1
        self._negatives = model.negatives
        self._spans = inputs.recent_spans
        self._nothing = entries(inputs.train, [], "log")
        users = materialize(self._users(inputs.train))
        films = materialize(self._films(users, model.sampling, inputs.items))
        contexts = self._contexts(
            users.select("id", F.explode("listed")).toDF("user_id", "listed")
        )
        empty_context = self._contexts(
            films.limit(1).select(self._nothing.alias("listed"))
        )
        feature_lists = films.select("features").union(contexts.select("features"))
        features = feature_lists.select(
            F.lit(FEATURE), F.explode("features")
        ).distinct()
        nodes = users.select(F.lit(USER), "id").union(features).toDF(*NODE)
        all_contexts = contexts.unionByName(empty_context, allowMissingColumns=True)
        examples_per_pair = model.examples_per_pair()
        self.table = ExampleTable(
            users.drop("listed"), films, nodes, examples_per_pair, all_contexts
        )

    def _users(self, train: DataFrame) -> DataFrame:
        """Aggregate each user's views, latest `ts` and `context`, and distinct contexts (`listed`)."""
        excluded_cols = VIEW_KEY if self._spans is None else [*VIEW_KEY, RECENT_FLAG]
        context_entries = entries(
            train, [name for name in train.columns if name not in excluded_cols], "log"
        )
        pairs = first_views(train).select(*VIEW_KEY, context_entries.alias("listed"))
        context = _context_id(F.col("listed")).alias("context")
        timestamp = F.nvl("ts", F.lit(_NEVER_TS))
        users = pairs.groupBy(F.col("user_id").alias("id")).agg(
            collect_sorted_structs("item_id", timestamp.alias("time"), context).alias(
                "pairs"
            ),
            F.max(F.struct("ts", "item_id", context)).alias("last"),
            F.collect_set("listed").alias("listed"),
        )
        array_exprs = (
            "pairs.item_id AS item_ids",
            "pairs.time AS times",
            "pairs.context AS contexts",
        )
        latest_exprs = f"nvl(last.ts, {_NEVER_TS}) AS ts", "last.context"
        return users.selectExpr("id", *array_exprs, *latest_exprs, "listed")

    def _films(
        self, users: DataFrame, sampling: str, items: DataFrame | None
    ) -> DataFrame:
        """Return each film's sampling weight, feature bag, spans and recent-flag-only `context`."""
        weights = film_sampling_weights(
            users.withColumnRenamed("id", "user_id"), sampling
        )
        feature_entries = collect_sorted_structs("feature", "value").alias("listed")
        bags = (
            film_feature_entries(weights.select("item_id"), items)
            .groupBy("item_id")
            .agg(feature_entries)
        )
        with_null_spans = weights.withColumns(
            dict.fromkeys(SPAN_BOUND_COLUMNS, F.lit(None).cast("bigint"))
        )
        films = (
            join_attributes(with_null_spans, bags)
            if self._spans is None
            else join_attributes(weights, bags, self._spans)
        )
        recent_context = (_context_id(self._nothing) + 1).alias("context")
        renamed = films.withColumnRenamed("item_id", "id")
        return renamed.select(
            "id",
            "mass",
            *_bag_columns(F.col("listed")),
            *SPAN_BOUND_COLUMNS,
            recent_context,
        )

    def _contexts(self, df: DataFrame) -> DataFrame:
        """Expand each row's `listed` entries into two bags, without and with the recent flag."""
        base_entries = F.col("listed")
        is_flagged = F.col("flagged") == 1
        flagged_entries = F.array_append(
            base_entries, feature_entry(RECENT_FLAG, F.lit(1), SIDE_FEATURE_VALUE)
        )
        bag = (
            base_entries
            if self._spans is None
            else F.when(is_flagged, flagged_entries).otherwise(base_entries)
        )
        node_cols = F.lit(CONTEXT).alias("kind"), (
            _context_id(base_entries) + F.col("flagged")
        ).alias("id")
        exploded = df.withColumn("flagged", F.explode(F.lit([0, 1])))
        return exploded.select(
            *df.drop("listed").columns, *node_cols, *_bag_columns(bag)
        )

    def gradient(self, outputs: DataFrame, stratum: Stratum) -> DataFrame:
        return self.table.gradient(
            outputs, stratum, partial(_build_logistic_batch, self._negatives)
        )

    def embeddings(self, outputs: DataFrame) -> Tables:
        """Return the embedding tables. Users take the context and timestamp of their latest view."""
        embedded = materialize(
            self.table.apply(outputs, _embed_block, _EMBEDDING_SCHEMA)
        )

        def select_kind(kind: int, id_col: str, *recency_cols: str) -> DataFrame:
            extra_cols = () if self._spans is None else recency_cols
            return embedded.where(f"kind = {kind}").select(
                F.col("id").alias(id_col), "embedding", *extra_cols
            )

        films = select_kind(FILM, "item_id", "recent_embedding", *SPAN_BOUND_COLUMNS)
        return {"users": select_kind(USER, "user_id", "ts"), "films": films}


def _make_recency_scorer(films: pa.Table) -> Scorer:
    """Build a dot-product scorer that uses `recent_embedding` for films recent at the user's `ts`."""
    base_scorer = dot_product(films)
    recent_scorer = dot_product(pa.table({"embedding": films["recent_embedding"]}))

    def score(users: pa.RecordBatch) -> np.ndarray:
        recent_mask = _recent_release_mask(
            films, slice(None), users["ts"].to_numpy()[:, None]
        )
        return np.where(recent_mask, recent_scorer(users), base_scorer(users))

    return score


@dataclass(frozen=True)
class FactorizationMachine(LearnedRecommender):
    """Factorization machine over user, film and all side features.

    `sampling` selects the negative sampling distribution.
    """

    size: int = 32
    learning_rate: float = 0.1
    l2: float = 8.0
    sampling: str = "uniform"

    def __post_init__(self):
        super().__post_init__()
        if self.sampling not in SAMPLING_WEIGHTS:
            raise ValueError(f"sampling must be one of {', '.join(SAMPLING_WEIGHTS)}")

    def objective(self, inputs: FitInputs) -> Objective:
        return _LogisticLoss(self, inputs)

    def search(self, films: DataFrame) -> Ranker:
        if "recent_embedding" not in films.columns:
            return super().search(films)
        catalogue = CatalogueRanker(films)
        return lambda users, k: catalogue.top_k(users, _make_recency_scorer, k)

    def film_vector(self, pairs: DataFrame) -> Column:
        base_embedding = super().film_vector(pairs)
        if "recent_embedding" not in pairs.columns:
            return base_embedding
        return F.when(is_recent(F.col("ts")) == 1, F.col("recent_embedding")).otherwise(
            base_embedding
        )

    def film_choices(
        self,
        films: pa.Table,
        film_rows: np.ndarray,
        users: pa.RecordBatch,
        user_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        base_embeddings, film_rows = super().film_choices(
            films, film_rows, users, user_rows
        )
        if "recent_embedding" not in films.column_names:
            return base_embeddings, film_rows
        recent_mask = _recent_release_mask(
            films, film_rows, users["ts"].to_numpy()[user_rows]
        )
        return (
            np.vstack([base_embeddings, to_matrix(films["recent_embedding"])]),
            film_rows + len(films) * recent_mask,
        )
