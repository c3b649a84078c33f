"""Recommendation jobs for count-based, closed-form and embedding-based models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models import cooccurrence
from reelrank.models.candidates import CandidateSearch, recall_by_depth
from reelrank.models.external import score_histories
from reelrank.models.graph import lightgcn_propagate
from reelrank.models.popularity import fit_popularity, recommend_popular
from reelrank.models.recommenders import (
    NeighbourEase,
    SparseLinear,
    Transitions,
    make_recommender,
)
from reelrank.models.retrieval import ScoringModel
from reelrank.models.stand_ins import save_autoencoder, save_feature_model
from reelrank.models.vector_index import approx_recommendations, build_index
from reelrank.models.vectors import (
    EMBEDDING_SIZE,
    recency_weighted_mean,
    score_with_model,
    filter_valid_vectors,
)
from reelrank.operators.interactions import (
    USER_ITEM_KEY,
    VIEW_KEY,
    all_not_null,
    user_baskets,
)
from reelrank.plans.experiment import fit_whole_log, submit
from reelrank.plans.merges import CooccurrenceCounts
from reelrank.plans.reranking import rerank_and_submit
from reelrank.plans.saved_run import recommend_from_run
from reelrank.plans.submissions import (
    blend_static_and_sequential,
    save_factor_model,
    submit_factor_model,
    submit_from_counts,
    submit_new_users,
)
from reelrank.queries import sql_parts as sql
from reelrank.session import materialize, new_work_folder
from reelrank.sources.model_store import save_table
from reelrank.sources.tables import parquet_tables, read_table

logger = logging.getLogger(__name__)

CANDIDATE_DEPTHS = [10, 25, 50, 100, 200]


def _fit_and_submit(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    folder = out_dir or new_work_folder(spark, name)
    ratings = read_table(spark, data_dir, "train_ratings")
    recommender = make_recommender(name)
    return submit(
        recommender.recommend(fit_whole_log(recommender, ratings, folder), ratings),
        folder,
        name,
    )


def popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most popular unseen films to each user, as a baseline for other models."""
    baskets = materialize(user_baskets(read_table(spark, data_dir, "train_ratings")))
    return recommend_popular(baskets, fit_popularity(baskets))


POPULARITY_RECOMMENDATIONS_SQL = sql.top_k_unseen(f"""
    SELECT user_id, unnest((
        SELECT list(film) FROM (
            SELECT item_id, count(*) AS score FROM {sql.SEEN_PAIRS} GROUP BY item_id
        ) film
    ), recursive := true)
    FROM (SELECT DISTINCT user_id FROM {sql.SEEN_PAIRS})
""")


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's top 20 co-occurring films, with the counts used by the linear models."""
    return cooccurrence.item_cooccurrence(read_table(spark, data_dir, "train_ratings"))


ITEM_COOCCURRENCE_SQL = f"""
    WITH audiences AS (SELECT item_id, count(*) AS n FROM {sql.SEEN_PAIRS} GROUP BY item_id)
    SELECT w.*, a.n AS src_users, b.n AS dst_users FROM {sql.neighbours(sql.SEEN_PAIRS)} w
    JOIN audiences a ON a.item_id = src_item JOIN audiences b ON b.item_id = dst_item
"""


def approx_item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each film's top 20 co-occurring films from a random sample of its viewers."""
    return cooccurrence.approx_item_neighbours(
        read_table(spark, data_dir, "train_ratings")
    )


def cooccurrence_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the item co-occurrence model and submit the top ten unseen films per user."""
    return _fit_and_submit(spark, data_dir, out_dir, "cooccurrence")


COOCCURRENCE_SUBMISSION_SQL = sql.top_k_unseen(
    sql.neighbour_scores(sql.SEEN_PAIRS, sql.neighbours(sql.SEEN_PAIRS))
)


def ease_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit EASE, a closed-form linear autoencoder, on all ratings and submit ten films per user."""
    return _fit_and_submit(spark, data_dir, out_dir, "ease")


def refresh_ease_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into stored co-occurrence counts, fit EASE from counts alone, and submit."""
    folder = out_dir or new_work_folder(spark, "ease-refresh")
    tables = parquet_tables(spark, data_dir)
    counts = CooccurrenceCounts(spark, folder)
    counts.initialize(tables["train_ratings"])
    counts.update(tables["rating_feed"])
    return submit_from_counts(counts, folder)


def recommend_from_saved_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Recommend films to existing and new users from a saved run.

    If `run_dir` is omitted, first fit EASE on the training ratings and use that run.
    """
    folder = out_dir or new_work_folder(spark, "saved-run")
    tables = parquet_tables(spark, data_dir)
    ratings = (
        tables["train_ratings"].select(VIEW_KEY).filter(all_not_null(*USER_ITEM_KEY))
    )
    if run_dir is None:
        run_dir = f"{folder}/run"
        fit_whole_log(make_recommender("ease"), ratings, run_dir)
    recommendations = recommend_from_run(
        run_dir, ratings.union(tables["rating_feed"].select(VIEW_KEY)), folder
    )
    existing_users = (
        ratings.select("user_id").distinct().withColumn("new_user", F.lit(False))
    )
    return recommendations.join(existing_users, "user_id", "left").fillna(
        {"new_user": True}
    )


def sparse_linear_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit sparse non-negative weights (ADMM SLIM) on all ratings and submit ten films per user."""
    return _fit_and_submit(spark, data_dir, out_dir, "admmslim")


def ease_neighbour_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save EASE weights per film, restricted to each film's 50 nearest neighbours."""
    folder = out_dir or new_work_folder(spark, "ease-neighbours")
    ratings = read_table(spark, data_dir, "train_ratings")
    return fit_whole_log(NeighbourEase(), ratings, folder)["weights"]


def sparse_linear_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save sparse non-negative film weights, and report targets that did not converge."""
    folder = out_dir or new_work_folder(spark, "sparse-linear")
    ratings = read_table(spark, data_dir, "train_ratings")
    weights = fit_whole_log(SparseLinear(), ratings, folder)["weights"]
    unconverged = weights.filter("NOT converged").select("dst_item").distinct()
    if count := save_table(unconverged, f"{folder}/unconverged").count():
        logger.warning("%d targets did not converge; see %s/unconverged", count, folder)
    return weights.drop("converged")


def next_item_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count item-to-item transitions and recommend unseen successors of each user's last film."""
    ratings = read_table(spark, data_dir, "train_ratings")
    recommender = Transitions()
    model = fit_whole_log(
        recommender, ratings, out_dir or new_work_folder(spark, "transitions")
    )
    return recommender.recommend(model, ratings)


_SUCCESSOR_SCORES = f"""
    SELECT user_id, dst_item AS item_id, score, src_item AS last_item
    FROM {sql.NUMBERED_VIEWS} v JOIN (
        SELECT a.item_id AS src_item, b.item_id AS dst_item, count(*) AS score
        FROM {sql.NUMBERED_VIEWS} a JOIN {sql.NUMBERED_VIEWS} b
          ON a.user_id = b.user_id AND a.seq_no + 1 = b.seq_no AND a.item_id <> b.item_id
        GROUP BY ALL
    ) ON v.item_id = src_item
    WHERE seq_no = n
"""

NEXT_ITEM_RECOMMENDATIONS_SQL = sql.top_k_unseen(_SUCCESSOR_SCORES)


def static_sequential_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the top 20 results of the co-occurrence and next-item models by Borda count."""
    ratings = read_table(spark, data_dir, "train_ratings")
    return blend_static_and_sequential(ratings).drop("n_models")


STATIC_SEQUENTIAL_BLEND_SQL = sql.top_k_per_group(
    f"""
    WITH pairs AS (SELECT DISTINCT user_id, item_id FROM {sql.NON_NULL_ROWS})
    SELECT user_id, item_id, (42 - coalesce(a.rank, 21) - coalesce(b.rank, 21)) / 20 AS points,
           a.rank AS static_rank, b.rank AS sequential_rank
    FROM ({sql.top_k_unseen(sql.neighbour_scores("pairs", sql.neighbours("pairs")), "pairs", 20)}) a
    FULL JOIN ({sql.top_k_unseen(_SUCCESSOR_SCORES, "pairs", 20)}) b USING (user_id, item_id)
    """,
    "points DESC, item_id",
)


def saved_model_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all user-item pairs with a saved factor model and submit ten unseen films per user."""
    folder = out_dir or new_work_folder(spark, "factors")
    tables = parquet_tables(spark, data_dir)
    save_factor_model(tables["user_vectors"], tables["film_vectors"], f"{folder}/model")
    return submit_factor_model(f"{folder}/model", tables["train_ratings"], folder)


_ALL_FILMS = f"(SELECT list(film) FROM {sql.usable_vectors('film_vectors')} film)"

SAVED_MODEL_SUBMISSION_SQL = sql.top_k_unseen(f"""
    SELECT user_id, film.item_id, list_dot_product(embedding, film.embedding) AS score
    FROM (SELECT *, unnest({_ALL_FILMS}) AS film FROM {sql.usable_vectors("user_vectors")})
""")


def new_user_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fold in users missing from the saved factor model and submit ten films for each."""
    folder = out_dir or new_work_folder(spark, "new-users")
    tables = parquet_tables(spark, data_dir)
    save_factor_model(tables["user_vectors"], tables["film_vectors"], f"{folder}/model")
    views = (
        tables["train_ratings"]
        .select(USER_ITEM_KEY)
        .union(tables["rating_feed"].select(USER_ITEM_KEY))
    )
    return submit_new_users(f"{folder}/model", views, folder)


def approx_vector_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve ten unseen films per user from an approximate nearest neighbour index."""
    tables = parquet_tables(spark, data_dir)
    user_vectors = filter_valid_vectors(tables["user_vectors"])
    film_vectors = filter_valid_vectors(tables["film_vectors"])
    return approx_recommendations(
        user_vectors, build_index(film_vectors), tables["train_ratings"]
    )


def score_sequences_with_model(
    spark: SparkSession, data_dir: str, model: ScoringModel = recency_weighted_mean
) -> DataFrame:
    """Score each user's latest sequence with a trained `model` and return ten unseen films."""
    tables = parquet_tables(spark, data_dir)
    return score_with_model(
        tables["train_ratings"], filter_valid_vectors(tables["film_vectors"]), model
    )


def score_histories_with_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each user's full history with a saved autoencoder and submit ten unseen films."""
    folder = out_dir or new_work_folder(spark, "autoencoder")
    tables = parquet_tables(spark, data_dir)
    if model_dir is None:
        model_dir = f"{folder}/model"
        save_autoencoder(tables["film_vectors"], model_dir)
    return submit(
        score_histories(tables["train_ratings"], model_dir), folder, "autoencoder"
    )


_FILM_COMPONENTS = f"""(
    SELECT item_id, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS place
    FROM {sql.usable_vectors("film_vectors")}
)"""

SCORE_HISTORIES_WITH_MODEL_SQL = sql.top_k_unseen(f"""
    WITH codes AS (
        SELECT user_id, list(x ORDER BY place) AS code
        FROM (SELECT user_id, place, tanh(sum(x) / sqrt(count(*))) AS x
              FROM {sql.SEEN_PAIRS} JOIN {_FILM_COMPONENTS} USING (item_id) GROUP BY user_id, place)
        GROUP BY user_id
    ), logits AS (
        SELECT user_id, film.item_id, list_dot_product(code, film.embedding) AS logit,
               logit - max(logit) OVER (PARTITION BY user_id) AS shifted
        FROM (SELECT *, unnest({_ALL_FILMS}) AS film FROM codes)
    )
    SELECT user_id, item_id,
           round(shifted - ln(sum(exp(shifted)) OVER (PARTITION BY user_id)), 9) AS score
    FROM logits
""")


def _candidates_sql(size: int) -> str:
    scores = sql.neighbour_scores(sql.SEEN_PAIRS, sql.neighbours(sql.SEEN_PAIRS))
    return f"""(SELECT user_id, item_id, rank AS candidate_rank
                FROM ({sql.top_k_unseen(scores, k=size)}))"""


def candidate_recall_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate recall per test set at depths 10 to 200, an upper bound for rerankers."""
    tables = parquet_tables(spark, data_dir)
    search = CandidateSearch(max(CANDIDATE_DEPTHS))
    candidates = search.from_log(tables["train_ratings"])
    return recall_by_depth(candidates, tables["heldout_ratings"], CANDIDATE_DEPTHS)


CANDIDATE_RECALL_BY_DEPTH_SQL = f"""
    WITH truth AS (
        SELECT DISTINCT board, user_id, item_id, unnest({CANDIDATE_DEPTHS}) AS depth
        FROM heldout_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    )
    SELECT board, depth, count(*) AS n_users, avg(share) AS recall
    FROM (SELECT board, depth, count(*) FILTER (candidate_rank <= depth) / count(*) AS share
          FROM truth LEFT JOIN {_candidates_sql(max(CANDIDATE_DEPTHS))} USING (user_id, item_id)
          GROUP BY board, depth, user_id)
    GROUP BY board, depth
"""


def rerank_candidates_with_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rerank each user's 100 co-occurrence candidates with a saved feature model and submit ten."""
    folder = out_dir or new_work_folder(spark, "rerank")
    tables = parquet_tables(spark, data_dir)
    if model_dir is None:
        model_dir = f"{folder}/model"
        save_feature_model(tables, model_dir)
    return rerank_and_submit(tables, model_dir, folder)


RERANK_CANDIDATES_WITH_MODEL_SQL = sql.top_k_per_group(
    f"""
    WITH links AS (
        SELECT *, count(*) OVER (PARTITION BY field, token) AS n_films,
               count(*) OVER (PARTITION BY field, item_id) AS n_tokens
        FROM (SELECT item_id, 0 AS field, genre AS token FROM {sql.FILM_GENRES}
              UNION SELECT item_id, 1, CAST(director_id AS VARCHAR) FROM {sql.credits("director")}
              UNION SELECT item_id, 2, CAST(writer_id AS VARCHAR) FROM {sql.credits("writer")})
    ), tokens AS (
        SELECT field, token, place, sum(x / n_films) AS x
        FROM links JOIN {_FILM_COMPONENTS} USING (item_id) GROUP BY field, token, place
    ), fields AS (
        SELECT item_id, place, sum(x / n_tokens) AS x FROM links JOIN tokens USING (field, token)
        GROUP BY item_id, field, place
        UNION ALL SELECT item_id, place, x FROM {_FILM_COMPONENTS}
    ), films AS (
        SELECT item_id, list(total ORDER BY place) AS summed, sum(total ^ 2 - squares) / 2 AS alone
        FROM (SELECT item_id, place, sum(x) AS total, sum(x * x) AS squares
              FROM fields GROUP BY ALL)
        GROUP BY item_id
    )
    SELECT user_id, item_id,
           round(coalesce(alone, 0) + coalesce(list_dot_product(embedding, summed), 0), 9) AS score,
           candidate_rank
    FROM {_candidates_sql(100)} LEFT JOIN films USING (item_id)
    LEFT JOIN {sql.usable_vectors("user_vectors")} USING (user_id)
    """,
    "score DESC, item_id",
)


def graph_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two layers of LightGCN propagation to the saved user and film embeddings."""
    tables = parquet_tables(spark, data_dir)
    user_vectors = filter_valid_vectors(tables["user_vectors"])
    film_vectors = filter_valid_vectors(tables["film_vectors"])
    return lightgcn_propagate(
        tables["train_ratings"], user_vectors, film_vectors, EMBEDDING_SIZE
    )
