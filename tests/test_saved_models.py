"""Tests for inference from saved runs and externally trained models."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from reelrank.models import external
from reelrank.models.external import save_scorer, score_histories
from reelrank.models.recommenders import make_recommender
from reelrank.models.stand_ins import save_autoencoder
from reelrank.plans.experiment import fit_whole_log
from reelrank.plans.saved_run import load_run, recommend_from_run
from reelrank.queries import recommendations
from tests.support import (
    Stopped,
    assert_rows_equal,
    brute_force_top_k_unseen,
    make_ratings_df,
    mean_recall,
    collect_sorted_rows,
    seen_films_by_user,
    settings,
    inject_crash_before_publish,
    read_latest_submission,
    table,
    usable,
)


def films_by_user(rows):
    films = defaultdict(list)
    for user, _, film, *_ in rows:
        films[user].append(film)
    return films


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_saved_run_serves_existing_and_new_users_without_retraining(
    spark, awkward, awkward_dir, out
):
    train_seen = seen_films_by_user(awkward["train_ratings"])
    current_seen = seen_films_by_user(
        [*awkward["train_ratings"], *(row[1:4] for row in awkward["rating_feed"])]
    )
    films = sorted(set().union(*train_seen.values()))
    x = np.array(
        [[film in seen for film in films] for seen in train_seen.values()], float
    )
    inverse = np.linalg.inv(x.T @ x + 250 * np.eye(len(films)))
    weights = np.eye(len(films)) - inverse / inverse.diagonal()
    expected = []
    for user, seen in current_seen.items():
        if seen & set(films):
            scores = dict(zip(films, (np.isin(films, list(seen)) @ weights).round(9)))
            expected += [
                (*row, user not in train_seen)
                for row in brute_force_top_k_unseen(user, scores, seen)
            ]
    assert_rows_equal(
        recommendations.recommend_from_saved_run(spark, awkward_dir, out), expected
    )
    assert read_latest_submission(out) == films_by_user(expected)
    assert collect_sorted_rows(spark.read.parquet(f"{out}/unserved_users")) == [
        (5,),
        (9_000,),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/unknown_films")) == [(888,)]


def test_saved_run_is_served_with_its_saved_config(spark, tmp_path, out, monkeypatch):
    run_dir = str(tmp_path / "run")
    recommender = make_recommender("transitions", {"last_n": 2})
    histories = {1: [10, 30], 2: [20, 40], 3: [20, 40]}
    ratings_df = make_ratings_df(
        spark,
        [(u, f, ts) for u, films in histories.items() for ts, f in enumerate(films)],
    )
    fit_whole_log(recommender, ratings_df, run_dir)
    snapshot = snapshot_files(run_dir)
    new_session = spark.newSession()
    assert load_run(new_session, run_dir)[:2] == ("transitions", recommender)

    monkeypatch.setattr(type(recommender), "fit", None)
    views_df = make_ratings_df(new_session, [(9, 10, 0), (9, 20, 1)])
    assert collect_sorted_rows(recommend_from_run(run_dir, views_df, out)) == [
        (9, 1, 40, 2),
        (9, 2, 30, 1),
    ]
    with pytest.raises(ValueError, match="saved run"):
        recommend_from_run(run_dir, views_df, f"file://{run_dir}/later")
    assert snapshot_files(run_dir) == snapshot


def test_rejects_missing_or_incomplete_run(spark, tmp_path, out, monkeypatch):
    ratings_df = make_ratings_df(spark, [(1, 10, 0)])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_crash_before_publish(patch, "/model")
        fit_whole_log(make_recommender("popularity"), ratings_df, f"{tmp_path}/stopped")
    for run_name in ("stopped", "missing"):
        with pytest.raises(FileNotFoundError):
            recommend_from_run(f"{tmp_path}/{run_name}", ratings_df, out)
    assert not Path(out).exists()


def test_autoencoder_matches_numpy_and_excludes_seen_films(
    spark, awkward, awkward_dir, out
):
    vectors = usable(awkward["film_vectors"])
    expected = []
    for user, seen in seen_films_by_user(awkward["train_ratings"]).items():
        if seen_vectors := [vectors[film] for film in seen if film in vectors]:
            logits = list(vectors.values()) @ np.tanh(
                np.sum(seen_vectors, axis=0) / len(seen_vectors) ** 0.5
            )
            scores = (logits - np.logaddexp.reduce(logits)).round(9)
            expected += brute_force_top_k_unseen(user, dict(zip(vectors, scores)), seen)
    assert_rows_equal(
        recommendations.score_histories_with_model(spark, awkward_dir, out), expected
    )
    assert read_latest_submission(out) == films_by_user(expected)


def test_scores_stay_finite_for_large_logits(spark, out):
    save_autoencoder(
        table(spark, "film_vectors", [(1, [900.0]), (2, [-900.0])]), out, size=1
    )
    assert collect_sorted_rows(
        score_histories(make_ratings_df(spark, [(1, 1, None)]), out)
    ) == [(1, 1, 2, -1_800.0)]


def test_custom_model_is_loaded_once_per_task(spark, tmp_path, monkeypatch):
    model_dir = str(tmp_path / "my model")
    load_counter_path = str(tmp_path / "loads")

    def build_next_item_scorer(weights):
        with open(load_counter_path, "a") as file:
            file.write("x")
        return (
            lambda seen: np.roll(seen, 1, axis=1) * weights["films"]["worth"].to_numpy()
        )

    films_df = spark.range(50).selectExpr("49 - id AS item_id", "50 - id AS worth")
    save_scorer(build_next_item_scorer, {"films": films_df}, model_dir)
    ratings_df = make_ratings_df(spark, [(user, user, None) for user in range(49)])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_sorted_rows(score_histories(ratings_df, model_dir, k=1))
    assert actual == [(user, 1, user + 1, user + 2.0) for user in range(49)]
    assert (
        1
        <= len(Path(load_counter_path).read_text())
        <= spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(external, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        score_histories(ratings_df, model_dir)


def test_model_can_be_served_and_overwritten_on_hadoop_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.models.link./shelf"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    model_dir = "viewfs://models/shelf/my model"
    ratings_df = make_ratings_df(spark, [(1, 0, None)])

    def build_static_scorer(weights):
        return lambda seen: np.ones_like(seen) * weights["films"]["worth"].to_numpy()

    for score_expr, expected in (("id", (1, 1, 4, 4.0)), ("-id", (1, 1, 1, -1.0))):
        films_df = spark.range(5).selectExpr("id AS item_id", f"{score_expr} AS worth")
        save_scorer(build_static_scorer, {"films": films_df}, model_dir)
        assert collect_sorted_rows(score_histories(ratings_df, model_dir, k=1)) == [
            expected
        ]
    assert score_histories(ratings_df, model_dir).count() == 4


def expected_co_watched_candidates(seen_by_user):
    """Yield (user, rank, film, count) candidates from each seen film's top 20 neighbours."""
    cooccurrences = defaultdict(Counter)
    for seen in seen_by_user.values():
        for film in seen:
            cooccurrences[film].update(seen)
    for user, seen in seen_by_user.items():
        counts = Counter()
        for film in seen:
            counts.update(
                {
                    row[2]: row[3]
                    for row in brute_force_top_k_unseen(
                        film, cooccurrences[film], [film], 20
                    )
                }
            )
        yield from brute_force_top_k_unseen(user, counts, seen, 100)


def expected_field_vectors(tables):
    """Yield a film-to-vector mapping for each field: genres, directors and writers.

    Each field value is embedded as the mean vector of its films. A film's field vector is the
    mean of its values' embeddings.
    """
    vectors = defaultdict(lambda: np.zeros(64), usable(tables["film_vectors"]))
    field_pairs = [{row for row in tables["film_genres"] if row[1] is not None}]
    for table_name in ("film_directors", "film_writers"):
        person_ids = (
            (film, (raw_id or "").replace("nm", "").strip(" "))
            for film, raw_id in tables[table_name]
        )
        field_pairs.append(
            {(film, int(n)) for film, n in person_ids if re.fullmatch("[0-9]{1,18}", n)}
        )
    for pairs in field_pairs:
        means = {
            key: np.mean([vectors[f] for f, k in pairs if k == key], 0)
            for _, key in pairs
        }
        yield {
            film: np.mean([means[k] for f, k in pairs if f == film], 0)
            for film, _ in pairs
        }


def test_reranking_matches_numpy_and_reports_candidate_and_final_recall(
    spark, awkward, awkward_dir, out
):
    candidates = list(
        expected_co_watched_candidates(seen_films_by_user(awkward["train_ratings"]))
    )
    user_vectors = usable(awkward["user_vectors"])
    scores = defaultdict(dict)
    fields = [usable(awkward["film_vectors"]), *expected_field_vectors(awkward)]
    for user, _, film, _ in candidates:
        embeddings = [
            user_vectors.get(user, [0] * 64),
            *(field.get(film, [0] * 64) for field in fields),
        ]
        scores[user][film] = round(
            sum(np.dot(*pair) for pair in combinations(embeddings, 2)), 9
        )
    candidate_ranks = {(user, film): rank for user, rank, film, _ in candidates}
    reranked = [
        row
        for user, user_scores in scores.items()
        for row in brute_force_top_k_unseen(user, user_scores, ())
    ]
    result_df = recommendations.rerank_candidates_with_model(spark, awkward_dir, out)
    assert_rows_equal(
        result_df, [(*row, candidate_ranks[row[0], row[2]]) for row in reranked]
    )
    assert read_latest_submission(out) == films_by_user(reranked)

    expected_metrics = []
    for board in ("public", "private"):
        ground_truth = seen_films_by_user(
            row[:3] for row in awkward["heldout_ratings"] if row[3] == board
        )
        for metric, ranked_rows in {
            "candidate_recall": candidates,
            "recall": reranked,
        }.items():
            expected_metrics.append(
                (
                    board,
                    metric,
                    len(ground_truth),
                    mean_recall(ranked_rows, ground_truth),
                )
            )
    assert_rows_equal(spark.read.parquet(f"{out}/board_metrics"), expected_metrics)


def test_reranking_accepts_custom_saved_model(spark, awkward, awkward_dir, out):
    def build_release_year_scorer(weights):
        return lambda batch: batch["release_year"].fill_null(
            weights["unknown"]["id"][0].as_py()
        )

    save_scorer(build_release_year_scorer, {"unknown": spark.range(-7, -6)}, out)
    years = {film: year for film, year in awkward["film_years"] if year is not None}
    candidates = films_by_user(
        expected_co_watched_candidates(seen_films_by_user(awkward["train_ratings"]))
    )
    rankings = (
        brute_force_top_k_unseen(u, {f: years.get(f, -7) for f in films}, ())
        for u, films in candidates.items()
    )
    result_df = recommendations.rerank_candidates_with_model(
        spark, awkward_dir, model_dir=out
    )
    assert_rows_equal(
        result_df.drop("candidate_rank"),
        [row for ranking in rankings for row in ranking],
    )


@pytest.mark.parametrize(
    "job",
    [
        recommendations.recommend_from_saved_run,
        recommendations.score_histories_with_model,
        recommendations.rerank_candidates_with_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []
