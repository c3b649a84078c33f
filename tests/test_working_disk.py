"""Tests that long-running jobs delete checkpoints and shuffle files they no longer need."""

import time
from pathlib import Path

import pytest

from reelrank.models.interface import FitInputs
from reelrank.models.learned.factors import PairwiseFactors
from reelrank.models.learned.trainer import Trainer
from reelrank.session import shared_folder
from tests.support import make_ratings_df

VIEWS = [(user, (user + step) % 9, step) for user in range(6) for step in range(3)]
MODEL = PairwiseFactors(size=2, epochs=3, steps=2)


def constant_score(embeddings):
    """Return a constant score per user, delaying the read until the next epoch has started."""
    time.sleep(2)
    return embeddings["users"].selectExpr("user_id", "0.5D AS score")


@pytest.mark.parametrize("validate, most", [(None, 1), (constant_score, 2)])
def test_only_checkpoints_in_use_remain_at_each_training_step(
    spark, out, monkeypatch, validate, most
):
    ratings_df = make_ratings_df(spark, VIEWS)
    original_step = Trainer._step
    checkpoint_counts = []
    trainer = Trainer(
        MODEL.objective(FitInputs(ratings_df, ratings_df, out)), MODEL, out, validate
    )
    checkpoint_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))

    def spy_step(*args):
        checkpoint_counts.append(
            len(set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints)
        )
        assert len(list(Path(out).glob("epoch-*/state"))) <= most
        return original_step(*args)

    monkeypatch.setattr(Trainer, "_step", spy_step)
    assert trainer.fit()["users"].count() == 6
    assert len(checkpoint_counts) == 6 and max(checkpoint_counts) == most


def test_training_step_cleans_up_shuffle_files(spark, out, monkeypatch):
    ratings_df = make_ratings_df(spark, VIEWS)
    original_step = Trainer._step
    leaked_file_counts = []
    trainer = Trainer(
        MODEL.objective(FitInputs(ratings_df, ratings_df, out)), MODEL, out, None
    )
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    def spy_step(*args):
        existing_files = list_shuffle_files()
        state = original_step(*args)
        leaked_file_counts.append(len(list_shuffle_files() - existing_files))
        return state

    monkeypatch.setattr(Trainer, "_step", spy_step)
    trainer.fit()
    assert leaked_file_counts == [0] * 6
