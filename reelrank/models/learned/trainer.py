"""Mini-batch gradient descent as a series of Spark jobs.

The state is one table with a row per node: its vector and Adam's two moments. A step sums the exact
gradient over one stratum of the examples and updates every row, so the model depends on the data
and the seed but not on the cluster. Each epoch is checkpointed, and its validation overlaps with
training the next epoch if that one is certain to run. An interrupted run resumes from the last
checkpoint.

Only the states of the latest and best epochs are retained. Each step releases its shuffle files and
the previous state, so disk usage does not grow with the number of epochs or steps.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import inf
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import deterministic_uniform
from reelrank.models.blocks import NODE, TALLY, sum_by_node
from reelrank.models.learned.examples import ExampleTable, Stratum
from reelrank.session import (
    checkpoint_folder,
    materialize_and_release,
    release_unused,
    run_concurrently,
)
from reelrank.sources.files import (
    ManagedWorkDirs,
    is_published,
    publishing,
    read_text,
    was_removed,
    write_text,
)
from reelrank.sources.model_store import write_observed
from reelrank.sources.tables import Tables

logger = logging.getLogger(__name__)

# Adam's beta1, beta2 and epsilon. Gradients are summed over examples, not averaged.
_MEAN_DECAY = 0.7
_SQUARE_DECAY = 0.9
_FLOOR = 1e-6

_PROGRESS_TYPE = (
    "array<struct<epoch: int, valid_score: double, n_examples: bigint, mean_loss: double,"
    " chosen: boolean, ended_by: string, saved_in: string>>"
)

# Maps embeddings to one row per user with held-out films: their recommendations and `score`.
Validator = Callable[[Tables], DataFrame]


class Objective(ABC):
    """A loss over the examples in `table`, as a function of vectors of length `width`."""

    table: ExampleTable
    width: int

    def forward(self, vectors: DataFrame) -> DataFrame:
        """Map materialized (kind, id, vector) rows to the materialized outputs the loss reads."""
        return vectors

    @abstractmethod
    def gradient(self, outputs: DataFrame, stratum: Stratum) -> DataFrame:
        """Like `ExampleTable.gradient`, but with respect to the vectors that produced `outputs`."""

    @abstractmethod
    def embeddings(self, outputs: DataFrame) -> Tables:
        """Build the `users` and `films` embedding tables used for ranking from `outputs`."""


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters and early stopping.

    An epoch uses every pair once, with resampled `negatives`, split into `steps` mini-batches.
    Training stops after `patience` consecutive epochs without a better validation score, or after
    `epochs`. `l2` is the per-epoch coefficient on half the squared norm of every vector.
    """

    negatives: int = 4
    learning_rate: float = 0.05
    l2: float = 3.0
    initial_range: float = 0.02
    epochs: int = 50
    steps: int = 2
    patience: int = 3
    seed: int = 42

    def __post_init__(self):
        if min(self.negatives, self.epochs, self.steps, self.patience) < 1:
            raise ValueError("negatives, epochs, steps and patience must be at least 1")

    def examples_per_pair(self) -> float:
        """Return the average number of examples per user-film pair in one step."""
        return (1 + self.negatives) / self.steps

    def strata(self, epoch: int) -> list[Stratum]:
        return [
            Stratum(self.seed, epoch, step, self.steps, self.negatives)
            for step in range(self.steps)
        ]

    def ended_by(self, scores: Sequence[float | None]) -> str | None:
        """Return the stopping criterion met by these per-epoch scores, or None to continue."""
        if len(scores) - best_epoch(scores) >= self.patience:
            return "patience"
        return "epochs" if len(scores) >= self.epochs else None


def best_epoch(scores: Sequence[float | None]) -> int:
    """Return the first epoch (1-based) with the top score, or the last if there is no validation."""
    return (
        len(scores) if None in scores or not scores else scores.index(max(scores)) + 1
    )


def _adam_step(
    rate: float, l2: float, kinds: np.ndarray, sums: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    grad = sums["slope"] + l2 * sums["vector"]
    first_moment = grad + _MEAN_DECAY * (sums["mean"] - grad)
    second_moment = grad**2 + _SQUARE_DECAY * (sums["square"] - grad**2)
    update = -rate * first_moment / (np.sqrt(second_moment) + _FLOOR)
    update[kinds == TALLY] = sums["slope"][kinds == TALLY]
    return {
        "vector": sums["vector"] + update,
        "mean": first_moment,
        "square": second_moment,
    }


class _TrainingState(NamedTuple):
    """The materialized `state`, with the epoch's running totals, and the objective's `outputs`."""

    state: DataFrame
    outputs: DataFrame


class Trainer:
    """Minimises `objective` according to `schedule`, checkpointing each epoch in `folder`."""

    def __init__(
        self,
        objective: Objective,
        schedule: TrainingSchedule,
        folder: str,
        validate: Validator | None,
    ):
        self.objective = objective
        self.schedule = schedule
        self.folder, self.validate = folder, validate
        self.spark = objective.table.nodes.sparkSession
        self._stepped, self._saved = ManagedWorkDirs(self.spark), ManagedWorkDirs(
            self.spark
        )

    def fit(self) -> Tables:
        """Train, then return the best epoch's embeddings and the per-epoch `progress` table."""
        reports = []
        scores = []
        snapshot = None
        next_snapshot = None
        while not (stop_reason := self.schedule.ended_by(scores)):
            epoch = len(scores) + 1
            if is_published(self.spark, self._path(epoch)):
                snapshot = next_snapshot = None
            else:
                snapshot = next_snapshot or self._train(
                    epoch, snapshot or self._restore(epoch - 1)
                )
                next_snapshot = None
                if self.validate and not self.schedule.ended_by([*scores, -inf]):
                    train_next = partial(
                        self._train, epoch + 1, snapshot, self._stepped.made[-1:]
                    )
                    _, next_snapshot = run_concurrently(
                        self.spark, partial(self._save, epoch, snapshot), train_next
                    )
                else:
                    self._save(epoch, snapshot)
            report = json.loads(
                read_text(self.spark, f"{self._path(epoch)}/_report.json")
            )
            logger.info("epoch %d: %s", epoch, report)
            reports.append({"epoch": epoch, **report, "saved_in": self._path(epoch)})
            scores.append(report["valid_score"])
            self._saved.keep_only(
                self._state_path(epoch), self._state_path(best_epoch(scores))
            )
            self._stepped.keep_only(*self._stepped.made[-1:])
        self._stepped.keep_only()
        best, reports[-1]["ended_by"] = best_epoch(scores), stop_reason
        progress = self.spark.tvf.inline(
            F.from_json(F.lit(json.dumps(reports)), _PROGRESS_TYPE)
        )
        embeddings = self.objective.embeddings(self._restore(best).outputs)
        return {
            **embeddings,
            "progress": progress.withColumn("chosen", F.col("epoch") == best),
        }

    def _path(self, epoch: int) -> str:
        return f"{self.folder}/epoch-{epoch:04d}"

    def _state_path(self, epoch: int) -> str:
        return f"{self._path(epoch)}/state"

    def _at(self, state: DataFrame) -> _TrainingState:
        return _TrainingState(
            state, self.objective.forward(state.filter(F.col("kind") != TALLY))
        )

    def _store(self, state: DataFrame) -> _TrainingState:
        materialized = materialize_and_release(state)
        self._stepped.add(checkpoint_folder(materialized))
        return self._at(materialized)

    def _restore(self, epoch: int) -> _TrainingState:
        """Restore the state at the end of `epoch`.

        A rerun with a lower stopping limit may have to replay epochs whose state was deleted.
        """
        retained_epoch = epoch
        while was_removed(self.spark, self._state_path(retained_epoch)):
            retained_epoch -= 1
        snapshot = self._load(retained_epoch)
        for replay_epoch in range(retained_epoch + 1, epoch + 1):
            snapshot = self._train(replay_epoch, snapshot)
        return snapshot

    def _load(self, epoch: int) -> _TrainingState:
        """Load the checkpoint for `epoch`, or initialize small random vectors for epoch 0."""
        if epoch:
            return self._at(self.spark.read.parquet(self._state_path(epoch)))
        seed = self.schedule.seed
        init_range = self.schedule.initial_range
        width = self.objective.width
        vector = F.transform(
            F.sequence(F.lit(1), F.lit(width)),
            lambda dim: (2 * deterministic_uniform(seed, *NODE, dim) - 1) * init_range,
        )
        zeros = F.array_repeat(F.lit(0.0), width)
        state_cols = {"vector": vector, "mean": zeros, "square": zeros}
        return self._store(self.objective.table.nodes.withColumns(state_cols))

    def _step(self, snapshot: _TrainingState, stratum: Stratum) -> _TrainingState:
        global_step = (stratum.epoch - 1) * stratum.count + stratum.number + 1
        bias_correction = (1 - _SQUARE_DECAY**global_step) ** 0.5 / (
            1 - _MEAN_DECAY**global_step
        )
        rate = self.schedule.learning_rate * bias_correction
        l2 = self.schedule.l2 / stratum.count
        gradients = self.objective.gradient(snapshot.outputs, stratum).toDF(
            *NODE, "slope"
        )
        combined = snapshot.state.unionByName(gradients, allowMissingColumns=True)
        update = partial(_adam_step, rate, l2)
        schema = snapshot.state.schema
        return self._store(sum_by_node(combined, self.objective.width, update, schema))

    def _train(
        self, epoch: int, initial: _TrainingState, in_use: Sequence[str] = ()
    ) -> _TrainingState:
        """Train one epoch, deleting each superseded state unless its path is in `in_use`."""
        release_unused(self.spark)
        snapshot = initial._replace(state=initial.state.filter(F.col("kind") != TALLY))
        for stratum in self.schedule.strata(epoch):
            snapshot = self._step(snapshot, stratum)
            self._stepped.keep_only(*in_use, *self._stepped.made[-1:])
        return snapshot

    def _score(self, snapshot: _TrainingState, path: str) -> float | None:
        if self.validate is None:
            return None
        user_scores = self.validate(self.objective.embeddings(snapshot.outputs))
        # Round so that floating-point noise from summation order cannot count as an improvement.
        return write_observed(user_scores, path, F.round(F.avg("score"), 9))[0]

    def _save(self, epoch: int, snapshot: _TrainingState) -> None:
        total_exprs = (
            F.expr(f"sum(if(kind = {TALLY} AND id = {n}, vector[0], 0))")
            for n in range(2)
        )
        with publishing(self.spark, self._path(epoch)) as staging:
            (n_examples, total_loss), score = run_concurrently(
                self.spark,
                partial(
                    write_observed, snapshot.state, f"{staging}/state", *total_exprs
                ),
                partial(self._score, snapshot, f"{staging}/lists"),
            )
            mean_loss = total_loss / n_examples if n_examples else None
            report = {
                "valid_score": score,
                "n_examples": int(n_examples or 0),
                "mean_loss": mean_loss,
            }
            write_text(self.spark, f"{staging}/_report.json", json.dumps(report))
        self._saved.add(self._state_path(epoch))


def validation_lists(progress: DataFrame) -> DataFrame:
    """Load each epoch's validation results as (epoch, user_id, item_ids, recall, chosen)."""
    reader = progress.sparkSession.read.schema(
        "user_id long, item_ids array<long>, recall double"
    )

    def read_epoch(
        epoch: int, score: float | None, chosen: bool, folder: str
    ) -> DataFrame:
        results = reader.parquet(*([] if score is None else [f"{folder}/lists"]))
        return results.select(
            F.lit(epoch).alias("epoch"), "*", F.lit(chosen).alias("chosen")
        )

    epoch_rows = progress.select("epoch", "valid_score", "chosen", "saved_in").collect()
    return reduce(DataFrame.union, (read_epoch(*row) for row in epoch_rows))
