"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of its feature weights, and the probability that its grade exceeds the
k-th is sigmoid(score - threshold k). All grades share the weights and the thresholds are ordered.
Features come from fragments: the text's terms and their prefixes and suffixes, so the model
generalizes to unseen forms of an insult. Each fragment has a presence feature, which padding cannot
dilute, and a recurrence feature, which matters for fragments that also have harmless uses.

The model is fit over all features with an L1 penalty that leaves most weights at 0. Training solves
for a working set, computes the full gradient in Spark and adds the features that would reduce the
loss, until none remain (Tibshirani et al., "Strong rules for discarding predictors", 2012).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import (
    flatten_values,
    list_array_from_lengths,
    from_matrix,
    parent_row_indices,
)
from reelrank.llm.columns import with_struct_fields
from reelrank.llm.words import (
    TokenizedTexts,
    apply_text_kernel,
    split_terms,
    text_chunks,
)
from reelrank.session import materialize

_AFFIX_LETTERS = range(3, 9)

# A fragment recurs if it appears at least twice in a text, and at least once per this many terms.
_RECURS_WITHIN = 300

# Penalty multiplier for recurrence features, so they get weight only when presence is not enough.
_RECURRENCE_COST = 1.5

# Maximum number of fragments added to the working set in the first pass. Doubles with each pass.
_FIRST_INTAKE = 500

# Maximum number of proximal steps between updates of the active features in the working set.
_STEPS_AT_ONCE = 150

_Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _extract_fragments(terms: TokenizedTexts) -> pa.Array:
    """Return all distinct terms as <term>, followed by their prefixes and suffixes of each length.

    An affix longer than its term is null, since it would duplicate the whole term.
    """
    delimited = pc.binary_join_element_wise(
        "<", terms.distinct.cast(pa.string()), ">", ""
    )
    fragments = [delimited]
    term_lengths = pc.utf8_length(terms.distinct)
    for affix_length in _AFFIX_LETTERS:
        eligible_terms = pc.if_else(
            pc.greater_equal(term_lengths, affix_length), delimited, None
        )
        fragments.append(pc.utf8_slice_codeunits(eligible_terms, 0, affix_length + 1))
        fragments.append(pc.utf8_slice_codeunits(eligible_terms, -affix_length - 1))
    return pa.concat_arrays(fragments)


def _feature_indices(
    terms: TokenizedTexts, fragment_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices, given an id or null for each result of `_extract_fragments`.

    Fragment n uses column 2n for presence and column 2n + 1 for recurrence.
    """
    ids_by_term = (
        fragment_ids.fill_null(-1).to_numpy().reshape(1 + 2 * len(_AFFIX_LETTERS), -1).T
    )
    matched_tokens = np.flatnonzero((ids_by_term >= 0).any(axis=1)[terms.codes])
    occurrences = (
        terms.rows()[matched_tokens, None] << 32
        | 2 * ids_by_term[terms.codes[matched_tokens]]
    )
    pairs, counts = np.unique(occurrences[occurrences >= 0], return_counts=True)
    is_recurring = (counts > 1) & (counts * _RECURS_WITHIN >= terms.counts[pairs >> 32])
    pairs = np.sort(np.r_[pairs, pairs[is_recurring] + 1])
    return pairs >> 32, pairs.astype(np.int32)


def _build_sparse_features(
    texts: pa.Array, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of the nonzeros in the binary feature matrix of `texts`."""
    terms = split_terms(texts)
    return _feature_indices(
        terms, pc.index_in(_extract_fragments(terms), pa.array(vocabulary, pa.string()))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with two weights per fragment and thresholds between the ascending `grades`.

    `slope_left` is the steepest remaining descent of the penalised loss along any one parameter.
    """

    fragments: list[str]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray
    slope_left: float = 0.0

    def _scores(self, terms: TokenizedTexts, fragments: pa.Array) -> np.ndarray:
        rows, columns = _feature_indices(
            terms, pc.index_in(fragments, pa.array(self.fragments, "string"))
        )
        return np.bincount(rows, self.weights[columns], len(terms.counts))

    def slopes(
        self, floor: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's feature gradients whose magnitude exceeds `floor` per example."""
        edges = np.r_[-np.inf, self.thresholds, np.inf]
        for chunk in text_chunks(batches, 2 << 20):
            terms = split_terms(chunk["text"])
            fragments = _extract_fragments(terms)
            levels = np.searchsorted(self.grades, chunk["grade"])
            scores = self._scores(terms, fragments)
            encoded = fragments.dictionary_encode()
            residuals = _sigmoid(scores - edges[levels + 1]) - _sigmoid(
                edges[levels] - scores
            )
            rows, columns = _feature_indices(terms, encoded.indices)
            gradient = np.bincount(columns, residuals[rows]).astype(np.float64)
            selected = np.flatnonzero(np.abs(gradient) > floor * len(chunk))
            fields = [
                encoded.dictionary.take(selected // 2),
                selected % 2 == 1,
                gradient[selected],
            ]
            yield pa.record_batch(fields, names=["name", "recurs", "slope"])

    def predict(self, chunk: pa.RecordBatch) -> pa.Array:
        terms = split_terms(chunk["text"])
        scores = self._scores(terms, _extract_fragments(terms))
        prob_at_least = _sigmoid(
            scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf]
        )
        probabilities = prob_at_least[:, :-1] - prob_at_least[:, 1:]
        median = self.grades[np.searchsorted(self.thresholds, scores)]
        columns = {
            "severity": probabilities @ self.grades,
            "grade": median.astype(np.int32),
            "toxic": median > 0,
            "grade_probabilities": from_matrix(probabilities),
        }
        return pa.record_batch(columns).to_struct_array()


def ordered_thresholds(raw: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters (the first threshold, then log gaps) to ascending thresholds."""
    return np.r_[raw[:1], np.exp(raw[1:])].cumsum()


def ordinal_loss(
    rows: np.ndarray, columns: np.ndarray, levels: np.ndarray
) -> _Objective:
    """Build an objective that returns the negative log-likelihood and its gradient.

    Its parameters are the raw thresholds followed by the weights. `levels` holds each example's
    zero-based grade index, and (`rows`, `columns`) index the nonzero features.
    """
    n_thresholds = levels.max()
    inner_counts = np.bincount(levels)[1:-1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw = params[:n_thresholds]
        weights = params[n_thresholds:]
        gaps = np.exp(raw[1:])
        edges = np.r_[-np.inf, ordered_thresholds(raw), np.inf]
        scores = np.bincount(rows, weights[columns], len(levels))
        # Avoid cancellation: sigmoid(a) - sigmoid(b) = sigmoid(a) sigmoid(-b) (1 - exp(b - a)).
        logit_above = scores - edges[levels + 1]
        logit_below = edges[levels] - scores
        loss = np.logaddexp(0, logit_above).sum() + np.logaddexp(0, logit_below).sum()
        loss -= inner_counts @ np.log(-np.expm1(-gaps))

        prob_above = _sigmoid(logit_above)
        prob_below = _sigmoid(logit_below)
        threshold_grad = (
            np.bincount(levels, prob_below)[1:] - np.bincount(levels, prob_above)[:-1]
        )
        raw_grad = threshold_grad[::-1].cumsum()[::-1]
        raw_grad[1:] = (raw_grad[1:] - inner_counts / np.expm1(gaps)) * gaps
        return (
            loss,
            np.r_[
                raw_grad,
                np.bincount(columns, (prob_above - prob_below)[rows], len(weights)),
            ],
        )

    return objective


def _minimize_fista(
    objective: _Objective,
    penalties: np.ndarray,
    curvature: np.ndarray,
    initial_params: np.ndarray,
) -> np.ndarray:
    """Minimize `objective` plus a weighted L1 penalty by accelerated proximal gradient (FISTA).

    `curvature` is a diagonal preconditioner, and backtracking line search sets the step scale.
    A step that does not reduce the penalised loss is discarded and the momentum is restarted.
    """
    best = lookahead = initial_params
    scale, best_loss, momentum_steps = 1.0, np.inf, 0
    for _ in range(_STEPS_AT_ONCE):
        loss, gradient = objective(lookahead)
        scale *= 1.1
        while True:
            step_sizes = scale / curvature
            updated = lookahead - step_sizes * gradient
            candidate = np.sign(updated) * np.maximum(
                np.abs(updated) - step_sizes * penalties, 0
            )
            delta, (candidate_loss, _) = candidate - lookahead, objective(candidate)
            if (
                candidate_loss
                <= loss + delta @ (gradient + delta / step_sizes / 2) + 1e-9
            ):
                break
            scale /= 2
        if (total_loss := candidate_loss + penalties @ np.abs(candidate)) < best_loss:
            best, lookahead = candidate, candidate + momentum_steps / (
                momentum_steps + 3
            ) * (candidate - best)
            best_loss = total_loss
            momentum_steps = momentum_steps + 1
        elif momentum_steps:
            lookahead, momentum_steps = best, 0
        else:
            break
    return best


def _refit(
    model: ToxicityModel, examples: DataFrame, penalty: float, tolerance: float
) -> ToxicityModel:
    """Refit the model on its fragments to within `tolerance`, warm-starting from its parameters."""

    def extract_features(chunk: pa.RecordBatch) -> pa.Array:
        rows, columns = _build_sparse_features(chunk["text"], model.fragments)
        return list_array_from_lengths(columns, np.bincount(rows, minlength=len(chunk)))

    features = examples.select(
        F.xxhash64("text"), "grade", apply_text_kernel(extract_features, "array<int>")
    )
    matrix = features.toDF("order", "grade", "ones").toArrow().sort_by("order")
    rows = parent_row_indices(matrix["ones"])
    columns = flatten_values(matrix["ones"]).astype(np.int64)
    levels = np.searchsorted(model.grades, matrix["grade"])
    n_thresholds = len(model.thresholds)
    weight_penalties = np.tile(
        [penalty, _RECURRENCE_COST * penalty], len(model.fragments)
    )
    penalties = np.r_[np.zeros(n_thresholds), weight_penalties]
    params = np.r_[
        model.thresholds[:1], np.log(np.diff(model.thresholds)), model.weights
    ]
    while True:
        gradient = ordinal_loss(rows, columns, levels)(params)[1] + penalties * np.sign(
            params
        )
        kkt_violations = np.abs(gradient) - penalties * (params == 0)
        if kkt_violations.max() <= tolerance:
            break
        is_active = (params != 0) | (kkt_violations > -penalties / 4) | (penalties == 0)
        entry_mask = is_active[n_thresholds:][columns]
        active_rows = rows[entry_mask]
        active_columns = (is_active[n_thresholds:].cumsum() - 1)[columns[entry_mask]]
        scores = np.bincount(rows, params[n_thresholds:][columns], len(levels))
        probabilities = _sigmoid(
            scores[:, None] - ordered_thresholds(params[:n_thresholds])
        )
        variances = (probabilities * (1 - probabilities)).sum(axis=1)
        feature_curvature = np.bincount(
            active_columns, variances[active_rows], is_active[n_thresholds:].sum()
        )
        curvature = 1 + np.r_[np.full(n_thresholds, variances.sum()), feature_curvature]
        objective = ordinal_loss(active_rows, active_columns, levels)
        initial_params = params[is_active]
        params[is_active] = _minimize_fista(
            objective, penalties[is_active], curvature, initial_params
        )
        if np.array_equal(params[is_active], initial_params):
            raise ArithmeticError(
                f"the fit stalls at a slope of {kkt_violations.max()}; raise the tolerance"
            )
    thresholds = ordered_thresholds(params[:n_thresholds])
    return replace(
        model,
        weights=params[n_thresholds:],
        thresholds=thresholds,
        slope_left=kkt_violations.max(),
    )


def _select_candidate_fragments(
    model: ToxicityModel,
    examples: DataFrame,
    penalty: float,
    tolerance: float,
    limit: int,
) -> list[str]:
    """Return up to `limit` new fragments whose gradient magnitude most exceeds their penalty.

    Negligible per-chunk gradients are dropped; for any feature they sum to less than `tolerance`.
    """
    kernel = partial(model.slopes, tolerance / examples.count())
    gradients = examples.mapInArrow(kernel, "name string, recurs boolean, slope double")
    feature_penalty = F.when(F.col("recurs"), _RECURRENCE_COST * penalty).otherwise(
        penalty
    )
    excess = F.round(F.abs(F.sum("slope")) - feature_penalty, 6).alias("excess")
    candidates = (
        gradients.groupBy("name", "recurs")
        .agg(excess)
        .filter(F.col("excess") > tolerance)
    )
    top_candidates = (
        candidates.orderBy(F.desc("excess"), "name")
        .limit(limit + len(model.weights))
        .collect()
    )
    vocabulary = set(model.fragments)
    return list(
        dict.fromkeys(row.name for row in top_candidates if row.name not in vocabulary)
    )[:limit]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    max_examples: int = 20_000,
    penalty: float = 0.5,
    tolerance: float = 0.1,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the full texts of a random sample of up to `max_examples` labelled documents.

    The `grade` column of `labels` holds integers, 0 for harmless and higher for more toxic; any
    number of grades is supported. All features in the sample are considered, under an L1 `penalty`.
    Training stops when no remaining gradient of the summed loss exceeds `tolerance` (twice that for
    features that never entered the working set) and reports the largest as `slope_left`.

    Null ids, grades and texts are ignored. A document with several labels takes the highest grade,
    and duplicate texts count once, also with their highest grade. If the examples have only one
    grade the model always predicts it, and with no examples it predicts 0.
    """
    if min(penalty, tolerance) <= 0:
        raise ValueError("penalty and tolerance must be positive")
    doc_grades = labels.select(
        "doc_id", F.col(grade).cast("int").alias("grade")
    ).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched_grades = doc_grades.join(docs.select("doc_id"), "doc_id", "semi")
    sample = matched_grades.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id")
    examples = materialize(texts.groupBy("text").agg(F.max("grade").alias("grade")))

    grade_counts = dict(sorted(examples.groupBy("grade").count().collect())) or {0: 1}
    cumulative_counts = np.cumsum(list(grade_counts.values()))
    prior = np.log(
        cumulative_counts[:-1] / (cumulative_counts[-1] - cumulative_counts[:-1])
    )
    model, max_new_fragments = (
        ToxicityModel([], np.empty(0), np.array(list(grade_counts)), prior),
        _FIRST_INTAKE,
    )
    while len(prior) and (
        new_fragments := _select_candidate_fragments(
            model, examples, penalty, tolerance, max_new_fragments
        )
    ):
        weights = np.r_[model.weights, np.zeros(2 * len(new_fragments))]
        expanded_model = replace(
            model, fragments=model.fragments + new_fragments, weights=weights
        )
        model, max_new_fragments = (
            _refit(expanded_model, examples, penalty, tolerance),
            2 * max_new_fragments,
        )
    weights = model.weights.reshape(-1, 2)
    nonzero_indices = np.flatnonzero(weights.any(axis=1))
    selected_fragments = [model.fragments[index] for index in nonzero_indices]
    return replace(
        model, fragments=selected_fragments, weights=weights[nonzero_indices].ravel()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `severity` (the expected grade), `grade` (the median), `toxic` and `grade_probabilities`.

    A row is toxic if its median grade is above 0, and ties resolve to the lower grade. A null or
    empty text is scored like one with no known terms. Each row is scored independently on its full
    `text`, without a shuffle; even a very long text is held in memory in full. Existing columns
    with the output names are overwritten, and empty input gives empty output.
    """
    result_schema = "struct<severity: double, grade: int, toxic: boolean, grade_probabilities: array<double>>"
    return with_struct_fields(docs, apply_text_kernel(model.predict, result_schema))
