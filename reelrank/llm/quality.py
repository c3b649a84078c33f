"""Quality filters with thresholds calibrated to bound the false rejection rate.

Labelled documents are split in two. The smaller split proposes a cutoff for each rule. The holdout
then determines, per stratum, how far those cutoffs must be relaxed before an exact binomial test
shows that their combined false rejection rate is within the target. This is "Learn then Test"
(Angelopoulos et al., 2021), with fixed-sequence testing from loose to strict within a stratum and
Bonferroni correction across strata. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import deterministic_uniform
from reelrank.llm.columns import flatten_struct, unique_column_name
from reelrank.llm.words import WORD_PATTERN, extract_words
from reelrank.session import broadcast_if_small, hint_if_small, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# (numerator, denominator) columns per rule. A document is rejected if their ratio is too high.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# Ratios are quantized to this many steps, so histogram size does not grow with the corpus.
SEVERITY_STEPS = 1000

# When proposing cutoffs, one false rejection offsets two true rejections. A rule with a net gain
# below three documents is treated as noise and disabled.
_GOOD_WEIGHT = 2
_MIN_GAIN = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of for every element that uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the union of the windows at the sorted offsets `starts`."""
    span_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)


def _find_repeated_window_starts(entries: Column) -> Column:
    """Return the start offsets of duplicate windows in the sorted (window, start) `entries`."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_entry = F.get(entries, i - 1)
        next_entry = F.get(entries, i + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.sort_array(F.filter(entries, is_duplicate)["start"])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window.

    Windows are compared by 64-bit hash, which costs a third as much as building them as strings.
    """

    def hash_windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW),
            lambda i: F.xxhash64(
                *(F.get(hashes, i + offset) for offset in range(REPEAT_WINDOW))
            ),
        )

    def count_repeats(windows: Column) -> Column:
        entries = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        n_covered = _let(
            _let(F.sort_array(entries), _find_repeated_window_starts),
            _count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), n_covered
        ).otherwise(0)

    windows = _let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    return F.when(
        F.size(words) > REPEAT_WINDOW, _let(windows, count_repeats)
    ).otherwise(0)


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the signal columns used by the rules, computed from the full `text` without a shuffle.

    - `n_words`, and `word_chars`, the number of code points in those words;
    - `n_symbols` (any of #*$%&|<>), `n_capitals`, and `n_non_letters` within words;
    - `n_lines`, the non-blank lines, and `n_dup_lines`, those that duplicate an earlier line;
    - `n_repeat_words`, the words covered by a five-word window that occurs more than once;
    - `base_failed`: fewer than 10 words, or more than 20% of them repeated.

    For null or empty text, all counts are 0 and `base_failed` is true.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(
                text, F.lit(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]")
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Explode a one-element array so downstream filters cannot inline and recompute the signals.
    signals = F.explode(
        F.zip_with(F.array(extract_words(text)), F.array(lines), compute_signals)
    )
    temp_col = unique_column_name(docs, "signals")
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    return flatten_struct(docs.withColumn(temp_col, signals), temp_col).withColumn(
        "base_failed", failed
    )


def _rule_ratio(rule: str) -> Column:
    return F.coalesce(F.try_divide(*RULES[rule]), F.lit(0.0))


def _severity(cutoffs: Mapping[str, float]) -> Column:
    """Return the number of steps by which `cutoffs` must be relaxed for a row to pass.

    The range from each cutoff to 1 is divided into `SEVERITY_STEPS` steps.
    """
    excesses = [
        F.ceil((_rule_ratio(rule) - cutoff) / (1 - cutoff) * SEVERITY_STEPS)
        for rule, cutoff in cutoffs.items()
    ]
    return F.array_max(F.array(F.lit(0), *excesses))


def _propose_cutoffs(examples: DataFrame) -> dict[str, float]:
    """Return the cutoff that best separates bad examples from good for each rule with enough gain.

    Each cutoff is the midpoint of the gap between two adjacent non-empty histogram bins.
    """
    rule_bins = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.ceil(_rule_ratio(rule) * SEVERITY_STEPS).alias("step"),
        )
        for rule in RULES
    ]
    bin_gain = F.sum(F.when(F.col("good"), -_GOOD_WEIGHT).otherwise(1)).alias("worth")
    by_rule = examples.select("good", F.inline(F.array(*rule_bins)))
    histogram = by_rule.groupBy("rule", "step").agg(bin_gain)
    desc_window = Window.partitionBy("rule").orderBy(F.desc("step"))
    midpoint = (F.col("step") - 1 + F.lead("step").over(desc_window)) / (
        2 * SEVERITY_STEPS
    )
    candidates = histogram.select(
        "rule", F.sum("worth").over(desc_window).alias("gain"), midpoint.alias("cutoff")
    )
    eligible = candidates.filter((F.col("gain") >= _MIN_GAIN) & F.isnotnull("cutoff"))
    best = eligible.groupBy("rule").agg(F.max(F.struct("gain", "cutoff"))["cutoff"])
    return dict(sorted(best.collect()))


def max_allowed_rejections(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(`trials`, `rate`) <= k) <= `alpha`, or -1 if none.

    With at most k rejections, the exact (Clopper-Pearson) upper bound on the rejection rate is at
    most `rate` at confidence level 1 - `alpha`. The confidence level must be above 0.5.
    """

    def make_state(log_mass: Column, tail: Column, allowed: Column) -> Column:
        return F.struct(
            log_mass.alias("log_mass"), tail.alias("tail"), allowed.alias("allowed")
        )

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc["tail"] + F.exp(acc["log_mass"])
        next_log_mass = acc["log_mass"] + F.log(
            (trials - k) / (k + 1) * (rate / (1 - rate))
        )
        return make_state(
            next_log_mass, tail, F.when(tail <= alpha, k).otherwise(acc["allowed"])
        )

    initial = make_state(trials * math.log1p(-rate), F.lit(0.0), F.lit(-1).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.floor(trials * rate)), initial, add_term)[
        "allowed"
    ]


def _certify_strata(histogram: DataFrame, rate: float, risk: float) -> DataFrame:
    """Find the minimum slack that passes the binomial test in each stratum.

    `histogram` holds (stratum, severity, count) rows for the good documents.
    """
    sizes = materialize(histogram.groupBy("stratum").agg(F.sum("count").alias("size")))
    alpha = risk / max(sizes.count(), 1)
    has_enough_samples = F.col("size") * math.log1p(-rate) <= math.log(alpha)
    pooled = (
        histogram.join(sizes, "stratum")
        .groupBy(
            F.when(has_enough_samples, F.col("stratum")).alias("stratum"), "severity"
        )
        .agg(F.sum("count").alias("count"))
    )
    tests = pooled.groupBy("stratum").agg(
        F.sum("count").alias("n_holdout"),
        F.sort_array(F.collect_list(F.struct("severity", "count")), asc=False).alias(
            "steps"
        ),
    )
    tests = tests.withColumn(
        "n_allowed", max_allowed_rejections(F.col("n_holdout"), rate, alpha)
    )

    # Test from loose to strict, stopping at the first severity that exceeds the rejection limit.
    steps = tests.select("stratum", "n_holdout", "n_allowed", F.inline("steps"))
    cum_rejected = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(F.desc("severity"))
    )
    over_limit = steps.withColumn("rejected", cum_rejected).filter(
        "rejected > n_allowed"
    )
    slack = F.when(F.col("n_allowed") >= 0, F.max("severity")).otherwise(SEVERITY_STEPS)
    n_rejected = F.min(F.col("rejected") - F.col("count"))
    return over_limit.groupBy("stratum", "n_holdout", "n_allowed").agg(
        n_rejected.alias("n_rejected"), slack.alias("slack")
    )


def _stratum_key(by: str) -> Column:
    """Wrap column `by` in a struct so that null values form their own stratum."""
    return F.struct(F.col(by).alias("value"))


@dataclass(frozen=True)
class QualityThresholds:
    """Proposed `cutoffs` per rule and holdout test results for each stratum of column `by`.

    `strata` has one row per test: `stratum` (null for the pooled small strata), `n_holdout` (good
    holdout documents), `n_allowed` (rejections allowed), `n_rejected` (rejections observed) and
    `slack`. A rule's cutoff in that stratum is cutoff + (1 - cutoff) * slack / SEVERITY_STEPS.
    """

    by: str
    cutoffs: dict[str, float]
    strata: DataFrame


def calibrate_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    by: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.1,
    holdout_fraction: float = 0.75,
    seed: int = 0,
) -> QualityThresholds:
    """Calibrate cutoffs from `labels` (doc_id, quality), where 0 is bad and higher values are good.

    With probability 1 - `risk`, simultaneously across all strata, the cutoffs reject at most
    `max_false_rejection` of the distinct good texts that pass the base rules. Strata with too few
    labels for the test are pooled, and the guarantee applies to the pool as a whole. If the pool is
    also too small, for example when there are no labels, only the base rules apply.

    Null labels and null ids are ignored. Duplicate texts are not independent trials, so they are
    deduplicated and treated as good if any of their labels is good.
    """
    if not (0 < max_false_rejection < 1 and 0 < risk < 0.5):
        raise ValueError("max_false_rejection must be in (0, 1) and risk in (0, 0.5)")
    valid_labels = (
        labels.select("doc_id", (F.col("quality") > 0).alias("good"))
        .dropna()
        .distinct()
    )
    texts = docs.select("doc_id", "text", _stratum_key(by).alias("stratum"))
    signals = add_quality_signals(
        texts.join(broadcast_if_small(valid_labels), "doc_id")
    )
    count_cols = sorted({name for pair in RULES.values() for name in pair})
    examples = materialize(
        signals.filter(~F.col("base_failed"))
        .groupBy(
            "stratum", deterministic_uniform(seed, "text").alias("draw"), *count_cols
        )
        .agg(F.max("good").alias("good"))
    )
    is_holdout = F.col("draw") < holdout_fraction
    cutoffs = _propose_cutoffs(examples.filter(~is_holdout))
    holdout = examples.filter(is_holdout & F.col("good"))
    histogram = holdout.groupBy("stratum", _severity(cutoffs).alias("severity")).count()
    strata = _certify_strata(histogram, max_false_rejection, risk)
    return QualityThresholds(by, cutoffs, materialize(strata))


def apply_thresholds(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Add the `add_quality_signals` columns and `kept`, true if all base rules and cutoffs pass.

    Rows are evaluated independently, so duplicates get the same result. A ratio equal to its cutoff
    passes. Strata without their own test, including unseen ones, use the pooled cutoffs. Each text
    and its words are held in memory in full, regardless of length. Existing columns with the output
    names are replaced, and empty input produces empty output.
    """
    strata = thresholds.strata
    pooled_row = strata.filter(F.isnull("stratum")).first()
    key_col = unique_column_name(docs, "stratum_key")
    slack_col = unique_column_name(docs, "slack")
    slack_lookup = (
        strata.dropna(subset="stratum")
        .select(F.xxhash64("stratum"), "slack")
        .toDF(key_col, slack_col)
    )
    join_condition = F.xxhash64(_stratum_key(thresholds.by)) == F.col(key_col)
    joined = docs.join(hint_if_small(slack_lookup), join_condition, "left")
    max_severity = F.coalesce(
        slack_col, F.lit(pooled_row.slack if pooled_row else SEVERITY_STEPS)
    )
    passes_rules = ~F.col("base_failed") & (
        _severity(thresholds.cutoffs) <= max_severity
    )
    return (
        add_quality_signals(joined)
        .withColumn("kept", passes_rules)
        .drop(key_col, slack_col)
    )
