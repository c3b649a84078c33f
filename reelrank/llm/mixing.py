"""Mix sources to target weights with pivotal sampling, using only built-in Spark functions.

A source's target divided by its size is the expected number of copies of each of its documents,
e.g. 1.4. Rounding each document independently would let the source's total drift. Pivotal sampling
(dependent rounding) instead pairs two undecided documents and randomly transfers mass between them
until one is fully included or excluded (Deville and Tillé, 1998). This preserves both expectations
and their sum. The undecided document moves on to the next pairing, in a tree reduction whose nodes
Spark evaluates in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import deterministic_randint, deterministic_uniform
from reelrank.llm.words import WORD_PATTERN, word_count
from reelrank.operators.skew import salted_join
from reelrank.session import materialize

# Maps the `source` column of a DataFrame with one row per source to that source's weight.
WeightFunction = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up each source in `weights`, defaulting to 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")

    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that repeats `cycle` over sources in code point order, null last."""

    def get_weight(source: Column) -> Column:
        index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(F.lit(list(cycle)), index % len(cycle))

    return get_weight


@dataclass(frozen=True)
class Mixture:
    """Allocates `budget` times the corpus size across sources in proportion to their `weights`.

    Each source is capped at `max_epochs` times its own size, and any excess is redistributed.
    Each node of the reduction tree processes `fan_in` undecided documents on average.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 0 or self.fan_in < 2:
            raise ValueError(
                "budget and max_epochs cannot be negative, nor fan_in below 2"
            )


def compute_source_targets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return (source, n_rows, source_size, target), given rows with a `source` and a `size`.

    Uses water-filling: with sources sorted by when they reach their cap, each prefix of capped
    sources implies a target per unit weight for the rest, and the maximum of these is the solution.
    The unpartitioned windows process only one row per source.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    sources = totals.withColumn(
        "weight", mixture.weights(F.col("source")).cast("double")
    )
    capacity = F.col("source_size") * float(mixture.max_epochs)
    all_sources = Window.partitionBy()
    fill_order = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    total_budget = F.sum("source_size").over(all_sources) * float(mixture.budget)
    remaining_budget = total_budget - F.zeroifnull(F.sum(capacity).over(preceding))
    remaining_weight = F.sum("weight").over(all_sources) - F.zeroifnull(
        F.sum("weight").over(preceding)
    )
    implied_level = F.when(
        F.col("weight") > 0, F.try_divide(remaining_budget, remaining_weight)
    )
    levels = sources.withColumn("level", implied_level)
    level = F.zeroifnull(F.max("level").over(all_sources))
    return levels.select(
        *totals.columns, F.least(capacity, level * F.col("weight")).alias("target")
    )


def _make_candidate(unit: Column, size: Column, mass: Column) -> Column:
    """Build the struct for an undecided document, rounded up with probability `mass` / `size`."""
    return F.struct(size.alias("size"), unit.alias("unit"), mass.alias("mass"))


def _pivotal_step(state: Column, candidate: Column, seed: int) -> Column:
    """Pair the pivot, `state.holder`, with `candidate` and round one of the two up or down."""
    pivot = state["holder"]
    pivot_capacity = pivot["size"] - pivot["mass"]
    candidate_capacity = candidate["size"] - candidate["mass"]
    gain = F.least(pivot_capacity, candidate["mass"])
    loss = F.least(candidate_capacity, pivot["mass"])

    def transfer_mass(receiver: Column, donor: Column, capacity: Column) -> Column:
        receiver_selected = F.struct(
            _make_candidate(
                donor["unit"], donor["size"], donor["mass"] - capacity
            ).alias("holder"),
            F.array_append(state["winners"], receiver["unit"]).alias("winners"),
        )
        merged = _make_candidate(
            receiver["unit"], receiver["size"], receiver["mass"] + donor["mass"]
        )
        donor_rejected = F.struct(
            merged.alias("holder"), state["winners"].alias("winners")
        )
        return F.when(donor["mass"] >= capacity, receiver_selected).otherwise(
            donor_rejected
        )

    # The pivot gains with probability loss / (gain + loss), which preserves its expected mass.
    draw = deterministic_uniform(seed, pivot["unit"], candidate["unit"])
    return F.when(
        draw * (gain + loss) < loss, transfer_mass(pivot, candidate, pivot_capacity)
    ).otherwise(transfer_mass(candidate, pivot, candidate_capacity))


def _pivotal_sample(
    candidates: DataFrame, max_rows: int, mixture: Mixture
) -> DataFrame:
    """Return the `unit` of each (source_key, n_rows, holder) candidate that is rounded up.

    `max_rows` is the largest `n_rows`. Each source's final pivot is rounded half up.
    """
    fan_in = mixture.fan_in
    seed = mixture.seed
    selected = []
    while True:
        n_nodes = F.ceil(F.col("n_rows") / fan_in)
        node = deterministic_randint(
            n_nodes, seed, F.lit(len(selected)), "holder.unit"
        ).alias("node")
        grouped = candidates.groupBy("source_key", n_nodes.alias("n_rows"), node)
        queues = grouped.agg(
            F.sort_array(F.collect_list("holder"), asc=False).alias("queue")
        )
        initial_state = F.struct(
            F.get("queue", 0).alias("holder"),
            F.array().cast("array<long>").alias("winners"),
        )
        remaining = F.slice("queue", 2, F.size("queue"))
        final_state = F.aggregate(
            remaining, initial_state, lambda acc, x: _pivotal_step(acc, x, seed)
        )
        candidates = materialize(
            queues.select("source_key", "n_rows", F.inline(F.array(final_state)))
        )
        selected.append(candidates.select(F.explode("winners").alias("unit")))
        if max_rows <= fan_in ** len(selected):
            selected_pivots = candidates.filter(
                "2 * holder.mass >= holder.size"
            ).select("holder.unit")
            return reduce(DataFrame.union, selected, selected_pivots)


def _sampling_unit() -> Column:
    """Return the key of rows sampled together: source and id, or source and text for a null id."""
    return F.xxhash64("source", "doc_id", F.when(F.isnull("doc_id"), F.col("text")))


def _plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    keys = [_sampling_unit().alias("unit"), F.xxhash64("source").alias("source_key")]
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"), *keys)
    )
    targets = compute_source_targets(doc_sizes, mixture)
    targets = materialize(
        targets.withColumn("source_key", F.xxhash64("source")).drop("source")
    )
    rows = salted_join(doc_sizes, targets, "source_key", "n_rows")

    epochs = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    fraction = epochs - F.floor(epochs)
    units = rows.filter(fraction > 0).groupBy("source_key", "n_rows", "unit")
    candidate = _make_candidate(
        F.col("unit"), F.sum("size"), F.sum("size") * F.max(fraction)
    )
    max_rows = targets.agg(F.max("n_rows")).first()[0] or 0
    selected = _pivotal_sample(units.agg(candidate.alias("holder")), max_rows, mixture)

    flagged = salted_join(
        rows, selected.withColumn("extra", F.lit(1)), "unit", how="left"
    )
    extra_copy = F.when(fraction > 0, F.col("extra"))
    return flagged.withColumn(
        "copies", F.floor(epochs) + F.coalesce(extra_copy, F.lit(0))
    )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source, copies) for every row of `docs`.

    Sizes are word counts, and targets come from `compute_source_targets`. Each document is sampled
    in full `copies` times: its source's target divided by its source's size, rounded up or down.
    The total words `taken` from a source differ from its target by at most half a document. The
    result does not depend on partitioning.

    A null source is treated like any other source. A null or empty text is never sampled. Rows
    that share an id and source, or have a null id and share a text and source, are rounded as one
    document. A source's last undecided document is rounded half up. Each text is held in memory in
    full while its words are counted, however long. Extra columns are ignored regardless of name,
    and empty input produces empty output.
    """
    plan = _plan(docs, mixture)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated `copies` times according to `plan_mix`."""
    plan = _plan(docs, mixture)
    copy_counts = materialize(
        plan.filter("copies > 0").select("unit", "copies").distinct()
    )
    non_empty_docs = docs.filter(F.regexp_like("text", F.lit(WORD_PATTERN)))
    rows = non_empty_docs.select(
        _sampling_unit().alias("unit"), F.struct("*").alias("row")
    )
    sampled = salted_join(rows, copy_counts, "unit")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
