"""Mixing sources to target weights by entropy balancing (Hainmueller, Political Analysis 2012).

Document sampling rates minimise the relative entropy to a uniform base rate, subject to each
source's token target and a cap on the rate. The solution is an exponential tilt:

    rate = min(cap, base rate * exp(source tilt * document size))

The tilts minimise the convex dual. Its gradient is each source's expected tokens minus its target
and its Hessian is diagonal, so a Newton step for all sources is one aggregation over a histogram of
document sizes. Only totals are collected to the driver, regardless of the number of sources.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
)

from sheafmill.llm.rows import attach, uniform, with_prefix_sum
from sheafmill.operators.skew import join_by_key
from sheafmill.session import Materializer, interim_tables, materialize
from sheafmill.sources.names import unique_column_name

_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 100

# Priorities have a density of at most 1/4, so a block holds about 1/1024 of a source at most.
_BLOCKS_PER_PRIORITY = 256


@dataclass(frozen=True)
class MixBudget:
    """A budget of `share` times the corpus token count, with at most `max_copies` per document."""

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.share <= self.max_copies:
            raise ValueError("The share must be positive and at most max_copies")

    def rate(self, tilt: Column) -> Column:
        """Return a row's expected number of copies, or 0 if it has no tokens to contribute."""
        tilted = least(
            lit(float(self.max_copies)), self.share * exp(tilt * col("size"))
        )
        return when(col("size") > 0, tilted).otherwise(0.0)

    def priority(self, rate: Column) -> Column:
        """Return the Pareto sampling priority (lowest rounds up first); null for integer rates."""
        fraction = rate - floor(rate)
        draw = uniform(self.seed, "doc_id", "size")
        return when(
            fraction > 0, log(draw * (1 - fraction) / (1 - draw)) - log(fraction)
        )


def plan_mix(
    df: DataFrame, weights_df: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Add `source_size`, `target`, `rate` and `copies` to rows of (doc_id, source, size).

    `size` is a row's token count and `weights_df` has (source, weight). The budget is allocated by
    weight; each target is capped at `max_copies` times the source size, and the excess is
    redistributed. `copies` is the rate rounded up or down so that each source is within half a
    document of its target. The result is deterministic, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and rows whose size is
    null or 0 get no copies. Duplicate rows are counted separately but rounded together.
    """
    key = _source_key()
    with interim_tables(df.sparkSession) as store:
        size = greatest(col("size").cast("bigint"), lit(0)).alias("size")
        doc_sizes_df = store(df.select(key, "doc_id", size))
        histogram_df = store(
            doc_sizes_df.groupBy("key", "size").agg(F.sum("size").alias("tokens"))
        )
        targets_df = _allocate_targets(
            store(_join_source_weights(histogram_df, weights_df)), budget
        )
        sources_df = _solve_tilts(histogram_df, targets_df, budget, store)
        cutoffs_df = _find_rounding_cutoffs(doc_sizes_df, sources_df, budget, store)
        params = struct("source_size", "target", "tilt", "cutoff")
        temp_col = unique_column_name("source", df)
        params_df = materialize(
            sources_df.join(cutoffs_df, "key", "left").select(
                "key", params.alias(temp_col)
            )
        )

    source, rate = col(temp_col), col("rate")
    extra_copy = when(budget.priority(rate) <= source["cutoff"], 1).otherwise(0)
    return (
        attach(
            df.withColumn("size", col("size").cast("bigint")), params_df, {"key": key}
        )
        .withColumns({"source_size": source["source_size"], "target": source["target"]})
        .withColumn("rate", budget.rate(source["tilt"]))
        .withColumn("copies", (floor(rate) + extra_copy).cast("int"))
        .drop(temp_col)
    )


def repeat_copies(plan_df: DataFrame) -> DataFrame:
    """Explode each planned row into `copies` rows, with a zero-based `copy` index."""
    selected_df = plan_df.filter(col("copies") > 0)
    return selected_df.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("key")


def _join_source_weights(histogram_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    sizes_df = histogram_df.groupBy("key").agg(F.sum("tokens").alias("source_size"))
    weight_sums_df = weights_df.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return sizes_df.join(weight_sums_df, "key", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )


def _allocate_targets(sources_df: DataFrame, budget: MixBudget) -> DataFrame:
    """Add `target` by water-filling: raise tokens per unit weight to redistribute capped excess."""
    size = col("source_size")
    weight = col("weight")
    cap, level = size * float(budget.max_copies), 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum(size) * budget.share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.select(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.select(
                "key", size, least(weight * level, cap).alias("target")
            )
        level = next_level


def _solve_tilts(
    histogram_df: DataFrame,
    targets_df: DataFrame,
    budget: MixBudget,
    store: Materializer,
) -> DataFrame:
    """Add each source's `tilt`, and `owed`: its token shortfall when all rates are rounded down."""
    size, target, tilt, low, high = map(
        col, ("source_size", "target", "tilt", "low", "high")
    )
    tokens = col("tokens")
    expected = col("expected")
    rate = budget.rate(tilt)
    initial_state = {
        "tilt": when(target <= 0, -math.inf)
        .when(target >= size * budget.max_copies, math.inf)
        .otherwise(0.0),
        "low": least(lit(0.0), log(try_divide(target, size * budget.share))),
        "high": lit(math.log(budget.max_copies / budget.share)),
    }
    rate_below_cap = when(rate < budget.max_copies, rate)
    moments = (
        F.sum(tokens * rate).alias("expected"),
        F.sum(rate_below_cap * tokens * col("size")).alias("curvature"),
        (target - F.sum(tokens * floor(rate))).alias("owed"),
    )
    # Take a Newton step on log(expected) = log(target), which is nearly linear in the tilt, and
    # fall back to bisection if the step leaves the bracket. Casting to single precision masks
    # rounding differences caused by summation order.
    is_converged = F.abs(expected - target) <= _TOLERANCE * target
    residual = expected * log(try_divide(expected, target))
    newton_tilt = tilt - try_divide(residual, col("curvature"))
    updated_tilt = when(newton_tilt.between(low, high), newton_tilt).otherwise(
        (low + high) / 2
    )
    bracket = {
        "low": when(expected < target, tilt).otherwise(low),
        "high": when(expected > target, tilt).otherwise(high),
    }

    state_df = targets_df.withColumns(initial_state)
    for _ in range(_MAX_NEWTON_STEPS):
        moments_df = store(
            histogram_df.join(state_df, "key").groupBy(*state_df.columns).agg(*moments)
        )
        if moments_df.filter(~is_converged).isEmpty():
            return moments_df.select("key", size, target, tilt, "owed")
        next_tilt = when(is_converged, tilt).otherwise(updated_tilt.cast("float"))
        state_df = (
            moments_df.withColumns(bracket)
            .withColumn("tilt", next_tilt)
            .select(*state_df.columns)
        )
    raise ArithmeticError(f"The tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _find_rounding_cutoffs(
    doc_sizes_df: DataFrame,
    sources_df: DataFrame,
    budget: MixBudget,
    store: Materializer,
) -> DataFrame:
    """Find each source's priority cutoff at which rounding up best matches its token shortfall."""
    priority = budget.priority(budget.rate(col("tilt"))).alias("priority")
    priorities_df = store(
        join_by_key(doc_sizes_df, sources_df.select("key", "tilt", "owed"), ["key"])
        .groupBy("key", "owed", priority)
        .agg(F.sum("size").alias("tokens"))
    ).filter(col("priority").isNotNull())
    block = floor(col("priority") * _BLOCKS_PER_PRIORITY)
    return (
        with_prefix_sum(priorities_df, ["key"], block, ["priority"], "tokens")
        .filter(col("before") + col("tokens") / 2 <= col("owed"))
        .groupBy("key")
        .agg(F.max("priority").alias("cutoff"))
    )
