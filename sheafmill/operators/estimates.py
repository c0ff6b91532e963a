"""Single-pass data profiling that shuffles small per-group summaries instead of raw rows."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from sheafmill.functions.values import any_null
from sheafmill.session import estimate_size_bytes

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15

# Approximate limit on the input whose sketches one task merges (about 500 input tasks).
BYTES_PER_MERGE = 64 * 2**30

DistinctCountSpec = Mapping[str, Sequence[str]]


def percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return exact percentiles per key as (*keys, percent, row_count, column), ignoring nulls.

    The column must have low cardinality, as lengths do. Its histogram is then smaller than
    a quantile sketch, merges in parallel and has no approximation error.
    """
    key_window = Window.partitionBy(*keys)
    histogram = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(
            F.sum(count("*")).over(key_window.orderBy(column)).alias("rank"),
            F.sum(count("*")).over(key_window).alias("row_count"),
        )
    )
    return (
        histogram.withColumn("percent", explode(lit(list(percents))))
        .filter(col("rank") * 100 >= col("row_count") * col("percent"))
        .groupBy(*keys, "percent", "row_count")
        .agg(F.min(column).alias(column))
    )


def approx_distinct_counts(
    df: DataFrame, keys: Sequence[str], spec: DistinctCountSpec
) -> DataFrame:
    """Return each key's exact `row_count` and an approximate distinct count per entry in `spec`.

    `spec` maps output names to the columns to count. Combinations containing a null are excluded.
    """
    estimates = {name: hll_sketch_estimate(name) for name in spec}
    return _build_distinct_sketches(df, keys, spec).withColumns(estimates)


def approx_running_distinct_counts(
    df: DataFrame, step_column: str, spec: DistinctCountSpec
) -> DataFrame:
    """Like `approx_distinct_counts`, but cumulative up to and including each `step_column` value.

    The number of steps, such as daily loads, must be small: one task holds all their sketches.
    """
    running_window = Window.orderBy(step_column).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        name: hll_sketch_estimate(hll_union_agg(name).over(running_window))
        for name in spec
    }
    totals["row_count"] = F.sum("row_count").over(running_window)
    return _build_distinct_sketches(df, [step_column], spec).withColumns(totals)


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return (column, estimate) for values occurring in more than `min_share` of non-null rows.

    The estimation error is under a quarter of `min_share`, so there are no false negatives and
    no value below half of `min_share` is reported.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = lit(10 * top_k)
    sketch = call_function("approx_top_k_accumulate", col(column), max_tracked)
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))

    def merge_sketches(name: str) -> Column:
        return call_function("approx_top_k_combine", col(name), max_tracked)

    return (
        _aggregate_sketches(
            df.filter(col(column).isNotNull()), [], {"sketch": sketch}, merge_sketches
        )
        .select("row_count", inline(frequent_items))
        .filter(col("count") > 0.75 * min_share * col("row_count"))
        .select(col("item").alias(column), col("count").alias("estimate"))
    )


def _build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], spec: DistinctCountSpec
) -> DataFrame:
    sketches = {name: _hll_sketch(columns) for name, columns in spec.items()}
    return _aggregate_sketches(df, keys, sketches, hll_union_agg)


def _hll_sketch(columns: Sequence[str]) -> Column:
    # Hash first to support multiple columns and empty strings, which the sketch would skip.
    return hll_sketch_agg(when(~any_null(*columns), xxhash64(*columns)), _SKETCH_BITS)


def _aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketches: Mapping[str, Column],
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Return each key's `row_count` and sketches, using two-stage aggregation for large tables."""
    aggregates = [
        count("*").alias("row_count"),
        *(s.alias(name) for name, s in sketches.items()),
    ]
    num_buckets = estimate_size_bytes(df) // BYTES_PER_MERGE
    if num_buckets < 2:
        return df.groupBy(*keys).agg(*aggregates)
    by_bucket = df.withColumn("_lane", spark_partition_id() % num_buckets).groupBy(
        *keys, "_lane"
    )
    total = F.sum("row_count").alias("row_count")
    merged = (merge_fn(name).alias(name) for name in sketches)
    # Unlike a global aggregate, grouping by a constant returns no row for empty input.
    return by_bucket.agg(*aggregates).groupBy(*keys or [lit(True)]).agg(total, *merged)
