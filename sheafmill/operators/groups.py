"""Skew-resistant ranks and running sums per key.

A plain window shuffles all rows of a key to one task, and a hot key may hold a third of a table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, shiftright, struct

# Ordered operations partition each key into blocks of 2**BLOCK_BITS consecutive positions.
BLOCK_BITS = 14

Order = Sequence[Column | str]


def block_of(position: Column | str, block_bits: int = BLOCK_BITS) -> Column:
    """Return the index of the block containing `position`."""
    return shiftright(position, block_bits)


def first_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `row_no`. Each task emits only its local top `n`."""
    row_no = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_no.alias("row_no"), "*")


def first_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows per key with a 1-based `row_no`.

    Spark also applies the rank limit before the shuffle, so a task emits at most `n` rows per key.
    """
    row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_no", row_no).filter(col("row_no") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic. Partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    width: Column,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Compute prefix sums of `width` per non-null key, ordered by the unique `position`.

    Adds `offset`, the sum over the key's preceding rows, and `total_width`, the sum over all its
    rows. Running sums are computed within blocks; only block totals are shuffled by key. `df` is
    evaluated once if it contains only the keys, the position and the inputs to `width`.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    key_window = Window.partitionBy(*keys)
    running_sums = (
        df.withColumn("_block", block_of(position, block_bits))
        # The join would otherwise add this filter to one side only, preventing shuffle reuse.
        .filter(col("_block").isNotNull())
        .repartition(*keys, "_block")
        .withColumn(
            "_end",
            F.sum(width).over(block_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    block_width = max_by("_end", position)
    block_offsets = running_sums.groupBy(*keys, "_block").agg(
        (F.sum(block_width).over(key_window.orderBy("_block")) - block_width).alias(
            "_base"
        ),
        F.sum(block_width).over(key_window).alias("total_width"),
    )
    offset = (col("_base") + col("_end") - width).alias("offset")
    return running_sums.join(block_offsets, [*keys, "_block"]).select(
        *df.columns, offset, "total_width"
    )
