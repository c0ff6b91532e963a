"""Deterministically shuffle rows into shards of equal row counts, using only built-in functions.

Rows are numbered in a given order, and a keyed Feistel permutation with cycle walking (Black and
Rogaway, CT-RSA 2002) maps each row number to a position. A row's shard and slot can therefore be
computed from its number, the row count and the seed, independently of other rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from sheafmill.session import materialize
from sheafmill.sources.names import unique_column_name

_FEISTEL_ROUNDS = 8

# `monotonically_increasing_id` uses this many low bits for the row and the rest for the partition.
_ROW_BITS = 33


def assign_shards(
    rows: DataFrame, num_shards: int, order: Sequence[Column | str], seed: int = 0
) -> DataFrame:
    """Add `row_no`, `shard` (from 0) and `slot` (contiguous from 0 within the shard).

    Shard sizes differ by at most one row. The result depends on `order` and `seed` but not on the
    partitioning. Nulls sort first, and ties, such as duplicate rows, are broken arbitrarily. Empty
    input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, num_rows = add_row_numbers(rows, order)
    position = col("slot")
    return numbered.withColumn(
        "slot", permute(col("row_no"), num_rows, seed)
    ).withColumns(
        {
            "shard": (position % num_shards).cast("int"),
            "slot": _int_divide(position, num_shards),
        }
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 250_000
) -> None:
    """Write `shard=<n>/part=<m>` Parquet partitions of consecutive slots, each sorted by slot."""
    parts = sharded.withColumn("part", _int_divide(col("slot"), rows_per_file))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(output_dir)


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the rows with `row_no`, contiguous from 0 in the given order, and the row count."""
    salt_col, id_col, partition_col, offset_col = (
        unique_column_name(name, rows) for name in ("origin", "place", "block", "start")
    )
    # Salting with the input partition id lets equal keys span several range partitions.
    # Materializing keeps the generated ids stable.
    indexed = materialize(
        rows.withColumn(salt_col, spark_partition_id())
        .repartitionByRange(*order, salt_col)
        .sortWithinPartitions(*order)
        .withColumn(id_col, monotonically_increasing_id())
        .drop(salt_col)
    ).withColumn(partition_col, shiftright(id_col, _ROW_BITS))

    partition_size = count("*")
    rows_before = (
        F.sum(partition_size).over(Window.orderBy(partition_col)) - partition_size
    )
    partition_offsets = indexed.groupBy(partition_col).agg(
        rows_before.alias(offset_col)
    )
    numbered = indexed.join(broadcast(partition_offsets), partition_col).withColumn(
        "row_no", col(offset_col) + col(id_col) % 2**_ROW_BITS
    )
    return numbered.drop(id_col, partition_col, offset_col), indexed.count()


def permute(index: Column, size: int, seed: int = 0) -> Column:
    """Apply a seeded permutation of the integers from 0 to `size` - 1 to `index`."""
    height = math.isqrt(max(size - 1, 0)) + 1
    width = max(1, -(-size // height))

    def feistel_round(value: Column, round_key: Column) -> Column:
        left = _int_divide(value, width)
        right = value % width
        round_hash = pmod(xxhash64(lit(seed), round_key, right), lit(height))
        return right * height + (left + round_hash) % height

    def encrypt(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), value, feistel_round)

    def cycle_walk(value: Column) -> Column:
        # A walk visits each out-of-range value at most once, so this many steps always suffice.
        # There are fewer than sqrt(size) such values, and at most that many rows need a walk.
        steps = array_repeat(lit(0), height * width - size)
        result = aggregate(
            steps,
            value,
            lambda acc, _: _replace_if_out_of_range(size, acc, encrypt(acc)),
        )
        return _replace_if_out_of_range(size, value, result)

    return transform(array(encrypt(index.cast("bigint"))), cycle_walk)[0]


def _replace_if_out_of_range(limit: int, value: Column, replacement: Column) -> Column:
    return when(value < limit, value).otherwise(replacement)


def _int_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
