"""Skew-aware joins and windows that keep every row of a key, even one with a third of the data.

Hot keys are detected by sampling the key columns, and only their rows take the slower, salted
path. Sampling affects only load balancing, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from sheafmill.session import Materializer, can_broadcast, materialize_with_stats
from sheafmill.sources.names import unique_column_name

SALT_BUCKETS = 1024

# Salting replicates a key's lookup rows SALT_BUCKETS times, so it only helps keys with more rows.
# Only the largest of those keys are salted; any other holds under 0.1% of the rows.
_HOT_KEY_THRESHOLD = 2 * SALT_BUCKETS
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01


def join_by_key(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Join `df` to a table with few rows per key; `how` is "inner", "left", "semi" or "anti".

    `lookup` is broadcast if it is small. Its size is measured here unless `is_small` is given, so
    it should be cheap to read. If it is too large to broadcast, hot keys are salted across many
    tasks and their `lookup` rows are replicated for each salt.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A {how} join would keep the copies that spreading a hot key makes"
        )
    if can_broadcast(lookup) if is_small is None else is_small:
        return df.join(broadcast(lookup), list(keys), how)

    is_hot = _is_hot_key(df, keys)
    salt_col = unique_column_name("salt", df, lookup)
    row_salt = when(is_hot, spark_partition_id() % SALT_BUCKETS).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0)))
    # Force a sort-merge join so that Spark cannot broadcast based on an underestimated size.
    replicated = lookup.withColumn(salt_col, all_salts).hint("merge")
    return (
        df.withColumn(salt_col, row_salt)
        .join(replicated, [*keys, salt_col], how)
        .drop(salt_col)
    )


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    store: Materializer,
    block_rows: int = 1024,
) -> DataFrame:
    """Inner-join two tables of distinct rows, which are cheap to read and may share hot keys.

    A key's rows are hashed into blocks of about `block_rows` on each side. Each pair of blocks is
    joined independently, so the key's output is distributed over as many tasks as needed.
    """
    sides = left.select(*keys, lit(0).alias("side")).union(right.select(*keys, lit(1)))
    counts = array(
        *(ceil(count_if(col("side") == side) / block_rows) for side in (0, 1))
    )
    counts_col, *salt_cols = (
        unique_column_name(label, left, right) for label in ("blocks", "left", "right")
    )
    block_counts = sides.groupBy(*keys).agg(counts.alias(counts_col))
    hot_keys = materialize_with_stats(
        block_counts.filter(array_max(counts_col) > 1), store
    )
    if not hot_keys.row_count:
        return left.join(right, list(keys))

    def add_salts(df: DataFrame, side: int) -> DataFrame:
        num_blocks, num_other_blocks = (
            greatest(col(counts_col)[i], lit(1)) for i in (side, 1 - side)
        )
        return (
            join_by_key(df, hot_keys.rows, keys, "left", hot_keys.is_small)
            .withColumn(salt_cols[side], pmod(xxhash64(*df.columns), num_blocks))
            .withColumn(
                salt_cols[1 - side], explode(sequence(lit(0), num_other_blocks - 1))
            )
            .drop(counts_col)
        )

    return (
        add_salts(left, 0)
        .join(add_salts(right, 1).hint("merge"), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def flag_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, which is true only for the first row of each key.

    A hot key's rows are first ranked within their input partition. Only the top row from each
    partition is then ranked globally; the other rows stay salted by input partition.
    """

    def is_first_row(*salt: Column) -> Column:
        return (
            row_number().over(Window.partitionBy(*keys, *salt).orderBy(*order_by)) == 1
        )

    is_hot = _is_hot_key(df, keys)
    salt = col("_salt")
    is_candidate = col(flag_col)
    hot_rows = (
        df.filter(is_hot)
        .withColumn("_salt", spark_partition_id())
        .withColumn(flag_col, is_first_row(salt))
        .withColumn(flag_col, is_candidate & is_first_row(when(~is_candidate, salt)))
        .drop("_salt")
    )
    return df.filter(~is_hot).withColumn(flag_col, is_first_row()).unionByName(hot_rows)


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    # Both sides must hash a key as the same type, or they would disagree on whether it is hot.
    schema = df.schema.toNullable()
    key_hash = xxhash64(*(col(key).try_cast(schema[key].dataType) for key in keys))
    sampled = df.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    hot_keys = (
        sampled.groupBy("key")
        .count()
        .filter(col("count") >= _HOT_KEY_THRESHOLD * _SAMPLE_FRACTION)
    )
    return key_hash.isin(
        [row.key for row in hot_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
    )
