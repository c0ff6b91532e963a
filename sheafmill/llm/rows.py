"""Plumbing that the operators share: joining results back, samples, running totals, Python maps."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheafmill.operators.skew import join_by_key
from sheafmill.session import Materializer, can_broadcast, materialize_with_stats
from sheafmill.sources.names import unique_column_name

_ROWS_PER_BATCH = 256

# A filter of this many bits is at most 2**20 rows of two numbers, whatever it describes.
_BLOOM_FILTER_BITS = 2**26


def attach(
    rows: DataFrame, facts: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Add the columns of the stored table `facts` to `rows`, replacing any of the same name.

    `keys` maps each key column of `facts` to its value for a row. Hot keys are spread out.
    """
    private = {name: unique_column_name(name, rows, facts) for name in keys}
    added = [name for name in facts.columns if name not in keys]
    keyed = rows.withColumns({private[name]: key for name, key in keys.items()}).drop(
        *added
    )
    joined = join_by_key(
        keyed, facts.withColumnsRenamed(private), list(private.values()), how
    )
    return joined.drop(*private.values())


def attach_sparse(
    rows: DataFrame, facts: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Do a "left" or "anti" `attach` of wide rows, most of which have no facts.

    If `facts` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only
    the rows that pass it are shuffled. With more keys than the filter can tell apart, all are.
    """
    if can_broadcast(facts) or facts.count() > _BLOOM_FILTER_BITS // 2:
        return attach(rows, facts, keys, how)

    def place(*key: Column | str) -> tuple[Column, Column]:
        bit = pmod(xxhash64(*key), lit(_BLOOM_FILTER_BITS)).cast("int")
        return shiftright(bit, 6), call_function(
            "shiftleft", lit(1).cast("bigint"), bit % 64
        )

    slot = unique_column_name("slot", rows)
    bits = unique_column_name("bits", rows)
    (set_slot, set_bit), (own_slot, own_bit) = place(*keys), place(*keys.values())
    bloom = broadcast(
        facts.groupBy(set_slot.alias(slot)).agg(bit_or(set_bit).alias(bits))
    )
    passes = (own_slot == col(slot)) & (own_bit.bitwiseAND(col(bits)) != 0)
    joined = attach(rows.join(bloom, passes, "semi"), facts, keys, how)
    added = [name for name in facts.columns if name not in keys]
    without_facts = rows.join(bloom, passes, "anti").drop(*added)
    return joined.unionByName(without_facts, allowMissingColumns=True)


def uniform(seed: int, *values: Column | str) -> Column:
    """A number strictly between 0 and 1 that looks random but depends only on the arguments."""
    return (shiftrightunsigned(xxhash64(lit(seed), *values), 12) + 0.5) / 2.0**52


def bounded_sample(rows: DataFrame, limit: int, draw: Column, total: int) -> DataFrame:
    """Return at most `limit` of the `total` rows: those with the lowest uniform `draw`."""
    # Without the filter, every task would send its own `limit` rows to the final merge.
    return rows.where(draw * total < 2 * limit + 50).orderBy(draw).limit(limit)


def with_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    amount: str,
) -> DataFrame:
    """Add `before`, the sum of `amount` over the key's earlier rows by (`block`, `order`).

    Rows meet only within a block; of a whole key, just one total per block is gathered.
    """
    rows = rows.withColumn("block", block)
    total = F.sum(amount)
    earlier_blocks = (
        F.sum(total).over(Window.partitionBy(*keys).orderBy("block")) - total
    )
    bases = rows.groupBy(*keys, "block").agg(earlier_blocks.alias("base"))
    so_far = Window.partitionBy(*keys, "block").orderBy(*order)
    in_block = total.over(so_far.rowsBetween(Window.unboundedPreceding, 0)) - col(
        amount
    )
    joined = rows.join(bases, [*keys, "block"])
    return joined.withColumn("before", col("base") + in_block).drop("block", "base")


def cogroup_with_salting(
    visits: DataFrame,
    hosts: DataFrame,
    key: str,
    load: Column,
    visitor: Sequence[str],
    store: Materializer,
) -> PandasCogroupedOps:
    """Cogroup stored `visits` with the `hosts` rows of their key, which are of bounded size.

    `load` is the share of one task's work that a visit is. A key in greater demand gets several
    lanes, each with a copy of its hosts, and the `visitor` columns pick a visit's lane. Hosts that
    nobody visits are not sent.
    """
    lanes = materialize_with_stats(
        visits.groupBy(key).agg(ceil(F.sum(load)).alias("lanes")), store
    )
    own_lane = pmod(xxhash64(*visitor), "lanes")
    every_lane = explode(sequence(lit(0).cast("bigint"), col("lanes") - 1))

    def grouped(rows: DataFrame, lane: Column) -> GroupedData:
        counted = join_by_key(rows, lanes.rows, [key], is_small=lanes.is_small)
        return counted.withColumn("lane", lane).drop("lanes").groupBy(key, "lane")

    return grouped(visits, own_lane).cogroup(grouped(hosts, every_lane))


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Run a generator over the rows of each task, holding only a few as Python objects at once."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_record_batches(transform(iter_tuples(batches)), arrow_schema)
        release_memory()

    return rows.mapInArrow(run, fields)


def release_memory() -> None:
    """Hand freed memory back to the system. Workers are reused, and would each keep their peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def slices(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Yield Arrow rows a few at a time, so that what is computed from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def iter_tuples(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple]:
    """Yield Arrow rows as tuples of Python values; lists of numbers come as arrays."""
    for batch in slices(batches):
        yield from zip(*map(_to_python_values, batch.columns))


def to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield tuples as Arrow batches."""
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), schema.types)), schema=schema
        )


def _to_python_values(column: pa.Array | pa.ChunkedArray) -> list:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return [numbers.values.to_numpy() for numbers in column]
    return column.to_pylist()
