"""Pack document chunks into training sequences with hierarchical best-fit bin packing.

Groups of bounded size are packed independently with best-fit decreasing. Nearly full bins are
final. The rest become the items of the next level, which merges several groups, up to the root of
the tree. Packing uses only ids and lengths, so tokens are shuffled at most once, in the final join.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sheafmill.session import Materializer, interim_tables, materialize
from sheafmill.sources.names import unique_column_name

_FAN_IN = 16


def pack(
    chunks: DataFrame,
    capacity: int,
    group_items: int = 2**16,
    fill_threshold: float = 0.995,
) -> DataFrame:
    """Add `sequence_id` and `offset` (contiguous from 0) to rows that have a `length` in tokens.

    No sequence exceeds `capacity`. Each task packs about `group_items` items at a time, and a bin
    is final once its fill ratio reaches `fill_threshold`. Every row is assigned separately,
    including duplicates. Rows whose length is null, negative or above the capacity get nulls.
    """
    item_col = unique_column_name("item", chunks)
    length = col("length")
    unassigned = chunks.drop("sequence_id", "offset")
    indexed = materialize(
        unassigned.withColumn(item_col, monotonically_increasing_id())
    )
    needs_packing = coalesce(length.between(0, capacity - 1), lit(False))
    with interim_tables(chunks.sparkSession) as store:
        items = indexed.filter(needs_packing).select(
            col(item_col).alias("item"), length.cast("bigint")
        )
        levels = _pack_levels(items, capacity, group_items, fill_threshold, store)
        assignments = materialize(
            _resolve_bin_assignments(levels).toDF(item_col, "sequence_id", "offset")
        )

    is_full = length == capacity
    singleton_cols = {
        "sequence_id": when(is_full, col(item_col)),
        "offset": when(is_full, 0),
    }
    packed = indexed.filter(needs_packing).join(assignments, item_col)
    return packed.unionByName(
        indexed.filter(~needs_packing).withColumns(singleton_cols)
    ).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, and the `doc_ids` and `lengths` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("of"))
    )
    ids = aggregate("of.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    columns = "sequence_id", "ids", "doc_ids", "lengths"
    return sequences.select("sequence_id", ids, "of.doc_id", "of.length").toDF(*columns)


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in; return the bin ids and offsets.

    A bin's id is the index of its first item.
    """
    bins_by_free_space = defaultdict(list)
    free_spaces = []
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        bin_id, free_space = index, capacity
        if (pos := bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[pos]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[pos]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _pack_levels(
    items: DataFrame,
    capacity: int,
    group_items: int,
    fill_threshold: float,
    store: Materializer,
) -> list[DataFrame]:
    """Return (item, bin, offset) for each level, which packs the previous level's open bins."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets = pack_best_fit(group["length"].to_pylist(), capacity)
        group = group.append_column("bin", group["item"].take(bins))
        return group.append_column("offset", pa.array(offsets, pa.int64()))

    schema = "item bigint, length bigint, group bigint, bin bigint, offset bigint"
    num_groups = max(1, -(-items.count() // group_items))
    levels = []
    items = items.withColumn("group", xxhash64("item"))
    while True:
        grouped = items.withColumn("group", pmod("group", lit(num_groups))).groupBy(
            "group"
        )
        levels.append(store(grouped.applyInArrow(pack_group, schema)))
        if num_groups == 1:
            return levels
        bins = levels[-1].groupBy(col("bin").alias("item"))
        bin_totals = bins.agg(
            F.sum("length").alias("length"), F.min("group").alias("group")
        )
        open_bins = store(bin_totals.filter(col("length") < fill_threshold * capacity))
        items = _filter_mergeable_bins(open_bins, capacity)
        next_num_groups = max(
            -(-num_groups // _FAN_IN), -(-(count := items.count()) // group_items)
        )
        if count < 2 or next_num_groups >= num_groups:
            return levels
        num_groups = next_num_groups


def _filter_mergeable_bins(bins: DataFrame, capacity: int) -> DataFrame:
    """Drop bins that are too full to merge with even the smallest bin."""
    min_length = bins.select(F.min("length")).first()[0] or 0
    return bins.filter(col("length") <= capacity - min_length)


def _resolve_bin_assignments(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each first-level item to its final bin and offset by following its parent bins."""
    assignments = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        assignments = level.join(
            assignments.toDF("bin", "outer", "shift"), "bin", "left"
        ).select(
            "item",
            coalesce("outer", "bin").alias("bin"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )
    return assignments
