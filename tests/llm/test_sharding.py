from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, corr, floor, lit

from sheafmill.llm.sharding import assign_shards, add_row_numbers, permute, write_shards
from sheafmill.session import settings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("total", [1, 2, 3, 5, 17, 64, 65, 1001, 10_001])
def test_permutation_is_bijective(spark, total):
    positions = (
        spark.range(total).select(permute(col("id"), total, seed=total)).toArrow()[0]
    )
    assert sorted(positions.to_pylist()) == list(range(total))


def test_permutation_stays_in_range_for_a_trillion_rows(spark):
    total = 10**12 + 1
    positions = (
        spark.range(total - 2000, total).select(permute(col("id"), total)).toArrow()[0]
    )
    assert len(set(positions.to_pylist())) == 2000 and all(
        0 <= n < total for n in positions.to_pylist()
    )


def test_permutation_is_uncorrelated_with_input_order_and_across_seeds(spark):
    a, b = (
        permute(col("id"), 5000, seed).alias(name) for seed, name in enumerate("ab")
    )
    permutations_df = spark.range(5000).select("id", a, b)
    assert all(
        abs(r) < 0.05
        for r in permutations_df.agg(corr("id", "a"), corr("a", "b")).first()
    )


def test_shard_assignment_follows_row_numbers_regardless_of_partitioning(spark):
    df = spark.range(203).select((col("id") * 7 - 500).alias("doc_id"))
    position = permute(col("id"), 203, seed=4)
    expected_df = spark.range(203).select(
        col("id") * 7 - 500, position % 8, floor(position / 8)
    )
    for num_partitions in (1, 13):
        sharded_df = assign_shards(
            df.repartition(num_partitions), 8, ["doc_id"], seed=4
        )
        assert_rows_equal(sharded_df.select("doc_id", "shard", "slot"), expected_df)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)


def test_null_and_duplicate_rows_get_unique_slots(table):
    rows = [(None, None)] * 3 + [(1, "same")] * 40 + [(2, ""), (3, "long " * 200_000)]
    sharded_df = assign_shards(
        with_conflicting_columns(table(DOCUMENTS_SCHEMA, *rows)), 8, ["doc_id"]
    )
    assert_balanced_contiguous_shards(sharded_df.select("shard", "slot").collect(), 8)
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    assert_conflicting_columns_preserved(sharded_df)


def test_row_numbering_splits_hot_key_across_tasks(spark):
    df = spark.range(8000, numPartitions=8).select(lit(1).alias("k"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, total = add_row_numbers(df, ["k"])
    assert sorted(row.row_no for row in numbered_df.collect()) == list(range(total))
    assert len(numbered_df.inputFiles()) >= 4


def test_empty_input_returns_no_rows(table):
    assert assign_shards(table(DOCUMENTS_SCHEMA), 8, ["doc_id"]).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50), 2, ["id"]),
        str(tmp_path / "out"),
        rows_per_file=10,
    )
    files = sorted(tmp_path.glob("out/shard=1/part=*/*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))
