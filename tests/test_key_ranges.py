"""Test that an upsert scans only the target rows in the incoming batch's key range."""

from sheafmill.jobs.upserts import upsert, filter_to_key_range
from sheafmill.session import materialize
from tests.support import assert_rows_equal, get_physical_plan


def test_key_range_filter_is_pushed_down(spark, table):
    target_df = materialize(spark.range(100).union(table("id bigint", (None,))))
    filtered_df = filter_to_key_range(target_df, table("id bigint", (42,), (40,)), "id")
    assert_rows_equal(filtered_df, [(40,), (41,), (42,), (None,)])
    assert "GreaterThanOrEqual(id,40),LessThanOrEqual(id,42)" in get_physical_plan(
        filtered_df
    )
    assert_rows_equal(
        filter_to_key_range(target_df, table("id bigint"), "id"), [(None,)]
    )


def test_key_range_filter_is_skipped_for_string_keys(table):
    target_df = table("id string", ("a",))
    assert filter_to_key_range(target_df, table("id string", ("b",)), "id") is target_df


def test_small_upsert_preserves_rows_outside_key_range(spark, warehouse, table):
    schema = "id bigint, version bigint"
    initial_batch = (
        spark.range(200_000)
        .selectExpr("id", "-id AS version")
        .union(table(schema, (None, 0)))
    )
    small_batch = materialize(table(schema, (7, 1), (9, -10), (None, 2)).coalesce(1))
    for batch in (initial_batch, small_batch):
        upsert(warehouse, batch, "latest", ["id"], ["version"])
    target_df = warehouse.read("latest")
    assert target_df.count() == 200_001
    assert_rows_equal(
        target_df.filter("NOT version <=> -id").select("id", "version"),
        [(7, 1), (None, 2)],
    )
