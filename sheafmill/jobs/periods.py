"""Incremental maintenance of enrolment status history as validity periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sheafmill.functions.values import utc_date
from sheafmill.jobs.partitions import append_new_loads, rewrite_partitions
from sheafmill.jobs.upserts import upsert
from sheafmill.operators.periods import build_status_periods
from sheafmill.operators.skew import join_by_key
from sheafmill.session import interim_tables, materialize_with_stats
from sheafmill.sources.folders import Layout
from sheafmill.sources.warehouse import Warehouse

_START_DATE_LAYOUT = Layout(partition_by=["from_date"], gather=True)


def merge_status_changes(warehouse: Warehouse, batch_df: DataFrame, table: str) -> None:
    """Merge a batch of (id, status, changed_at, load_no) into the status periods in `table`.

    A late-arriving change may split, shift or merge periods, so the effective change for each id
    and timestamp is kept in `<table>_changes` and used to rebuild the periods of the batch's ids.
    The table is partitioned by UTC `from_date`. Only partitions with changed periods are rewritten,
    so a replay writes nothing. Rows with a null `changed_at` are quarantined in `<table>_undated`.
    """
    has_timestamp = col("changed_at").isNotNull()
    changelog_table = f"{table}_changes"
    append_new_loads(warehouse, batch_df.filter(~has_timestamp), f"{table}_undated")
    changes = batch_df.filter(has_timestamp).select(
        "id", "changed_at", "status", "load_no"
    )
    upsert(
        warehouse,
        changes,
        changelog_table,
        ["id", "changed_at"],
        ["load_no", "status"],
        "load_no",
    )
    if (existing_df := warehouse.read_for_update(table)) is None:
        warehouse.publish(
            _build_periods(warehouse.read(changelog_table)), table, _START_DATE_LAYOUT
        )
        return

    with interim_tables(warehouse.spark) as store:
        batch_ids = materialize_with_stats(changes.select("id").distinct(), store)

        def filter_to_batch_ids(df: DataFrame) -> DataFrame:
            return join_by_key(df, batch_ids.rows, ["id"], "semi", batch_ids.is_small)

        rebuilt_df = _build_periods(
            filter_to_batch_ids(warehouse.read(changelog_table))
        ).withColumn("gain", lit(1))
        combined_df = rebuilt_df.unionByName(
            filter_to_batch_ids(existing_df).withColumn("gain", lit(-1))
        )
        delta = col("gain")
        diff_df = (
            combined_df.groupBy(*existing_df.columns)
            .agg(F.sum(delta).alias("gain"))
            .filter(delta != 0)
        )
        diff_df = store(diff_df)

        def apply_changes(df: DataFrame) -> DataFrame:
            unchanged_df = df.join(diff_df, ["id", "valid_from"], "anti")
            return unchanged_df.unionByName(diff_df.filter(delta > 0).drop("gain"))

        rewrite_partitions(warehouse, table, diff_df.select("from_date"), apply_changes)


def _build_periods(changes: DataFrame) -> DataFrame:
    return build_status_periods(changes).withColumn("from_date", utc_date("valid_from"))
