"""Jobs for loading, downcasting, summarising and exporting activity events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, nullif, when

from sheafmill.functions.values import utc_date
from sheafmill.operators.events import (
    EVENT_SCHEMA,
    accepted_events,
    decode_lines,
    flatten_events,
    downcast_to_int32,
    rejected_lines,
    summarise_departments,
)
from sheafmill.session import cached
from sheafmill.sources.folders import (
    REBALANCED_LAYOUT,
    NULL_PARTITION,
    Layout,
    hash_partition_value,
)
from sheafmill.sources.history import WriteRecord
from sheafmill.sources.json_lines import read_json_lines
from sheafmill.sources.warehouse import Warehouse


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of JSON logs as nested events, with malformed lines in `corrupt_line`."""
    return read_json_lines(spark, path, EVENT_SCHEMA).withColumnRenamed(
        "user", "user_info"
    )


def load_events(warehouse: Warehouse, lines: DataFrame, table: str) -> WriteRecord:
    """Overwrite `table` with flattened events from JSON log lines, parsing each `line` once.

    Rejected lines are written unchanged to `<table>_rejected`, along with the rejection reason.
    """
    with cached(decode_lines(lines)) as decoded_df:
        write_record = warehouse.publish(accepted_events(decoded_df), table)
        warehouse.publish(
            rejected_lines(decoded_df), f"{table}_rejected", REBALANCED_LAYOUT
        )
    return write_record


def publish_department_summary(
    warehouse: Warehouse, event_table: str, table: str
) -> WriteRecord:
    """Overwrite `table` with a summary of the stored flattened events by department and action."""
    return warehouse.publish(summarise_departments(warehouse.read(event_table)), table)


def downcast_events(
    warehouse: Warehouse, events: DataFrame, overflow_table: str
) -> tuple[DataFrame, int]:
    """Flatten events and downcast their ids and durations to 32-bit integers.

    Overwrites `overflow_table` with rows that overflow. Returns (valid rows, overflow row count).
    """
    valid_df, overflow_df = downcast_to_int32(
        flatten_events(events), ["event_id", "duration_seconds"]
    )
    overflow_write = warehouse.publish(overflow_df, overflow_table, REBALANCED_LAYOUT)
    return valid_df, overflow_write.rows_written


def publish_by_day_and_action(
    warehouse: Warehouse, events: DataFrame, table: str
) -> WriteRecord:
    """Overwrite `table` with the events, partitioned by UTC `event_date` and `action`.

    An empty action is stored as null. Every other action gets its own partitions and is preserved
    exactly, regardless of length, when the table is read by name. The only exception is the Spark
    catalog's null partition sentinel, which is stored under an alias.
    """
    action = nullif("action", lit(""))
    escaped_action = when(action == NULL_PARTITION, _null_partition_alias()).otherwise(
        action
    )
    output_df = events.withColumns(
        {"event_date": utc_date("event_time"), "action": escaped_action}
    )
    layout = Layout(partition_by=["event_date", "action"], gather=True)
    return warehouse.publish(output_df, table, layout)


def read_by_day_and_action(warehouse: Warehouse, table: str) -> DataFrame:
    """Read `table` and restore the aliased sentinel; filters on `action` still prune partitions."""
    action = col("action")
    restored_action = when(action == _null_partition_alias(), NULL_PARTITION).otherwise(
        action
    )
    return warehouse.read(table).withColumn("action", restored_action)


def _null_partition_alias() -> Column:
    return concat(lit(NULL_PARTITION), hash_partition_value(lit(NULL_PARTITION)))


def export_events(warehouse: Warehouse, events: DataFrame, table: str) -> str:
    """Overwrite `table` with the events as UTF-8 JSON Lines and return the output directory."""
    records = events.select(
        "event_id", col("user_info").alias("user"), "action", "tags", "duration_seconds"
    )
    return warehouse.publish(records, table, Layout("json")).contents.folder
