"""Incremental event processing: log ingestion, running counts, deduplication and hourly windows."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from sheafmill.functions.values import utc_date
from sheafmill.jobs.partitions import in_partitions, collect_partition_values
from sheafmill.operators.events import accepted_events, decode_lines, rejected_lines
from sheafmill.operators.hours import (
    LATENESS,
    get_closed_hour_counts,
    count_hourly_events,
)
from sheafmill.operators.quality import count_by
from sheafmill.session import cached, settings
from sheafmill.sources.folders import REBALANCED_LAYOUT, DEFAULT_LAYOUT, Layout
from sheafmill.sources.json_lines import stream_lines
from sheafmill.sources.warehouse import Warehouse
from sheafmill.streaming.sinks import process_available_batches, publish_stream


def load_new_logs(
    warehouse: Warehouse,
    folder: str,
    table: str,
    extra_columns: Mapping[str, Column] | None = None,
) -> None:
    """Append flattened events from the new JSON log files in `folder`, plus `extra_columns`.

    Rejected lines are appended unchanged to `<table>_rejected`, along with the rejection reason.
    """

    def write_batch(batch: DataFrame, write_id: str | None) -> None:
        with cached(batch):
            events = accepted_events(batch).withColumns(dict(extra_columns or {}))
            warehouse.append(events, table, write_id=write_id)
            warehouse.append(
                rejected_lines(batch), f"{table}_rejected", REBALANCED_LAYOUT, write_id
            )

    decoded = decode_lines(stream_lines(warehouse.spark, folder))
    process_available_batches(warehouse, decoded, table, write_batch)


def maintain_counts(
    warehouse: Warehouse,
    stream: DataFrame,
    table: str,
    keys: Sequence[str],
    state_partitions: int = 2,
) -> None:
    """Maintain the stream's running `row_count` per key in `table`, across runs.

    Each task pre-aggregates its rows, so size `state_partitions` by key cardinality rather than
    input volume. The first run fixes the value for the lifetime of the checkpoint.
    """
    with settings(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        publish_stream(warehouse, count_by(stream, *keys), table)


def append_deduplicated(
    warehouse: Warehouse, stream: DataFrame, table: str, time_column: str | None = None
) -> None:
    """Append each distinct row of the stream once, no matter how late its duplicates arrive.

    Batches are deduplicated against the target table. Spark's streaming `dropDuplicates` would
    keep a second copy of the table in executor state, and shuffle all duplicates of a hot row to
    one task without partial aggregation. With `time_column`, the table is partitioned by its UTC
    `event_date`, and each batch reads only the partitions it has rows for.
    """
    partition_columns = {"event_date": utc_date(time_column)} if time_column else {}
    layout = (
        Layout(partition_by=list(partition_columns), gather=True)
        if partition_columns
        else DEFAULT_LAYOUT
    )

    def to_row_struct(df: DataFrame) -> DataFrame:
        # Wrap the columns in a struct to make the comparison null-safe.
        return df.select(struct(*stream.columns).alias("row"))

    def write_batch(batch: DataFrame, write_id: str | None) -> None:
        new_rows = to_row_struct(batch).distinct()
        if (existing := warehouse.read_for_update(table)) is not None:
            for name, expr in partition_columns.items():
                existing = existing.filter(
                    in_partitions(name, collect_partition_values(batch.select(expr)))
                )
            new_rows = new_rows.join(to_row_struct(existing), "row", "anti")
        warehouse.append(
            new_rows.select("row.*").withColumns(partition_columns),
            table,
            layout,
            write_id,
        )

    process_available_batches(warehouse, stream, table, write_batch)


def append_closed_hours(
    warehouse: Warehouse, events: DataFrame, table: str, lateness: timedelta = LATENESS
) -> None:
    """Append the final (hour_start, action, event_count) of hourly windows closed by new loads.

    Loads must arrive complete and in order, and are evaluated one at a time: a window closes with
    the first load containing an event `lateness` past its end, and later events for it are
    dropped. Spark's watermark advances per micro-batch instead, so a catch-up run over several
    loads would count different events than daily runs. Partial counts for open windows are kept
    in `<table>_tallies`.
    """
    counts_table = f"{table}_tallies"

    def write_batch(batch: DataFrame, write_id: str | None) -> None:
        warehouse.append(count_hourly_events(batch), counts_table, write_id=write_id)
        pending = warehouse.read(counts_table)
        if (existing := warehouse.read_for_update(table)) is not None:
            last_closed_hour = existing.select(F.max("hour_start")).scalar()
            pending = pending.filter(
                coalesce(col("hour_start") > last_closed_hour, lit(True))
            )
        warehouse.append(
            get_closed_hour_counts(pending, lateness), table, write_id=write_id
        )

    projected_events = events.select("load_no", "event_time", "action")
    process_available_batches(warehouse, projected_events, table, write_batch)
