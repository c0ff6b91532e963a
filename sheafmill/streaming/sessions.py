"""Incremental sessionization of an event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, lit

from sheafmill.functions.values import utc_date
from sheafmill.jobs.partitions import (
    in_partitions,
    collect_partition_values,
    rewrite_partitions,
)
from sheafmill.operators.sessions import (
    IDLE_GAP,
    compute_daily_spans,
    find_reopened_sessions,
    sessionize,
    extract_user_events,
    filter_events_in_spans,
    group_spans_by_day,
)
from sheafmill.session import interim_tables
from sheafmill.sources.folders import Layout
from sheafmill.sources.warehouse import Warehouse
from sheafmill.streaming.sinks import process_available_batches

_USER_EVENTS_LAYOUT = Layout(partition_by=["day"], gather=True)
_SESSIONS_LAYOUT = Layout(partition_by=["last_date"], gather=True)


def maintain_sessions(
    warehouse: Warehouse, events: DataFrame, table: str, gap: timedelta = IDLE_GAP
) -> None:
    """Maintain all user sessions in `table`, including open ones, however late events arrive.

    Spark's session windows require a watermark, which drops late events, and process each user in
    a single task. Instead, user events are logged by UTC day in `<table>_sightings`, and sessions
    are partitioned by `last_date`. Each batch recomputes only the affected sessions, reads only
    the log partitions they span, and rewrites only the partitions in which they end.
    """
    events_table = f"{table}_sightings"

    def write_batch(batch: DataFrame, write_id: str | None) -> None:
        warehouse.append(
            batch.withColumn("day", utc_date("event_time")),
            events_table,
            _USER_EVENTS_LAYOUT,
            write_id,
        )
        if warehouse.read_for_update(table) is not None:
            _recompute_sessions(
                warehouse, table, batch, warehouse.read(events_table), gap
            )
            return
        with interim_tables(warehouse.spark) as materialize:
            sessions = sessionize(warehouse.read(events_table), gap, materialize)
            warehouse.publish(_with_last_date(sessions), table, _SESSIONS_LAYOUT)

    process_available_batches(
        warehouse, extract_user_events(events), table, write_batch
    )


def _recompute_sessions(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    user_events: DataFrame,
    gap: timedelta,
) -> None:
    with interim_tables(warehouse.spark) as materialize:
        batch_spans = materialize(compute_daily_spans(batch))
        if not (days := collect_partition_values(batch_spans.select("day"))):
            return
        is_recent = col("last_date") >= date_sub(lit(min(days)), gap.days + 1)
        reopened = materialize(
            find_reopened_sessions(
                warehouse.read(table).filter(is_recent), batch_spans, gap
            )
        )
        spans = materialize(
            group_spans_by_day(reopened.unionByName(batch_spans.drop("day")))
        )
        candidate_events = user_events.filter(
            in_partitions("day", collect_partition_values(spans.select("day")))
        )
        recomputed = materialize(
            _with_last_date(
                sessionize(
                    materialize(filter_events_in_spans(candidate_events, spans)),
                    gap,
                    materialize,
                )
            )
        )

        def merge(existing: DataFrame) -> DataFrame:
            return existing.join(reopened, ["user_id", "first_at"], "anti").unionByName(
                recomputed
            )

        affected_dates = recomputed.select("last_date").union(
            _with_last_date(reopened).select("last_date")
        )
        rewrite_partitions(warehouse, table, affected_dates, merge)


def _with_last_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("last_date", utc_date("last_at"))
