"""Finalize hourly event counts across batch loads, using a watermark to handle late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, when

from sheafmill.functions.values import add_duration, period_index

HOUR = timedelta(hours=1)
LATENESS = timedelta(hours=24)


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Return `event_count` and the `latest` event time per load, UTC `hour_start` and action."""
    hour_start = timestamp_seconds(period_index("event_time", HOUR) * HOUR.seconds)
    return (
        events.filter(col("event_time").isNotNull())
        .groupBy("load_no", hour_start.alias("hour_start"), "action")
        .agg(count("*").alias("event_count"), F.max("event_time").alias("latest"))
    )


def with_watermark_status(
    hourly_counts: DataFrame, lateness: timedelta = LATENESS
) -> DataFrame:
    """Add the status `fate`: "late" if an earlier load closed the hour, else "closed" or "open".

    After each load, hours ending at or before the watermark (maximum event time so far minus
    `lateness`) are closed. The watermark state has one row per load, so it fits in a single task.
    """
    earlier_loads = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    max_event_times = hourly_counts.groupBy("load_no").agg(
        F.max(F.max("latest")).over(earlier_loads).alias("seen_before"),
        F.max(F.max("latest")).over(Window.partitionBy()).alias("seen_now"),
    )
    closes_at = add_duration("hour_start", HOUR + lateness)
    status = (
        when(closes_at <= col("seen_before"), "late")
        .when(closes_at <= col("seen_now"), "closed")
        .otherwise("open")
    )
    return hourly_counts.join(max_event_times, "load_no").select(
        *hourly_counts.columns, status.alias("fate")
    )


def get_closed_hour_counts(
    hourly_counts: DataFrame, lateness: timedelta = LATENESS
) -> DataFrame:
    """Return (hour_start, action, event_count) for closed hours, excluding late events."""
    closed = with_watermark_status(hourly_counts, lateness).filter(
        col("fate") == "closed"
    )
    return closed.groupBy("hour_start", "action").agg(
        F.sum("event_count").alias("event_count")
    )


def count_statuses_per_load(
    hourly_counts: DataFrame, lateness: timedelta = LATENESS
) -> DataFrame:
    """Count each load's events by watermark status, to show the impact of `lateness`."""
    event_count = col("event_count")
    status_counts = (
        F.sum(when(col("fate") == status, event_count).otherwise(0)).alias(
            f"{status}_count"
        )
        for status in ("closed", "open", "late")
    )
    return (
        with_watermark_status(hourly_counts, lateness)
        .groupBy("load_no")
        .agg(*status_counts)
    )
