"""Sessionization of user events, given as rows of (user_id, event_time, event_id).

Events are bucketed into time slots as long as the idle gap, so a user's events in one slot always
belong to the same session. Session boundaries are then computed over slots (at most 48 per user
per day with the default gap), so no task has to hold all of a user's events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    exists,
    explode,
    lag,
    sequence,
    struct,
    when,
)

from sheafmill.functions.values import add_duration, period_index, utc_date
from sheafmill.operators.skew import join_by_key
from sheafmill.session import Materializer, materialize

IDLE_GAP = timedelta(minutes=30)
SESSION_COLUMNS = ("user_id", "first_at", "last_at", "event_count")


def extract_user_events(events: DataFrame) -> DataFrame:
    """Flatten events to (user_id, event_time, event_id), dropping null users and timestamps."""
    user_events = events.select(
        col("user_info.id").alias("user_id"), "event_time", "event_id"
    )
    return user_events.filter(
        col("user_id").isNotNull() & col("event_time").isNotNull()
    )


def sessionize(
    user_events: DataFrame, gap: timedelta = IDLE_GAP, store: Materializer = materialize
) -> DataFrame:
    """Return (user_id, first_at, last_at, event_count) for every session.

    An event at most `gap` after the user's previous event belongs to the same session;
    `event_count` counts distinct event ids.
    """
    bucketed_events = user_events.withColumn("slot", period_index("event_time", gap))
    slots = bucketed_events.groupBy("user_id", "slot").agg(
        F.min("event_time").alias("slot_start"), F.max("event_time").alias("slot_end")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = col("slot_start") <= add_duration(
        lag("slot_end").over(user_window), gap
    )
    session_start = when(is_same_session, None).otherwise(col("slot_start"))
    slot_sessions = slots.withColumn("opening", session_start).select(
        "user_id", "slot", F.max("opening").over(user_window).alias("first_at")
    )
    event_count = count_distinct("event_id").alias("event_count")
    return (
        join_by_key(bucketed_events, store(slot_sessions), ["user_id", "slot"])
        .groupBy("user_id", "first_at")
        .agg(F.max("event_time").alias("last_at"), event_count)
    )


def compute_daily_spans(user_events: DataFrame) -> DataFrame:
    """Return (user_id, day, first_at, last_at): each user's event time range per UTC day."""
    return user_events.groupBy("user_id", utc_date("event_time").alias("day")).agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
    )


def find_reopened_sessions(
    sessions: DataFrame, daily_spans: DataFrame, gap: timedelta = IDLE_GAP
) -> DataFrame:
    """Return (user_id, first_at, last_at) for sessions within `gap` of the user's `daily_spans`."""
    lower_bound = add_duration("first_at", -gap)
    upper_bound = add_duration("last_at", gap)
    new_spans = daily_spans.withColumnsRenamed(
        {"first_at": "new_from", "last_at": "new_to"}
    )
    return (
        sessions.withColumn("day", _explode_days(lower_bound, upper_bound))
        .join(new_spans, ["user_id", "day"])
        .filter((col("new_from") <= upper_bound) & (col("new_to") >= lower_bound))
        .select("user_id", "first_at", "last_at")
        .distinct()
    )


def group_spans_by_day(spans: DataFrame) -> DataFrame:
    """Collect the (first_at, last_at) spans overlapping each (user_id, day) into `spans`."""
    exploded = spans.withColumn("day", _explode_days(col("first_at"), col("last_at")))
    return exploded.groupBy("user_id", "day").agg(
        collect_list(struct("first_at", "last_at")).alias("spans")
    )


def filter_events_in_spans(user_events: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep the events within a span from `group_spans_by_day` for the same user and `day`."""
    event_time = col("event_time")
    is_in_span = exists(
        "spans", lambda span: event_time.between(span.first_at, span.last_at)
    )
    return (
        join_by_key(user_events, spans, ["user_id", "day"])
        .filter(is_in_span)
        .drop("spans")
    )


def _explode_days(start: Column, end: Column) -> Column:
    return explode(sequence(utc_date(start), utc_date(end)))
