"""Queries that stream input tables into streaming tables."""

from pyspark import pipelines as dp
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheafmill.functions.values import utc_date
from sheafmill.operators.sessions import SESSION_COLUMNS
from sheafmill.plans.declarations import declare
from sheafmill.plans.refresh import refresh
from sheafmill.sources.folders import Layout
from sheafmill.sources.inputs import read_input, stream_input
from sheafmill.sources.warehouse import Warehouse
from sheafmill.streaming.documents import append_keyword_alerts
from sheafmill.streaming.sessions import maintain_sessions
from sheafmill.streaming.sinks import append_stream


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available events into a table partitioned by UTC event date."""
    warehouse = Warehouse.scratch(spark)
    events = stream_input(spark, data_dir, "activity_events")
    events_with_date = events.withColumn("event_date", utc_date("event_time"))
    daily_layout = Layout(partition_by=["event_date"], gather=True)
    append_stream(warehouse, events_with_date, "events", layout=daily_layout)
    return warehouse.read("events")


DATED_EVENTS_SQL = """
SELECT *, make_timestamp(epoch_us(event_time))::DATE AS event_date FROM activity_events
"""


def stream_append_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two streams to one timeline twice; the rerun resumes from checkpoints, adding no rows."""
    warehouse = Warehouse.scratch(spark)

    def stream_entries(flow_name: str, table: str, *columns: str) -> DataFrame:
        stream_df = stream_input(spark, data_dir, table).select(
            lit(flow_name), *columns
        )
        return stream_df.toDF("flow", "item_id", "name", "happened_at")

    with declare() as datasets:
        dp.create_streaming_table("timeline")

        @dp.append_flow(target="timeline")
        def activity():
            return stream_entries(
                "activity", "activity_events", "event_id", "action", "event_time"
            )

        @dp.append_flow(target="timeline")
        def calls():
            return stream_entries(
                "calls", "tool_calls", "call_id", "function_name", "called_at"
            )

    refresh(warehouse, datasets)
    refresh(warehouse, datasets)
    return warehouse.read("timeline")


TIMELINE_SQL = """
SELECT 'activity' AS flow, event_id AS item_id, action AS name, event_time AS happened_at
FROM activity_events
UNION ALL SELECT 'calls', call_id, function_name, called_at FROM tool_calls
"""


def stream_keyword_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed chunks against the saved keywords and store an alert for every hit."""
    warehouse = Warehouse.scratch(spark)
    terms = read_input(spark, data_dir, "search_terms")
    append_keyword_alerts(
        warehouse, stream_input(spark, data_dir, "pdf_chunks"), terms, "alerts"
    )
    return warehouse.read("alerts")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed events with a 30-minute inactivity gap."""
    warehouse = Warehouse.scratch(spark)
    maintain_sessions(
        warehouse, stream_input(spark, data_dir, "activity_events"), "sessions"
    )
    return warehouse.read("sessions").select(*SESSION_COLUMNS)


USER_SESSIONS_SQL = """
WITH marked AS (
    SELECT user_info.id AS user_id, event_time, event_id,
        epoch_us(event_time) - lag(epoch_us(event_time)) OVER w > 30 * 60 * 1e6 AS after_pause
    FROM activity_events WHERE user_info.id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_info.id ORDER BY event_time)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS pauses
    FROM marked
)
SELECT user_id, min(event_time) AS first_at, max(event_time) AS last_at,
    count(DISTINCT event_id) AS event_count
FROM numbered GROUP BY user_id, pauses
"""
