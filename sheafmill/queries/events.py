"""Queries on activity events and their JSON logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheafmill.jobs.events import (
    export_events,
    load_events,
    downcast_events,
    publish_department_summary,
)
from sheafmill.operators import tags
from sheafmill.operators.durations import DurationModel
from sheafmill.operators.events import EVENT_SCHEMA, count_rejections, flatten_events
from sheafmill.operators.hours import count_statuses_per_load, count_hourly_events
from sheafmill.operators.json_fields import count_field_types, summarize_field_history
from sheafmill.session import materialize
from sheafmill.sources.folders import read_folder
from sheafmill.sources.inputs import read_input
from sheafmill.sources.warehouse import Warehouse

LAST_TRAINING_LOAD = 10


def infer_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the log schema by counting occurrences of each field path and type."""
    return count_field_types(_read_log_lines(spark, data_dir))


def detect_json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loads contain each log field and type, to detect schema drift early."""
    return summarize_field_history(_read_log_lines(spark, data_dir))


def count_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected log lines by reason and mistyped field, with an example of each."""
    return count_rejections(_read_log_lines(spark, data_dir))


def department_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log lines into a flat table and publish a summary by department and action."""
    warehouse = Warehouse.scratch(spark)
    load_events(warehouse, _read_log_lines(spark, data_dir), "events")
    publish_department_summary(warehouse, "events", "department_activity")
    return warehouse.read("department_activity")


DECODED_LINES_SQL = r"""
WITH parsed AS (
    SELECT line_text, load_no, CASE WHEN json_valid(line_text) THEN line_text END AS j
    FROM event_lines WHERE regexp_matches(line_text, '[^ \t]')
), checked AS (
    SELECT line_text, load_no, CASE WHEN json_type(j) = 'OBJECT'
        AND list_bool_and([
            coalesce(json_type(j, path), 'NULL') = 'NULL'
            OR json_type(j, path) LIKE '%BIGINT' AND TRY_CAST(j ->> path AS BIGINT) IS NOT NULL
            FOR path IN ['$.event_id', '$.duration_seconds']])
        AND list_bool_and([
            coalesce(json_type(j, path), 'NULL') IN ('NULL', 'VARCHAR')
            FOR path IN ['$.action', '$.user.id', '$.user.department']])
        AND coalesce(json_type(j, '$.user'), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(json_type(j, '$.tags'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'VARCHAR'], json_type(j, '$.tags[*]'))
        THEN j END AS event
    FROM parsed
)
SELECT (event ->> '$.event_id')::BIGINT AS event_id,
    CASE WHEN json_type(event, '$.user') = 'OBJECT'
        THEN {'id': event ->> '$.user.id', 'department': event ->> '$.user.department'} END
        AS user_info,
    event ->> '$.action' AS action,
    CASE WHEN json_type(event, '$.tags') = 'ARRAY' THEN event ->> '$.tags[*]' END AS tags,
    (event ->> '$.duration_seconds')::BIGINT AS duration_seconds,
    CASE WHEN event IS NULL THEN line_text END AS corrupt_line, load_no
FROM checked
"""

FLAT_LOG_EVENTS_SQL = f"""
SELECT event_id, user_info.id AS user_id, user_info.department AS department, action,
    duration_seconds::INT AS duration_seconds, load_no
FROM ({DECODED_LINES_SQL}) AS lines
WHERE corrupt_line IS NULL
    AND coalesce(lines.duration_seconds, 0) BETWEEN -2147483648 AND 2147483647
"""

DEPARTMENT_ACTIVITY_SQL = f"""
SELECT department, action, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    sum(duration_seconds)::BIGINT AS total_seconds, avg(duration_seconds) AS mean_seconds
FROM ({FLAT_LOG_EVENTS_SQL}) GROUP BY department, action
"""


def export_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nested events as JSON log files and read them back."""
    events = read_input(spark, data_dir, "activity_events")
    export_path = export_events(Warehouse.scratch(spark), events, "event_export")
    return read_folder(spark, export_path, EVENT_SCHEMA, "json").withColumnRenamed(
        "user", "user_info"
    )


EXPORTED_EVENTS_SQL = "SELECT * EXCLUDE (event_time, load_no) FROM activity_events"


def flatten_and_narrow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the events and downcast integers to 32 bits, quarantining rows that overflow."""
    events = read_input(spark, data_dir, "activity_events")
    valid_events, _ = downcast_events(
        Warehouse.scratch(spark), events, "overflowing_events"
    )
    return valid_events


NARROWED_EVENTS_SQL = """
SELECT event_id::INT AS event_id, user_info.id AS user_id, user_info.department AS department,
    action, duration_seconds::INT AS duration_seconds
FROM activity_events AS e
WHERE e.event_id BETWEEN -2147483648 AND 2147483647
    AND coalesce(e.duration_seconds, 0) BETWEEN -2147483648 AND 2147483647
"""


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event's tags array into one row per tag."""
    return tags.explode_tags(read_input(spark, data_dir, "activity_events"))


EVENT_TAGS_SQL = "SELECT event_id, action, unnest(tags) AS tag FROM activity_events"


def top_tags_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tags for each action, ranked by event count."""
    return tags.rank_tags_per_action(read_input(spark, data_dir, "activity_events"))


TOP_TAGS_SQL = f"""
SELECT action, row_number() OVER (PARTITION BY action ORDER BY event_count DESC, tag)::INT
    AS row_no, tag, event_count
FROM (
    SELECT action, tag, count(DISTINCT event_id) AS event_count
    FROM ({EVENT_TAGS_SQL}) WHERE tag <> '' GROUP BY action, tag
)
QUALIFY row_no <= 5
"""


def tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into the connected components of their co-occurrence graph."""
    return tags.group_tags(read_input(spark, data_dir, "activity_events"))


TAG_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS events
    FROM (SELECT DISTINCT event_id, tag FROM ({EVENT_TAGS_SQL}) WHERE tag <> '')
), links AS (
    SELECT x.tag AS a, y.tag AS b FROM uses x JOIN uses y USING (event_id)
    GROUP BY x.tag, y.tag, x.events, y.events
    HAVING count(*) >= 2 AND 10 * count(*) >= x.events + y.events - count(*)
), reached(tag, other) AS (
    SELECT tag, tag FROM uses UNION SELECT tag, b FROM reached JOIN links ON a = other
)
SELECT *, count(*) OVER (PARTITION BY group_tag) AS group_size
FROM (SELECT tag, min(other) AS group_tag FROM reached GROUP BY tag)
"""


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's events by hourly window status: closed, still open, or dropped as late."""
    hourly_counts = count_hourly_events(read_input(spark, data_dir, "activity_events"))
    return count_statuses_per_load(materialize(hourly_counts))


EVENT_OUTCOMES_SQL = """
WITH timed AS (
    SELECT load_no, epoch_us(event_time) // 3600000000 AS hour_no
    FROM activity_events WHERE event_time IS NOT NULL
), judged AS (
    SELECT load_no, CASE
        WHEN hour_no + 25 <= (SELECT max(hour_no) FROM timed WHERE load_no < t.load_no) THEN 'late'
        WHEN hour_no + 25 <= (SELECT max(hour_no) FROM timed) THEN 'closed'
        ELSE 'open' END AS fate
    FROM timed AS t
)
SELECT load_no, count(*) FILTER (fate = 'closed') AS closed_count,
    count(*) FILTER (fate = 'open') AS open_count, count(*) FILTER (fate = 'late') AS late_count
FROM judged GROUP BY load_no
"""


def predict_event_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a duration model on the earlier loads and predict durations for the later events."""
    events = read_input(spark, data_dir, "activity_events")
    is_training = col("load_no") <= LAST_TRAINING_LOAD
    model = DurationModel.fit(flatten_events(events.filter(is_training)))
    holdout_events = flatten_events(events.filter(~is_training))
    return model.predict(
        holdout_events.select("event_id", "action", "department", "duration_seconds")
    )


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "event_lines").withColumnRenamed(
        "line_text", "line"
    )
