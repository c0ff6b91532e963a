"""Queries on training events, which record status changes of course enrolments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, upper

from sheafmill.jobs.periods import merge_status_changes
from sheafmill.jobs.upserts import upsert
from sheafmill.operators.periods import PERIOD_COLUMNS
from sheafmill.operators.quality import count_by
from sheafmill.queries.workspace import split_loads, create_warehouse_from_input
from sheafmill.session import new_scratch_path
from sheafmill.sources.inputs import create_literal_df, read_input
from sheafmill.sources.warehouse import Warehouse

# The steps of an enrolment: (step_no, status, phase).
COURSE_STEPS = (
    (1, "enrolled", "open"),
    (2, "started", "open"),
    (3, "paused", "open"),
    (4, "submitted", "closed"),
    (5, "passed", "closed"),
    (6, "expired", None),
)


def started_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic and status of events whose status is exactly "started"."""
    events = read_input(spark, data_dir, "training_events")
    return events.filter(col("status") == "started").select("topic", "status")


STARTED_EVENTS_SQL = (
    "SELECT topic, status FROM training_events WHERE status = 'started'"
)


def enrich_training_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the upper-cased topic and a common load timestamp to every event."""
    events = read_input(spark, data_dir, "training_events").select(
        "id", "topic", "status"
    )
    return events.withColumns(
        {"topic_upper": upper("topic"), "loaded_at": current_timestamp()}
    )


def create_training_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, create and load a typed table twice to show that a full reload is idempotent."""
    warehouse = Warehouse.scratch(spark)
    folder = new_scratch_path(spark, "training_events")
    events = read_input(spark, data_dir, "training_events").select(
        "id", "topic", "status"
    )
    for _ in range(2):
        warehouse.drop("training_events", purge=True)
        warehouse.create(
            "training_events", "id bigint, topic string, status string", folder=folder
        )
        warehouse.append(events, "training_events")
    return warehouse.read("training_events")


TYPED_EVENTS_SQL = "SELECT id, topic, status FROM training_events"


def literal_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the course steps as a lookup table and count the events at each step."""
    warehouse = Warehouse.scratch(spark)
    steps = create_literal_df(
        spark, COURSE_STEPS, "step_no int, status string, phase string"
    )
    warehouse.publish(steps.coalesce(1), "course_steps")
    status_counts = count_by(read_input(spark, data_dir, "training_events"), "status")
    step_counts = warehouse.read("course_steps").join(status_counts, "status", "left")
    return step_counts.select(*steps.columns, "row_count").fillna({"row_count": 0})


STEP_COUNTS_SQL = """
SELECT step_no, status, phase, count(id) AS row_count
FROM (VALUES (1, 'enrolled', 'open'), (2, 'started', 'open'), (3, 'paused', 'open'),
    (4, 'submitted', 'closed'), (5, 'passed', 'closed'), (6, 'expired', NULL)
) AS steps(step_no, status, phase)
LEFT JOIN training_events USING (status) GROUP BY ALL
"""


def sql_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one topic's events by status with both SQL and the DataFrame API, for comparison."""
    warehouse = create_warehouse_from_input(spark, data_dir, "training_events")
    topic = "spark"
    sql_counts = spark.sql(
        "SELECT 'sql' AS form, status, count(*) AS row_count"
        " FROM IDENTIFIER(:events) WHERE topic = :topic GROUP BY status",
        args={"events": warehouse.qualify("training_events").sql, "topic": topic},
    )
    api_counts = count_by(
        warehouse.read("training_events").filter(col("topic") == topic), "status"
    )
    return sql_counts.unionByName(api_counts.withColumn("form", lit("code")))


TOPIC_STATUS_COUNTS_SQL = """
SELECT unnest(['sql', 'code']) AS form, status, count(*) AS row_count
FROM training_events WHERE topic = 'spark' GROUP BY status
"""


def upsert_training_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches and replay the first, keeping the latest record per enrolment."""
    warehouse = Warehouse.scratch(spark)
    first_batch, second_batch = split_loads(
        read_input(spark, data_dir, "training_events")
    )
    order_columns = ["changed_at", "load_no", "status", "topic"]
    for batch in (first_batch, second_batch, first_batch):
        upsert(
            warehouse,
            batch,
            "enrolments",
            ["id"],
            order_columns,
            partition_by="load_no",
        )
    return warehouse.read("enrolments")


LATEST_CHANGES_SQL = """
FROM training_events QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY changed_at DESC NULLS LAST, load_no DESC, status DESC NULLS LAST, topic DESC NULLS LAST
) = 1
"""


def enrolment_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two batches, replay the first, and return the enrolment status history (SCD Type 2)."""
    warehouse = Warehouse.scratch(spark)
    first_batch, second_batch = split_loads(
        read_input(spark, data_dir, "training_events")
    )
    for batch in (first_batch, second_batch, first_batch):
        merge_status_changes(warehouse, batch, "periods")
    return warehouse.read("periods").select(*PERIOD_COLUMNS)


STATUS_PERIODS_SQL = """
WITH counted AS (
    FROM training_events WHERE changed_at IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY id, changed_at ORDER BY load_no DESC, status DESC NULLS LAST) = 1
), starts AS (
    FROM counted WINDOW w AS (PARTITION BY id ORDER BY changed_at)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT id, status, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to
FROM starts
"""
