"""Queries that declare pipeline datasets and refresh them."""

from collections.abc import Sequence
from functools import reduce

from pyspark import pipelines as dp
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from sheafmill.operators.chunks import filter_nonempty_text
from sheafmill.operators.quality import count_by
from sheafmill.plans.declarations import Declarations, declare
from sheafmill.plans.refresh import refresh
from sheafmill.queries.workspace import union_with_labels
from sheafmill.session import materialize, settings
from sheafmill.sources.inputs import create_literal_df, read_input, stream_input
from sheafmill.sources.warehouse import Warehouse


def refresh_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a materialized view and its downstream counts twice; the refresh is idempotent."""
    warehouse = Warehouse.scratch(spark)
    with declare() as datasets:

        @dp.materialized_view
        def status_changes():
            return read_input(spark, data_dir, "training_events").select(
                "id", "topic", "status"
            )

        @dp.table
        def status_counts():
            return count_by(spark.table("status_changes"), "status")

    refresh(warehouse, datasets)
    refresh(warehouse, datasets)
    return warehouse.read("status_counts")


STATUS_COUNTS_SQL = (
    "SELECT status, count(*) AS row_count FROM training_events GROUP BY status"
)


def run_declared_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one dataset of each type twice, and count the stored rows after each run."""
    warehouse = Warehouse.scratch(spark)
    with declare() as datasets:

        @dp.temporary_view
        def usable():
            return filter_nonempty_text(read_input(spark, data_dir, "pdf_chunks"))

        @dp.materialized_view
        def source_sizes():
            return count_by(spark.table("usable"), "source")

        @dp.table
        def size_counts():
            return count_by(
                spark.table("source_sizes"), "row_count", name="source_count"
            )

        @dp.table
        def event_log():
            return stream_input(spark, data_dir, "activity_events")

        dp.create_streaming_table("status_log")

        @dp.append_flow(target="status_log")
        def status_changes():
            return read_input(spark, data_dir, "training_events")

    counts_per_run = []
    for run_no in (1, 2):
        refresh(warehouse, datasets)
        table_names = ["source_sizes", "size_counts", "event_log", "status_log"]
        counts_per_run.append(snapshot_row_counts(warehouse, table_names, run_no))
    return reduce(DataFrame.union, counts_per_run)


DATASET_SIZES_SQL = """
WITH sizes AS (SELECT count(*) AS size FROM pdf_chunks WHERE text <> '' GROUP BY source)
SELECT run_no, unnest(['source_sizes', 'size_counts', 'event_log', 'status_log']) AS dataset,
    unnest([(SELECT count(*) FROM sizes), (SELECT count(DISTINCT size) FROM sizes),
        (SELECT count(*) FROM activity_events), run_no * (SELECT count(*) FROM training_events)])
        AS row_count
FROM (VALUES (1), (2)) AS runs(run_no)
"""


def snapshot_row_counts(
    warehouse: Warehouse, dataset_names: Sequence[str], run_no: int
) -> DataFrame:
    """Collect (run_no, dataset, row_count) eagerly, before a later run changes the datasets."""
    counts = union_with_labels(
        "dataset", {name: count_by(warehouse.read(name)) for name in dataset_names}
    )
    rows = [(run_no, *row) for row in counts.collect()]
    return create_literal_df(
        warehouse.spark, rows, "run_no int, dataset string, row_count bigint"
    )


def refresh_view_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a partitioned view before and after its input changes, and return both snapshots."""
    warehouse = Warehouse.scratch(spark)
    events = read_input(spark, data_dir, "training_events")
    refresh(warehouse, _declare_topic_counts(events.filter(col("load_no") <= 7)))
    first_snapshot = materialize(warehouse.read("topic_counts"))
    refresh(warehouse, _declare_topic_counts(events.filter(col("load_no") >= 5)))
    snapshots = union_with_labels(
        "run_no", {1: first_snapshot, 2: warehouse.read("topic_counts")}
    )
    return snapshots.select("run_no", "load_no", "topic", "status", "row_count")


def _declare_topic_counts(events: DataFrame) -> Declarations:
    with declare() as datasets:

        @dp.temporary_view
        def events_with_topic():
            return events.filter(col("topic").isNotNull())

        @dp.materialized_view(partition_cols=["load_no"])
        def topic_counts():
            view = events.sparkSession.table("events_with_topic")
            return count_by(view, "load_no", "topic", "status")

    return datasets


TOPIC_COUNTS_PER_RUN_SQL = """
SELECT run_no, load_no, topic, status, count(*) AS row_count
FROM (
    SELECT 1 AS run_no, * FROM training_events WHERE load_no <= 7
    UNION ALL SELECT 2, * FROM training_events WHERE load_no >= 5
)
WHERE topic IS NOT NULL GROUP BY ALL
"""


def append_flows_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batch flows to a table and rerun one, which duplicates its rows."""
    warehouse = Warehouse.scratch(spark)
    events = read_input(spark, data_dir, "training_events").select(
        "id", "topic", "status"
    )

    def select_started_events() -> DataFrame:
        return union_with_labels(
            "flow", {"started": events.filter(col("status") == "started")}
        )

    def select_spark_events() -> DataFrame:
        return union_with_labels(
            "flow", {"spark": events.filter(col("topic") == "spark")}
        )

    for flows in (
        {"started": select_started_events, "spark": select_spark_events},
        {"started": select_started_events},
    ):
        with declare() as datasets:
            dp.create_streaming_table("selected_events")
            for name, query in flows.items():
                dp.append_flow(target="selected_events", name=name)(query)
        refresh(warehouse, datasets)
    return warehouse.read("selected_events")


APPENDED_FLOWS_SQL = """
SELECT unnest(['started', 'started']) AS flow, id, topic, status
FROM training_events WHERE status = 'started'
UNION ALL SELECT 'spark', id, topic, status FROM training_events WHERE topic = 'spark'
"""


def flow_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per local date in three views; only the second overrides the time zone."""
    warehouse = Warehouse.scratch(spark)
    time_zone_key = "spark.sql.session.timeZone"
    conf_by_flow = {"before": {}, "shifted": {time_zone_key: "+09:00"}, "after": {}}

    def count_daily_events() -> DataFrame:
        events = read_input(spark, data_dir, "activity_events")
        return count_by(events, to_date("event_time").alias("event_date"))

    with declare() as datasets:
        for name, spark_conf in conf_by_flow.items():
            dp.materialized_view(name=name, spark_conf=spark_conf)(count_daily_events)
    with settings(spark, {time_zone_key: "UTC"}):
        refresh(warehouse, datasets)
    return union_with_labels(
        "flow", {name: warehouse.read(name) for name in conf_by_flow}
    )


DAILY_COUNTS_PER_ZONE_SQL = """
SELECT flow, (make_timestamp(epoch_us(event_time)) + to_hours(hours))::DATE AS event_date,
    count(*) AS row_count
FROM (
    SELECT event_time, unnest(['before', 'shifted', 'after']) AS flow, unnest([0, 9, 0]) AS hours
    FROM activity_events
)
GROUP BY ALL
"""
