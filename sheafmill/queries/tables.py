"""Queries that write, replace, evolve and list tables, and read back the results."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from sheafmill.jobs.events import publish_by_day_and_action, read_by_day_and_action
from sheafmill.operators.chunks import chunk_key, filter_nonempty_text
from sheafmill.queries.workspace import split_loads, union_with_labels
from sheafmill.session import new_scratch_path
from sheafmill.sources import catalog
from sheafmill.sources.folders import (
    DEFAULT_LAYOUT,
    Layout,
    build_folder_writer,
    read_folder,
)
from sheafmill.sources.inputs import create_literal_df, input_path, read_input
from sheafmill.sources.names import unique_name
from sheafmill.sources.warehouse import Warehouse

FILE_FORMATS = ("parquet", "orc", "json")


def scan_by_name_and_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table by its one-, two- and three-part names and by path, and aggregate each scan."""
    warehouse = Warehouse.scratch(spark)
    chunks = read_input(spark, data_dir, "pdf_chunks")
    warehouse.publish(chunks, "chunks")
    identifiers = zip(
        ("catalog", "schema", "table"), warehouse.qualify("chunks").spellings()
    )
    scans = {read_by: warehouse.read(name) for read_by, name in identifiers}
    table_path = warehouse.location("chunks")
    scans["path"] = read_folder(spark, table_path, chunks.schema)
    warehouse.drop("chunks")
    scans["dropped"] = read_folder(spark, table_path, chunks.schema)
    total_length = coalesce(F.sum(length("text")), lit(0))
    return (
        union_with_labels("read_by", scans)
        .groupBy("read_by", "load_no")
        .agg(count("*").alias("row_count"), total_length.alias("total_length"))
    )


TOTALS_PER_READ_SQL = """
SELECT unnest(['table', 'schema', 'catalog', 'path', 'dropped']) AS read_by, load_no,
    count(*) AS row_count, coalesce(sum(length(text)), 0)::BIGINT AS total_length
FROM pdf_chunks GROUP BY load_no
"""


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up three schemas and list their tables, excluding dropped tables and views."""
    warehouse = Warehouse.scratch(spark)
    tables_by_schema = {
        "documents": ["pdf_chunks", "search_terms"],
        "training": ["training_events", "search_terms"],
        "spare": [],
    }
    schemas = {label: unique_name(label) for label in tables_by_schema}
    for label, tables in tables_by_schema.items():
        catalog.create_schema(spark, warehouse.catalog, schemas[label])
        for table in tables:
            warehouse.publish(
                read_input(spark, data_dir, table), f"{schemas[label]}.{table}"
            )
    warehouse.drop(f"{schemas['training']}.search_terms", purge=True)

    view_name = unique_name("saved_searches")
    warehouse.read(f"{schemas['documents']}.search_terms").createTempView(view_name)
    listing = catalog.list_tables(spark, schemas.values(), warehouse.catalog)
    spark.catalog.dropTempView(view_name)
    labelled_listing = listing.replace(
        list(schemas.values()), list(schemas), subset=["schema_name"]
    )
    return labelled_listing.withColumnRenamed("schema_name", "schema_label")


CATALOG_LISTING_SQL = """
SELECT 'documents' AS schema_label, 'pdf_chunks' AS table_name, count(*) AS row_count
FROM pdf_chunks
UNION ALL SELECT 'documents', 'search_terms', count(*) FROM search_terms
UNION ALL SELECT 'training', 'training_events', count(*) FROM training_events
UNION ALL SELECT 'spare', NULL, NULL
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of a flat, a nested and a binary table from their Parquet schemas."""
    columns_by_table = {
        name: catalog.describe_columns(spark.read.parquet(input_path(data_dir, name)))
        for name in ("pdf_chunks", "activity_events", "pdf_files")
    }
    return union_with_labels("table_name", columns_by_table)


def overwrite_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a partitioned folder with different partitions, removing all existing ones."""
    chunks = read_input(spark, data_dir, "pdf_chunks")
    output_path = new_scratch_path(spark, "chunks")
    for batch_df in split_loads(chunks):
        build_folder_writer(batch_df, Layout(partition_by=["load_no"])).mode(
            "overwrite"
        ).save(output_path)
    return read_folder(spark, output_path, chunks.schema)


LATER_CHUNKS_SQL = "FROM pdf_chunks WHERE load_no > 7"


def append_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two overlapping batches to a new folder; rows in the overlap are duplicated."""
    chunks = read_input(spark, data_dir, "pdf_chunks")
    output_path = new_scratch_path(spark, "chunks")
    for load_filter in (col("load_no") <= 8, col("load_no") >= 7):
        build_folder_writer(chunks.filter(load_filter)).mode("append").save(output_path)
    return read_folder(spark, output_path, chunks.schema)


APPENDED_LOADS_SQL = """
FROM pdf_chunks WHERE load_no <= 8 UNION ALL FROM pdf_chunks WHERE load_no >= 7
"""


def write_partitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nested events partitioned by UTC day and action; an empty action becomes null."""
    warehouse = Warehouse.scratch(spark)
    events = read_input(spark, data_dir, "activity_events").drop("load_no")
    publish_by_day_and_action(warehouse, events, "events")
    return read_by_day_and_action(warehouse, "events")


PARTITIONED_EVENTS_SQL = """
SELECT event_id, user_info, tags, duration_seconds, event_time,
    make_timestamp(epoch_us(event_time))::DATE AS event_date, nullif(action, '') AS action
FROM activity_events
"""


def format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pages in three file formats and read each table back by name."""
    warehouse = Warehouse.scratch(spark)
    pages = read_input(spark, data_dir, "pdf_pages")
    for fmt in FILE_FORMATS:
        warehouse.publish(pages, f"pages_{fmt}", Layout(fmt))
    return union_with_labels(
        "file_format", {fmt: warehouse.read(f"pages_{fmt}") for fmt in FILE_FORMATS}
    )


PAGES_PER_FORMAT_SQL = (
    "SELECT unnest(['parquet', 'orc', 'json']) AS file_format, * FROM pdf_pages"
)


def republish_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table and its schema with columns derived from its own rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.publish(read_input(spark, data_dir, "pdf_chunks"), "chunks")
    stored_chunks = warehouse.read("chunks")
    chunk_lengths = stored_chunks.select(
        chunk_key(), length("text").alias("text_length"), "load_no"
    )
    warehouse.publish(chunk_lengths, "chunks")
    return warehouse.read("chunks")


CHUNK_LENGTHS_SQL = """
SELECT concat_ws(':', source, chunk_id) AS chunk_key, length(text)::INT AS text_length, load_no
FROM pdf_chunks
"""


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows with new, reordered and missing columns; missing values are read as null."""
    warehouse = Warehouse.scratch(spark)
    earlier_events, later_events = split_loads(
        read_input(spark, data_dir, "training_events")
    )
    warehouse.publish(earlier_events.select("id", "topic", "load_no"), "changes")
    full_schema_events = later_events.filter(col("load_no") <= 11)
    warehouse.append(
        full_schema_events.select("changed_at", "status", "load_no", "topic", "id"),
        "changes",
    )
    warehouse.append(later_events.filter(col("load_no") > 11).drop("topic"), "changes")
    return warehouse.read("changes")


EVOLVED_CHANGES_SQL = """
SELECT id, if(load_no <= 11, topic, NULL) AS topic, load_no,
    if(load_no > 7, changed_at, NULL) AS changed_at, if(load_no > 7, status, NULL) AS status
FROM training_events
"""


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table history after an overwrite, an append, an empty append and another overwrite."""
    warehouse = Warehouse.scratch(spark)
    chunks = read_input(spark, data_dir, "pdf_chunks")
    earlier_chunks, later_chunks = split_loads(chunks)
    warehouse.publish(earlier_chunks, "chunks")
    warehouse.append(later_chunks, "chunks")
    warehouse.append(chunks.filter(lit(False)), "chunks")
    warehouse.publish(filter_nonempty_text(chunks), "chunks")
    return warehouse.history("chunks").drop("write_id")


HISTORY_WITHOUT_TIME_SQL = """
SELECT unnest(range(4)) AS version,
    unnest(['overwrite', 'append', 'append', 'overwrite']) AS write_mode,
    unnest([count(*) FILTER (load_no <= 7), count(*) FILTER (load_no > 7), 0,
        count(*) FILTER (text <> '')]) AS rows_written
FROM pdf_chunks
"""


def refresh_at_stable_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and append to three tables, reading totals by name and by each original path."""
    warehouse = Warehouse.scratch(spark)
    custom_path = new_scratch_path(spark, "chosen")
    chunks = read_input(spark, data_dir, "pdf_chunks")
    load_no = col("load_no")
    table_specs = {
        "raw": (chunks, "chunks", DEFAULT_LAYOUT, None),
        "clean": (
            filter_nonempty_text(chunks),
            f"{unique_name('clean')}.chunks",
            DEFAULT_LAYOUT,
            None,
        ),
        "chosen": (chunks, "by_load", Layout(partition_by=["load_no"]), custom_path),
    }
    saved_paths = {
        name: path or warehouse.location(name)
        for _, name, _, path in table_specs.values()
    }
    totals = []
    for run_no, load_filter in enumerate(
        [load_no <= 7, load_no.between(5, 11), load_no > 11], 1
    ):
        totals_by_table = {}
        for label, (source_df, name, layout, path) in table_specs.items():
            if run_no < 3:
                warehouse.publish(source_df.filter(load_filter), name, layout, path)
            else:
                warehouse.append(source_df.filter(load_filter), name)
            scans = {
                "name": warehouse.read(name),
                "path": _read_saved_path(spark, saved_paths[name]),
            }
            totals_by_table[label] = union_with_labels(
                "read_by",
                {read_by: _compute_totals(df) for read_by, df in scans.items()},
            )
        totals += [
            (run_no, *row)
            for row in union_with_labels("table_label", totals_by_table).collect()
        ]
    schema = "run_no int, table_label string, read_by string, row_count bigint, total_length bigint"
    return create_literal_df(spark, totals, schema)


def _read_saved_path(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet by path with schema inference; return an empty DataFrame if it has no files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_literal_df(spark, [], "text string")


def _compute_totals(chunks: DataFrame) -> DataFrame:
    total_length = coalesce(F.sum(length("text")), lit(0))
    return chunks.agg(count("*").alias("row_count"), total_length.alias("total_length"))


TOTALS_PER_RUN_SQL = """
SELECT run_no, table_label, unnest(['name', 'path']) AS read_by, count(load_no) AS row_count,
    coalesce(sum(length(text)), 0)::BIGINT AS total_length
FROM (
    SELECT *, unnest(['raw', 'clean', 'chosen']) AS table_label
    FROM (VALUES (1, NULL, 7), (2, 5, 11), (3, 5, NULL)) AS runs(run_no, low, high)
)
LEFT JOIN pdf_chunks ON load_no BETWEEN coalesce(low, load_no) AND coalesce(high, load_no)
    AND (table_label <> 'clean' OR text <> '')
GROUP BY run_no, table_label
"""
