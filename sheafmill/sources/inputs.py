"""Read input tables from `<data_dir>/<name>.parquet` and create DataFrames from literal rows."""

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Explicit schemas avoid a schema inference job on every read and are required for streaming.
SCHEMAS = {
    "pdf_files": "file_path string, content binary, modified_at timestamp, load_no int",
    "pdf_pages": "source string, page_no int, text string",
    "pdf_texts": "source string, text string, load_no int",
    "pdf_chunks": "source string, chunk_id bigint, text string, load_no int",
    "search_terms": "term_id bigint, keyword string",
    "event_lines": "file_name string, line_no int, line_text string, load_no int",
    "activity_events": (
        "event_id bigint, user_info struct<id:string,department:string>, action string, "
        "tags array<string>, duration_seconds bigint, event_time timestamp, load_no int"
    ),
    "training_events": "id bigint, topic string, status string, changed_at timestamp, load_no int",
    "tool_calls": "call_id bigint, function_name string, arguments string, called_at timestamp",
}

# Approximate micro-batch size when processing a backlog, which limits the work lost in a crash.
BATCH_BYTES = 128 * 2**30


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    # File streams require a folder or a glob. Use a glob so that single-file inputs also work.
    pattern = re.sub(r"(.)$", r"[\1]", input_path(data_dir, name))
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.schema(SCHEMAS[name]).parquet(pattern)


def create_literal_df(
    spark: SparkSession, rows: Sequence, schema: str | None = None
) -> DataFrame:
    """Create a DataFrame from tuples or dicts with a DDL schema, or from dicts without one.

    The rows are embedded in the query plan, so Spark knows their size and needs no Python worker.
    """
    if schema is None:
        names = sorted({name for row in rows for name in row})
        return spark.createDataFrame(
            pa.table({n: [row.get(n) for row in rows] for n in names})
        )
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, supporting any column type."""
    null_columns = (
        lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    )
    return spark.range(0).select(*null_columns)
