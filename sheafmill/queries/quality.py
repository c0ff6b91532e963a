"""Data quality queries for the chunk table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheafmill.jobs.chunks import (
    publish_with_quarantine,
    publish_cleaned,
    validate_cleaned,
)
from sheafmill.operators import chunk_quality, sequences
from sheafmill.operators.quality import count_nulls
from sheafmill.queries.workspace import create_warehouse_from_input
from sheafmill.sources.inputs import read_input
from sheafmill.sources.warehouse import Warehouse


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw chunks and the nulls in their key and text columns."""
    return count_nulls(
        read_input(spark, data_dir, "pdf_chunks"), ["source", "chunk_id", "text"]
    )


_NULL_COUNTS = """
count(*) - count(source) AS missing_source, count(*) - count(chunk_id) AS missing_chunk_id,
count(*) - count(text) AS missing_text
"""

NULL_PROFILE_SQL = f"SELECT count(*) AS row_count, {_NULL_COUNTS} FROM pdf_chunks"


def duplicate_chunk_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys after cleaning, distinguishing identical from conflicting texts."""
    return chunk_quality.find_duplicate_keys(read_input(spark, data_dir, "pdf_chunks"))


DUPLICATE_KEYS_SQL = """
SELECT source, chunk_id, count(*) AS row_count, count(DISTINCT text) AS text_count
FROM pdf_chunks WHERE text <> '' GROUP BY source, chunk_id HAVING count(*) > 1
"""


def validate_cleaned_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned chunks and return a one-row validation summary of the stored table."""
    warehouse = create_warehouse_from_input(spark, data_dir, "pdf_chunks")
    publish_cleaned(warehouse, "pdf_chunks", "cleaned_chunks")
    return validate_cleaned(warehouse, "pdf_chunks", "cleaned_chunks").summary


CLEANED_TABLE_CHECKS_SQL = f"""
SELECT (SELECT count(*) FROM pdf_chunks) AS raw_rows, count(*) AS clean_rows, {_NULL_COUNTS},
    (SELECT count(*) FROM ({DUPLICATE_KEYS_SQL})) AS duplicate_keys, 'overwrite' AS last_write_mode
FROM pdf_chunks WHERE text <> ''
"""


def chunk_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing chunk IDs within each source file."""
    return sequences.id_gaps(read_input(spark, data_dir, "pdf_chunks"))


ID_GAPS_SQL = """
SELECT source,
    lag(chunk_id, 1, -1) OVER (PARTITION BY source ORDER BY chunk_id) + 1 AS first_missing,
    chunk_id - 1 AS last_missing, chunk_id - first_missing AS missing_count
FROM pdf_chunks WHERE source IS NOT NULL AND chunk_id >= 0 QUALIFY missing_count > 0
"""


def reconcile_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's raw, cleaned and retrieval-ready row counts."""
    return chunk_quality.reconcile_loads(read_input(spark, data_dir, "pdf_chunks"))


RECONCILED_COUNTS_SQL = """
SELECT load_no, count(*) AS raw_rows, count(*) - count(text) AS null_rows,
    count(*) FILTER (text = '') AS empty_rows, count(*) FILTER (text <> '') AS clean_rows,
    count(*) FILTER (length(text) BETWEEN 1 AND 19) AS short_rows,
    count(*) FILTER (length(text) >= 20) AS retrieval_rows
FROM pdf_chunks GROUP BY load_no
"""


def sources_to_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 source files by invalid chunk count, for manual review."""
    return chunk_quality.rank_sources_by_invalid_chunks(
        read_input(spark, data_dir, "pdf_chunks")
    )


MOST_INVALID_SOURCES_SQL = """
WITH judged AS (
    SELECT source, chunk_id IS NULL OR text IS NULL OR length(text) NOT BETWEEN 20 AND 500
        OR count(*) OVER (PARTITION BY source, load_no, chunk_id) > 1 AS faulty
    FROM pdf_chunks WHERE source IS NOT NULL
), sources AS (
    SELECT source, count(*) AS chunk_count, count(*) FILTER (faulty) AS faulty_count
    FROM judged GROUP BY source
)
SELECT row_number() OVER (ORDER BY faulty_count DESC, chunk_count, source)::INT AS row_no, *,
    faulty_count / chunk_count AS faulty_share
FROM sources WHERE faulty_count > 0 QUALIFY row_no <= 20
"""


def publish_checked_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid chunks, quarantine the rest, and return all rows with their outcome."""
    warehouse = Warehouse.scratch(spark)
    publish_with_quarantine(
        warehouse, read_input(spark, data_dir, "pdf_chunks"), "checked"
    )
    published_chunks = warehouse.read("checked").withColumn(
        "outcome", lit(chunk_quality.PUBLISHED)
    )
    return published_chunks.unionByName(warehouse.read("checked_quarantine"))


CHUNK_OUTCOMES_SQL = """
WITH screened AS (
    SELECT *, CASE WHEN source IS NULL OR chunk_id IS NULL THEN 'missing_key'
        WHEN coalesce(text, '') = '' THEN 'no_text'
        WHEN length(text) < 20 THEN 'too_short' END AS defect
    FROM pdf_chunks
)
SELECT source, chunk_id, text, load_no, coalesce(defect, if(
    row_number() OVER (PARTITION BY source, chunk_id, defect ORDER BY load_no DESC, text DESC) = 1,
    'published', 'duplicate_key')) AS outcome
FROM screened
"""
