"""Approximate profiling queries that run in a single cheap pass with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sheafmill.functions.values import utc_date
from sheafmill.operators import estimates
from sheafmill.operators.chunks import KEY
from sheafmill.sources.inputs import read_input

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chunk length percentiles per load to help detect anomalous loads."""
    lengths = read_input(spark, data_dir, "pdf_chunks").withColumn(
        "text_length", length("text")
    )
    quantiles = estimates.percentiles(lengths, ["load_no"], "text_length", PERCENTS)
    return quantiles.withColumnRenamed("row_count", "chunk_count")


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and estimate the active users per department and UTC day."""
    events = read_input(spark, data_dir, "activity_events")
    user_events = events.select(
        "user_info.*", utc_date("event_time").alias("event_date")
    )
    counts = estimates.approx_distinct_counts(
        user_events, ["department", "event_date"], {"users": ["id"]}
    )
    return counts.withColumnsRenamed(
        {"row_count": "event_count", "users": "user_estimate"}
    )


def approx_chunk_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct sources and keys after each load, as a cheap duplicate check."""
    distinct_cols = {"source_estimate": ["source"], "key_estimate": KEY}
    return estimates.approx_running_distinct_counts(
        read_input(spark, data_dir, "pdf_chunks"), "load_no", distinct_cols
    )


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sources that account for more than 1% of all chunks, with estimated counts."""
    heavy_hitters = estimates.find_heavy_hitters(
        read_input(spark, data_dir, "pdf_chunks"), "source"
    )
    return heavy_hitters.withColumnRenamed("estimate", "chunk_estimate")
