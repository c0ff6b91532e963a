"""Jobs that publish, validate and merge chunk tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, max_by

from sheafmill.jobs.partitions import append_new_loads, rewrite_partitions
from sheafmill.operators.chunk_quality import PUBLISHED, with_outcome
from sheafmill.operators.chunks import KEY, clean_chunks, prepare_for_retrieval
from sheafmill.operators.quality import (
    count_by,
    duplicate_keys,
    build_key_report,
    count_nulls,
    combine_reports,
)
from sheafmill.operators.reloads import find_newer_loads, replace_sources
from sheafmill.session import cached, interim_tables, materialize_with_stats
from sheafmill.sources.folders import Layout
from sheafmill.sources.history import WriteRecord
from sheafmill.sources.warehouse import Warehouse


class DataQualityError(RuntimeError):
    """Raised when published tables fail post-write validation."""


class ValidationResult(NamedTuple):
    """A one-row summary of a cleaned table, and its repeated keys with their row counts."""

    summary: DataFrame
    duplicates: DataFrame


def publish_cleaned(warehouse: Warehouse, raw_table: str, table: str) -> WriteRecord:
    """Overwrite `table` with the raw chunks that have text, adding search columns and load time."""
    return warehouse.publish(clean_chunks(warehouse.read(raw_table)), table)


def publish_for_retrieval(
    warehouse: Warehouse, raw_table: str, table: str
) -> WriteRecord:
    """Overwrite `table` with the keyed raw chunks that are long enough for retrieval."""
    return warehouse.publish(prepare_for_retrieval(warehouse.read(raw_table)), table)


def validate_cleaned(
    warehouse: Warehouse, raw_table: str, table: str
) -> ValidationResult:
    """Check a stored cleaned table: row counts, nulls, repeated keys and how it was last written.

    Findings are reported, not raised. The repeated keys are kept in `<table>_duplicates`.
    """
    cleaned_df = warehouse.read(table)
    duplicates_write = warehouse.publish(
        duplicate_keys(cleaned_df, KEY), f"{table}_duplicates"
    )
    summary_df = combine_reports(
        count_by(warehouse.read(raw_table), name="raw_rows"),
        count_nulls(cleaned_df, [*KEY, "text"]).withColumnRenamed(
            "row_count", "clean_rows"
        ),
        warehouse.history(table).select(
            lit(duplicates_write.rows_written).cast("bigint").alias("duplicate_keys"),
            max_by("write_mode", "version").alias("last_write_mode"),
        ),
    )
    return ValidationResult(summary_df, warehouse.read(f"{table}_duplicates"))


def publish_with_quarantine(
    warehouse: Warehouse, chunks_df: DataFrame, table: str
) -> None:
    """Publish one valid row per key; write the rest to `<table>_quarantine` with their `outcome`.

    Raises `DataQualityError` if any published key is incomplete or duplicated, or if the combined
    row count of the two tables does not match the input.
    """
    is_accepted = col("outcome") == PUBLISHED
    with cached(with_outcome(chunks_df)) as labeled_df:
        warehouse.publish(labeled_df.filter(is_accepted).drop("outcome"), table)
        quarantine_write = warehouse.publish(
            labeled_df.filter(~is_accepted), f"{table}_quarantine"
        )

    report_df = combine_reports(
        build_key_report(warehouse.read(table), KEY), count_by(chunks_df, name="given")
    )
    metrics = report_df.first()
    if metrics.incomplete_keys or metrics.duplicate_keys:
        raise DataQualityError(f"{table} holds incomplete or repeated keys: {metrics}")
    if metrics.row_count + quarantine_write.rows_written != metrics.given:
        raise DataQualityError(
            f"{table} and its quarantine do not add up to the input: {metrics}"
        )


def merge_chunk_batch(warehouse: Warehouse, batch_df: DataFrame, table: str) -> None:
    """Merge chunks into `table`, keeping only the rows with the highest `load_no` per source.

    The batch must contain complete loads, and the table is partitioned by `load_no`. Only
    partitions with new or superseded rows are rewritten, so replaying a batch is a no-op. Rows
    with a null source are appended idempotently to `<table>_unsourced`.
    """
    append_new_loads(
        warehouse, batch_df.filter(col("source").isNull()), f"{table}_unsourced"
    )
    target_df = warehouse.read_for_update(table)
    empty_df = batch_df.filter(lit(False))
    with interim_tables(warehouse.spark) as store:
        newer_loads = materialize_with_stats(
            find_newer_loads(empty_df if target_df is None else target_df, batch_df),
            store,
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            return replace_sources(existing_df, batch_df, newer_loads)

        if target_df is None:
            warehouse.publish(merge(empty_df), table, Layout(partition_by=["load_no"]))
        elif newer_loads.row_count:
            affected_load_no = explode(
                array_compact(array("load_no", "stored_load"))
            ).alias("load_no")
            rewrite_partitions(
                warehouse, table, newer_loads.rows.select(affected_load_no), merge
            )
