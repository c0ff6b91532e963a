"""Helpers for reading and rewriting only the table partitions affected by a batch."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, isnull

from sheafmill.sources.folders import REBALANCED_LAYOUT
from sheafmill.sources.history import WriteRecord
from sheafmill.sources.warehouse import Warehouse


def collect_partition_values(df: DataFrame) -> list:
    """Collect the distinct partition values from a single-column DataFrame."""
    return [row[0] for row in df.distinct().collect()]


def in_partitions(column: str, values: Collection) -> Column:
    """Return a predicate that matches `column` against `values`, which may include null."""
    matches_non_null = col(column).isin(
        [value for value in values if value is not None]
    )
    return matches_non_null | isnull(column) if None in values else matches_non_null


def rewrite_partitions(
    warehouse: Warehouse,
    table: str,
    partitions_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> WriteRecord | None:
    """Overwrite the given partitions with the result of applying `transform` to their rows.

    `partitions_df` must contain only the partition column and list every partition with rows to
    add or remove. If it is empty, nothing is written.
    """
    if not (values := collect_partition_values(partitions_df)):
        return None
    existing_df = warehouse.read(table).filter(
        in_partitions(partitions_df.columns[0], values)
    )
    return warehouse.replace_partitions(transform(existing_df), table, values)


def append_new_loads(warehouse: Warehouse, df: DataFrame, table: str) -> None:
    """Append a small batch to `table`, skipping rows whose `load_no` is already present."""
    if (existing_df := warehouse.read_for_update(table)) is not None:
        # There is one load per day, so the collected set stays small.
        seen_loads = existing_df.select(collect_set("load_no")).scalar()
        df = df.filter(~array_contains(seen_loads, col("load_no")))
    if existing_df is None or not df.isEmpty():
        warehouse.append(df, table, REBALANCED_LAYOUT)
