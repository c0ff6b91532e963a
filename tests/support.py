"""Helpers for comparing results and inspecting query plans."""

import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from sheafmill.sources.inputs import SCHEMAS, input_path
from sheafmill.sources.warehouse import Warehouse

# Reduce per-query overhead and enlarge the codegen cache; none of these affect query plans.
_TEST_SESSION_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def start_session(folder: Path) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(folder / "catalog"))
        .config("spark.checkpoint.dir", str(folder / "shared"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_TEST_SESSION_SETTINGS)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse as it would be after a restart: files intact, but an empty catalog."""
    warehouse.spark.sql(f"DROP SCHEMA IF EXISTS {warehouse.schema} CASCADE")
    return Warehouse(warehouse.spark, warehouse.root, schema=warehouse.schema)


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def files_by_partition(warehouse: Warehouse, table: str) -> dict[str, set[Path]]:
    """Map each partition value to its data files, for a table with one partition column."""
    partition_dirs = to_local_path(warehouse.location(table)).glob("*=*")
    return {
        path.name.partition("=")[2]: set(path.glob("*.parquet"))
        for path in partition_dirs
    }


def changed_partitions(
    before: dict[str, set[Path]], after: dict[str, set[Path]]
) -> list[str]:
    return sorted(
        value for value in before | after if before.get(value) != after.get(value)
    )


def read_input_rows(folder: str, name: str) -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(input_path(folder, name)).to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Return the rows as a multiset of plain tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(map(_normalize_value, rows))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} extra rows, such as {str(list(extra)[:3]):.900}; "
            f"{missing.total()} missing rows, such as {str(list(missing)[:3]):.900}"
        )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(folder, name)}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan as text, before or after the DataFrame is executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    match value:
        case dict():
            return tuple(map(_normalize_value, value.values()))
        case list() | tuple():
            return tuple(map(_normalize_value, value))
        case float():
            return float(f"{value:.12g}")
        case datetime() if value.tzinfo:
            return value.astimezone(UTC)
        case _:
            return value
