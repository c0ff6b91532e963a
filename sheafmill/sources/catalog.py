"""Register external tables in the Spark catalog and inspect catalog metadata."""

import json
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from sheafmill.sources.folders import Contents, Partition
from sheafmill.sources.inputs import create_literal_df
from sheafmill.sources.names import (
    DEFAULT_CATALOG,
    QualifiedName,
    quote_name,
    quote_text,
)


def create_schema(spark: SparkSession, catalog: str, schema: str) -> None:
    """Create a schema if it does not exist."""
    name = quote_name(catalog, schema)
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}")


def get_external_table_metadata(
    spark: SparkSession, table: QualifiedName
) -> dict | None:
    """Return an external table's catalog metadata, or None if the table does not exist.

    Raises `ValueError` for other table types, since dropping a managed table would delete its data.
    """
    if not spark.catalog.tableExists(table.sql):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table.sql} AS JSON").first()[0]
    )
    if metadata["type"] != "EXTERNAL":
        raise ValueError(f"{table} is not an external table and will not be replaced")
    return metadata


def drop_external_table(spark: SparkSession, table: QualifiedName) -> None:
    """Drop an external table from the catalog without deleting its files."""
    if get_external_table_metadata(spark, table):
        spark.sql(f"DROP TABLE {table.sql}")


def bind(
    spark: SparkSession,
    table: QualifiedName,
    contents: Contents,
    written_partitions: Sequence[Partition] | None = None,
) -> None:
    """Register `table` as an external table over `contents`, including all its partitions.

    An existing table is altered in place where possible. It is recreated, and briefly unavailable
    to readers, only if its format, location, partitioning or existing columns change.
    See `sync_table_metadata` for `written_partitions`.
    """
    metadata = get_external_table_metadata(spark, table)
    if metadata is None or not _try_add_columns(spark, table, metadata, contents):
        create_schema(spark, table.catalog, table.schema)
        if metadata:
            spark.sql(f"DROP TABLE {table.sql}")
        _create_external_table(spark, table, contents)
        written_partitions = None
    if properties := contents.layout.properties:
        spark.sql(
            f"ALTER TABLE {table.sql} SET TBLPROPERTIES {_format_sql_properties(properties)}"
        )
    if metadata or contents.layout.partition_by:
        sync_table_metadata(spark, table, contents, written_partitions)


def sync_table_metadata(
    spark: SparkSession,
    table: QualifiedName,
    contents: Contents,
    written_partitions: Sequence[Partition] | None,
) -> None:
    """Update catalog metadata so that readers see the table's current files.

    Pass `written_partitions`, if known, to avoid listing the table's folder.
    """

    def format_spec(values: Sequence[str | None]) -> str:
        literals = ("NULL" if value is None else quote_text(value) for value in values)
        columns = map(quote_name, contents.layout.partition_by)
        return f"PARTITION ({', '.join(map(' = '.join, zip(columns, literals)))})"

    alter_table = f"ALTER TABLE {table.sql}"
    if written_partitions:
        spark.sql(
            f"{alter_table} ADD IF NOT EXISTS {' '.join(format_spec(p.names) for p in written_partitions)}"
        )
    elif written_partitions is None and contents.layout.partition_by:
        spark.sql(f"REPAIR TABLE {table.sql} SYNC PARTITIONS")
    else:
        spark.catalog.refreshTable(table.sql)
    # For external tables, dropping and renaming partitions are metadata-only operations.
    for values, path_values in (
        contents.aliased if written_partitions is None else written_partitions
    ):
        if values != path_values:
            spark.sql(f"{alter_table} DROP IF EXISTS {format_spec(values)}")
            spark.sql(
                f"{alter_table} {format_spec(path_values)} RENAME TO {format_spec(values)}"
            )


def _format_sql_properties(properties: Mapping[str, str]) -> str:
    return f"({', '.join(' = '.join(map(quote_text, pair)) for pair in properties.items())})"


def _create_external_table(
    spark: SparkSession, table: QualifiedName, contents: Contents
) -> None:
    layout = contents.layout
    clauses = [
        f"CREATE TABLE {table.sql} ({contents.schema.toDDL()}) USING {layout.file_format}"
    ]
    if layout.options:
        clauses.append(f"OPTIONS {_format_sql_properties(layout.options)}")
    if layout.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quote_name, layout.partition_by))})"
        )
    spark.sql(" ".join([*clauses, f"LOCATION {quote_text(contents.folder)}"]))


def _try_add_columns(
    spark: SparkSession, table: QualifiedName, metadata: dict, contents: Contents
) -> bool:
    """Add any new trailing columns to the table. Return False if it must be recreated instead."""
    partition_columns = metadata.get("partition_columns", [])
    existing_fields = [
        field
        for field in spark.table(table.sql).schema
        if field.name not in partition_columns
    ]
    target_fields = [
        field for field in contents.schema if field.name not in partition_columns
    ]
    if (
        metadata["provider"] != contents.layout.file_format
        or partition_columns != list(contents.layout.partition_by)
        or target_fields[: len(existing_fields)] != existing_fields
        or metadata["location"] != contents.folder
    ):
        return False
    if new_fields := target_fields[len(existing_fields) :]:
        spark.sql(
            f"ALTER TABLE {table.sql} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )
    return True


def list_tables(
    spark: SparkSession,
    schemas: Collection[str] | None = None,
    catalog: str = DEFAULT_CATALOG,
) -> DataFrame:
    """List persistent tables in `schemas` (default: all) as (schema_name, table_name, row_count).

    An empty schema produces one row with a null table name and row count.
    """
    all_schemas = [
        row[0] for row in spark.sql(f"SHOW SCHEMAS IN {quote_name(catalog)}").collect()
    ]
    empty_schemas, count_dfs = [], []
    for schema in (
        all_schemas
        if schemas is None
        else [name for name in all_schemas if name in schemas]
    ):
        tables = spark.sql(f"SHOW TABLES IN {quote_name(catalog, schema)}").collect()
        table_names = [table.tableName for table in tables if not table.isTemporary]
        if not table_names:
            empty_schemas.append((schema, None, None))
        for name in table_names:
            df = spark.table(quote_name(catalog, schema, name))
            count_dfs.append(df.select(lit(schema), lit(name), count("*")))
    output_schema = "schema_name string, table_name string, row_count bigint"
    return reduce(
        DataFrame.union,
        count_dfs,
        create_literal_df(spark, empty_schemas, output_schema),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """List the top-level columns of `df` as (column_no, column_name, data_type)."""
    rows = [
        (position, name, data_type)
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return create_literal_df(
        df.sparkSession, rows, "column_no int, column_name string, data_type string"
    )
