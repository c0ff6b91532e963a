"""Table storage layouts and helpers for reading and writing data files."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    lit,
    octet_length,
    regexp_count,
    sha2,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructType

from sheafmill.session import get_unset_defaults, settings
from sheafmill.sources.names import quote_name

# Spark's placeholder for null partition values, in both paths and the catalog.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_NAME_BYTES = 255
_ESCAPED_IN_NAMES = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

# Text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# By default, CSV trims values, splits rows at quoted line breaks and reads "" as null. The null
# sentinel uses U+FFFF, a Unicode noncharacter reserved for internal use.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\uffffNULL",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS | _LOSSLESS_CSV_OPTIONS,
}

# Unlike the default INT96, this type has the Parquet statistics that let readers skip old files.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# File open cost dominates small writes, so avoid coalescing many small partitions into one task.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


@dataclass(frozen=True)
class Layout:
    """A table's file format, partition columns, sort order within files, and catalog properties.

    Any format the session can write is supported. Without `gather`, there is no shuffle and each
    task writes a file per partition value, which suits tables with few partitions. With `gather`,
    rows are first rebalanced by the partition columns so that each partition gets a few large
    files. Skewed partitions are still split across tasks.
    """

    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    gather: bool = False
    sort_by: Sequence[str] = ()
    properties: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+)*", self.file_format, re.ASCII):
            raise ValueError(f"Not the name of a format: {self.file_format!r}")

    @property
    def options(self) -> Mapping[str, str]:
        """The reader and writer options needed for a lossless round trip in this format."""
        return _FORMAT_OPTIONS.get(self.file_format.lower(), {})

    def shares_folder_with(self, other: "Layout") -> bool:
        """Return whether files written with both layouts can be read as one table."""
        same_partitioning = list(self.partition_by) == list(other.partition_by)
        return (
            same_partitioning and self.file_format.lower() == other.file_format.lower()
        )


DEFAULT_LAYOUT = Layout()

# For small side outputs, which would otherwise produce a tiny file per task.
REBALANCED_LAYOUT = Layout(gather=True)


class Partition(NamedTuple):
    """A partition's values as strings, and the possibly aliased values used in its path."""

    values: tuple[str | None, ...]
    names: tuple[str | None, ...]

    @property
    def is_aliased(self) -> bool:
        return self.values != self.names


@dataclass(frozen=True)
class Contents:
    """A table's storage location, schema, layout and aliased partitions."""

    folder: str
    schema: StructType
    layout: Layout = DEFAULT_LAYOUT
    aliased: Sequence[Partition] = ()

    def including(self, partitions: Sequence[Partition]) -> "Contents":
        aliased = [
            *self.aliased,
            *(partition for partition in partitions if partition.is_aliased),
        ]
        return replace(self, aliased=list(dict.fromkeys(aliased)))


def hash_partition_value(value: Column) -> Column:
    """Return a SHA-256 alias for a partition value that cannot be used in a folder name."""
    return concat(lit("~"), sha2(value, 256))


def build_folder_writer(
    df: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrameWriter:
    """Return a writer configured for `layout`. The caller sets the save mode and path.

    Partition overwrite mode is always static, so an overwrite replaces all partitions.
    """
    df = _rebalance_for_layout(df, layout)
    if layout.sort_by:
        df = df.sortWithinPartitions(
            *map(quote_name, layout.partition_by), *layout.sort_by
        )
    return (
        df.write.format(layout.file_format)
        .options(**layout.options, partitionOverwriteMode="static")
        .partitionBy(*layout.partition_by)
    )


def append_files(
    df: DataFrame, folder: str, layout: Layout = DEFAULT_LAYOUT, prefix: str = "part"
) -> tuple[int, list[Partition]]:
    """Append `df` to a folder as `<prefix>-*` files and return its row count and partitions.

    Both are collected during the write. Partition values that are too long for a folder name or
    contain a NUL are written under a hashed alias, which the catalog maps to the original value.
    """
    spark = df.sparkSession
    observation = Observation()
    values = {
        name: col(quote_name(name)).cast("string") for name in layout.partition_by
    }
    string_columns = [
        f.name for f in df.schema if f.name in values and f.dataType == StringType()
    ]
    path_values = {
        name: _encode_partition_value(name, values[name]) for name in string_columns
    }
    metric_exprs = [count(lit(1)).alias("rows")]
    if values:
        partition_pair = array(
            *(array(*exprs.values()) for exprs in (values, values | path_values))
        )
        metric_exprs.append(to_json(collect_set(partition_pair)).alias("partitions"))

    output_df = (
        _rebalance_for_layout(df, layout)
        .observe(observation, *metric_exprs)
        .withColumns(path_values)
    )
    coalesce_settings = (
        _SMALL_PARTITION_SETTINGS if layout.gather and layout.partition_by else {}
    )
    with settings(
        spark,
        get_unset_defaults(spark, _TIMESTAMP_PUSHDOWN_SETTINGS | coalesce_settings),
    ):
        writer = build_folder_writer(output_df, replace(layout, gather=False))
        writer.option("mapreduce.output.basename", prefix).mode("append").save(folder)
    metrics = observation.get
    # Spark writes empty strings to the null partition.
    partitions = {
        Partition(
            *(tuple(value or None for value in value_list) for value_list in pair)
        )
        for pair in json.loads(metrics.get("partitions", "[]"))
    }
    return metrics["rows"], list(partitions)


def read_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table's files directly, bypassing the catalog.

    An explicit schema preserves partition column types and allows reading an empty folder.
    Otherwise, all file schemas are merged to include columns added by later appends.
    """
    reader = spark.read.format(file_format).options(**Layout(file_format).options)
    reader = (
        reader.option("mergeSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.load(folder)


def _rebalance_for_layout(df: DataFrame, layout: Layout) -> DataFrame:
    partition_columns = (col(quote_name(name)) for name in layout.partition_by)
    return df.hint("rebalance", *partition_columns) if layout.gather else df


def _encode_partition_value(column: str, value: Column) -> Column:
    max_size = _MAX_NAME_BYTES - len(f"{column}=".encode())
    size = octet_length(value)
    # Escaping expands a byte to at most three, so short values can skip the regex count.
    fits = (3 * size <= max_size) | (
        size + 2 * regexp_count(value, lit(_ESCAPED_IN_NAMES)) <= max_size
    )
    return when(fits & ~value.rlike(r"\x00|^~[0-9a-f]{64}\z"), value).otherwise(
        hash_partition_value(value)
    )
