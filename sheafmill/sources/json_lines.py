"""Strict line-delimited JSON parsing that preserves corrupt records.

Spark's JSON reader is lenient: it coerces numbers and objects to strings, accepts single quotes
and ignores anything after the first value. Such lines would be accepted as valid, so lines are
read as text and validated against the schema instead.
"""

import warnings
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from sheafmill.functions.strict_json import parse_column
from sheafmill.functions.values import with_column_evaluated_once
from sheafmill.sources.filesystem import FileSystem
from sheafmill.sources.inputs import BATCH_BYTES

CORRUPT_LINE = "corrupt_line"

# By default a file stream ignores files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"
_SPARK_MARKERS = ("_SUCCESS", "_temporary", "_spark_metadata")


class SkippedLogsWarning(UserWarning):
    """A folder contains files that Spark's readers skip because of their names."""


def list_skipped_logs(spark: SparkSession, folder: str) -> list[str]:
    """List the `_*` and `.*` names in a folder, excluding Spark's marker and checksum files."""
    names = map(basename, FileSystem(spark).matches(folder, "/[_.]*"))
    return [
        name
        for name in names
        if name not in _SPARK_MARKERS and not name.endswith(".crc")
    ]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in `folder` as one `line` per row, warning about skipped files."""
    _warn_skipped_logs(spark, folder)
    return spark.read.text(folder).select(col("value").alias("line"))


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the text files arriving in `folder` as `line` rows, regardless of file age.

    A backlog is split into micro-batches of about `batch_bytes`, which limits the work lost in a
    crash. Warns about any files reported by `list_skipped_logs`.
    """
    _warn_skipped_logs(spark, folder)
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )
    return reader.text(folder).select(col("value").alias("line"))


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse `line` into a `record` column, dropping lines that contain only spaces and tabs.

    `record` is null unless the line is a single JSON object whose declared fields are, at every
    nesting level, missing, null or of their declared type. Undeclared fields are ignored.
    """
    fields = StructType.fromDDL(schema)
    parsed, value = parse_column(lines.filter(col("line").rlike(r"[^ \t]")), "line")
    record = when(value.has_type(fields), value.get(f"struct<{fields.toDDL()}>"))
    return with_column_evaluated_once(parsed, "record", record).select(
        *lines.columns, "record"
    )


def with_parse_error(lines: DataFrame, schema: str) -> DataFrame:
    """Add a `problem` column with the reason `line` fails validation, or null if it is valid.

    The reason is "not_json", "not_object", or "wrong_type:" followed by the first mistyped field.
    """
    parsed, value = parse_column(lines, "line")
    error = when(value.get("variant").isNull(), "not_json")
    error = error.when(~value.has_type(StructType()), "not_object")
    for field in StructType.fromDDL(schema):
        is_valid = value.field(field.name).conforms(field.dataType)
        error = error.when(~is_valid, f"wrong_type:{field.name}")
    return parsed.select(*lines.columns, error.alias("problem"))


def read_json_lines(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read a folder of JSON lines as the schema's fields plus `corrupt_line`.

    A line that does not match the schema has its text in `corrupt_line` and null in every field.
    Without a schema, Spark infers one in an extra pass and applies its own lenient rules.
    """
    if schema is None:
        _warn_skipped_logs(spark, folder)
        return spark.read.json(folder, columnNameOfCorruptRecord=CORRUPT_LINE)
    corrupt_line = when(col("record").isNull(), col("line")).alias(CORRUPT_LINE)
    return parse_lines(read_lines(spark, folder), schema).select(
        "record.*", corrupt_line
    )


def _warn_skipped_logs(spark: SparkSession, folder: str) -> None:
    if names := list_skipped_logs(spark, folder):
        message = (
            f"{len(names)} files in {folder} are not loaded until renamed: {names[:10]}"
        )
        warnings.warn(message, SkippedLogsWarning, stacklevel=3)
