"""Decode activity events from JSON lines, then flatten, downcast and aggregate them."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, try_divide, when

from sheafmill.functions.values import fits_int32
from sheafmill.sources.json_lines import parse_lines, with_parse_error

# Schema of an activity log line. Tables rename `user` to `user_info`, as USER is a SQL keyword.
EVENT_SCHEMA = (
    "event_id bigint, user struct<id:string,department:string>, action string, "
    "tags array<string>, duration_seconds bigint"
)


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten nested events to (event_id, user_id, department, action, duration_seconds)."""
    return events.select(
        "event_id",
        col("user_info.id").alias("user_id"),
        "user_info.department",
        "action",
        "duration_seconds",
    )


def downcast_to_int32(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast columns to int32, returning the downcast rows and the unchanged out-of-range rows."""
    in_range = reduce(and_, (fits_int32(col(name)) for name in columns))
    downcast_df = df.filter(in_range).withColumns(
        {name: col(name).cast("int") for name in columns}
    )
    return downcast_df, df.filter(~in_range)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each non-blank log `line` into an `event`, or keep it with a rejection `reason`.

    The reason is "invalid" for a line that does not match the event schema, and
    "duration_overflow" for a duration outside the int32 range.
    """
    record = col("record")
    reason = when(record.isNull(), "invalid").when(
        ~fits_int32(record["duration_seconds"]), "duration_overflow"
    )
    return parse_lines(lines, EVENT_SCHEMA).select(
        when(reason.isNull(), record.dropFields("tags")).alias("event"),
        when(reason.isNotNull(), col("line")).alias("line"),
        reason.alias("reason"),
    )


def accepted_events(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded events, flattened and with int32 durations."""
    events = decoded.filter(col("reason").isNull()).select("event.*")
    flat_events = flatten_events(events.withColumnRenamed("user", "user_info"))
    return flat_events.withColumn(
        "duration_seconds", col("duration_seconds").cast("int")
    )


def rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return (line, reason) for the lines rejected during decoding."""
    return decoded.filter(col("reason").isNotNull()).select("line", "reason")


def count_rejections(lines: DataFrame) -> DataFrame:
    """Count rejected lines per detailed reason, with the first in sort order as an example."""
    rejections = with_parse_error(rejected_lines(decode_lines(lines)), EVENT_SCHEMA)
    return rejections.groupBy(coalesce("problem", "reason").alias("reason")).agg(
        count("*").alias("line_count"), F.min("line").alias("example")
    )


def summarise_departments(flat_events: DataFrame) -> DataFrame:
    """Aggregate event counts, distinct users and durations by department and action."""
    return flat_events.groupBy("department", "action").agg(
        count("*").alias("event_count"),
        count_distinct("user_id").alias("user_count"),
        F.sum("duration_seconds").alias("total_seconds"),
        try_divide(F.sum("duration_seconds"), count("duration_seconds")).alias(
            "mean_seconds"
        ),
    )
