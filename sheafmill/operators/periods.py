"""Build status periods from status changes, avoiding skew from enrolments with many changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from sheafmill.functions.values import period_index

PERIOD_COLUMNS = ("id", "status", "valid_from", "valid_to")


def build_status_periods(
    changes: DataFrame, bucket_size: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Convert (id, changed_at, status) rows, unique per id and time, to `PERIOD_COLUMNS`.

    A period is a run of equal statuses under null-safe equality, and ends when the next starts.
    Runs are detected within time buckets. Only each bucket's first and last run, which may cross
    its boundaries, are then merged by id.
    """
    status = col("status")
    valid_to = col("valid_to")
    bucket = period_index("changed_at", bucket_size).alias("slot")
    bucketed = changes.select(
        "id", status, col("changed_at").alias("valid_from"), bucket
    )
    bucket_window = Window.partitionBy("id", "slot").orderBy("valid_from")
    is_first = row_number().over(bucket_window) == 1
    runs = (
        bucketed.withColumns(
            {"is_first": is_first, "earlier": lag(status).over(bucket_window)}
        )
        .filter(col("is_first") | ~status.eqNullSafe(col("earlier")))
        .withColumn("valid_to", lead("valid_from").over(bucket_window))
    )

    # Interior runs are already final, so salt them by bucket to keep them out of the per-id merge.
    is_boundary = col("is_first") | valid_to.isNull()
    salted_window = Window.partitionBy("id", "salt").orderBy("valid_from")
    is_continuation = col("is_first") & (
        lag(struct(status)).over(salted_window) == struct(status)
    )
    period_start = when(is_continuation, None).otherwise(col("valid_from"))
    return (
        runs.withColumn("salt", when(~is_boundary, col("slot")))
        .withColumns(
            {"opening": period_start, "next": lead("valid_from").over(salted_window)}
        )
        .withColumn("opened", F.max("opening").over(salted_window))
        .groupBy("id", "salt", "opened", status)
        .agg(max_by(coalesce(valid_to, "next"), "valid_from").alias("valid_to"))
        .select("id", status, col("opened").alias("valid_from"), valid_to)
    )
