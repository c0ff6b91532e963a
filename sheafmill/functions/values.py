"""Column helpers for nulls, numbers, timestamps and single evaluation of costly expressions."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    explode,
    floor,
    isnull,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    With a plain `withColumn`, Spark inlines the expression into every downstream filter using it.
    """
    return df.withColumn(name, explode(array(expr)))


def any_null(*columns: Column | str) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def fits_int32(value: Column) -> Column:
    """Check whether an integer is null or within the signed 32-bit range. Never returns null."""
    return value.isNull() | value.between(-(2**31), 2**31 - 1)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, avoiding the DST adjustments of day intervals."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))
