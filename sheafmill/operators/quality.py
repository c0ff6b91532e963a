"""Generic data quality counts and checks. All use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from sheafmill.functions.values import any_null


def count_by(df: DataFrame, *keys: Column | str, name: str = "row_count") -> DataFrame:
    """Count rows per key, including null keys, or count all rows if no keys are given."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with `row_count` and a `missing_<column>` null count for each column."""
    null_counts = (count_if(isnull(name)).alias(f"missing_{name}") for name in columns)
    return df.agg(count("*").alias("row_count"), *null_counts)


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return keys that occur more than once, with `row_count` and any additional aggregates."""
    counts = df.groupBy(*keys).agg(count("*").alias("row_count"), *aggregates)
    return counts.filter(col("row_count") > 1)


def build_key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with `row_count`, `incomplete_keys` and `duplicate_keys` in a single scan."""
    return count_by(df, *keys).agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        count_if(any_null(*keys)).alias("incomplete_keys"),
        count_if(col("row_count") > 1).alias("duplicate_keys"),
    )


def combine_reports(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine one-row reports with distinct column names into one row."""
    combined = first
    for report in others:
        combined = combined.unionByName(report, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
