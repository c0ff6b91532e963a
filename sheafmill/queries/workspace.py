"""Shared query helpers: the search keyword, weekly batch splitting and input registration."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sheafmill.sources.inputs import SCHEMAS, input_path
from sheafmill.sources.warehouse import Warehouse

KEYWORD = "spark"
LAST_LOAD_OF_FIRST_WEEK = 7


def split_loads(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the first week's daily loads and all later loads."""
    is_first_week = col("load_no") <= LAST_LOAD_OF_FIRST_WEEK
    return df.filter(is_first_week), df.filter(~is_first_week)


def create_warehouse_from_input(
    spark: SparkSession, data_dir: str, name: str
) -> Warehouse:
    """Return a scratch warehouse with an input table registered by name, without copying data."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(input_path(data_dir, name), name, SCHEMAS[name])
    return warehouse


def union_with_labels(
    label_column: str, dfs: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, prepending each one's label as `label_column`."""
    labelled_dfs = (
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
