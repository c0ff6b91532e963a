"""Session configuration, size estimation and materialization of intermediate results."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, to_json, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from sheafmill.sources.filesystem import FileSystem
from sheafmill.sources.names import quote_name, unique_name

Materializer = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 32 * 2**20
SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Lower Spark's 64 MB default because each task holds several off-heap copies of an Arrow batch.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Also the minimum split size. At Spark's 4 MB default, compressed text takes seconds per task.
    "spark.sql.files.openCostInBytes": "256k",
    **_ARROW_BATCH_SETTINGS,
}


def build_session(app_name: str = "sheafmill") -> SparkSession:
    """Return a session with `DEFAULT_SETTINGS` applied to any keys not already configured."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    for key, value in get_unset_defaults(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session configuration."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring or unsetting each one on exit."""
    with ExitStack() as stack:
        for key, value in values.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives their loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        FileSystem(spark).ensure_folder(folder)
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheafmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to the shared folder, then read it back.

    The result has no upstream lineage, survives executor loss and has a known size.
    """
    return _materialize(df, new_scratch_path(df.sparkSession, "step"))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose temporary tables are deleted on exit.

    Results needed after the block must be materialized or written elsewhere before it exits.
    """
    fs = FileSystem(spark)
    folder = fs.new_folder(f"{get_shared_folder(spark)}/steps")
    try:
        yield lambda df: _materialize(df, f"{folder}/{unique_name('step')}")
    finally:
        fs.discard(folder)


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with settings(
        spark,
        get_unset_defaults(spark, _ARROW_BATCH_SETTINGS | _SHUFFLE_CLEANUP_SETTINGS),
    ):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job.

    Spark knows the size of stored data, but assumes filters and aggregates keep all input rows.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame, measured_bytes: int | None = None) -> bool:
    """Return whether `df` is small enough to broadcast.

    Returns False if Spark's estimate exceeds the broadcast threshold. Smaller inputs are cheap to
    scan but may be highly compressed, so they are measured unless `measured_bytes` is given.
    """
    if estimate_size_bytes(df) > df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return False
    if measured_bytes is None:
        measured_bytes = df.select(_total_bytes(df)).first()[0]
    return measured_bytes <= MAX_BROADCAST_BYTES


class MaterializedTable(NamedTuple):
    """A materialized DataFrame, its row count, and whether it can be broadcast."""

    rows: DataFrame
    row_count: int
    is_small: bool


def materialize_with_stats(
    df: DataFrame,
    materializer: Materializer = materialize,
    counting: Column | None = None,
) -> MaterializedTable:
    """Materialize `df`, collecting its row count and size during the write to avoid extra scans.

    If `counting` is given, only rows matching that condition are counted.
    """
    observation = Observation()
    row_count = count(lit(1) if counting is None else when(counting, 1))
    stored_df = materializer(
        df.observe(
            observation, row_count.alias("rows"), _total_bytes(df).alias("bytes")
        )
    )
    metrics = observation.get
    return MaterializedTable(
        stored_df, metrics["rows"], can_broadcast(stored_df, metrics["bytes"])
    )


def _total_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the in-memory size of `df` in bytes."""
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        column = col(quote_name(field.name))
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(column), lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
            row_bytes += coalesce(octet_length(to_json(column)), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse across writes in the block. Lost partitions are recomputed."""
    # Otherwise caching disables AQE coalescing and every shuffle partition becomes its own file.
    with settings(df.sparkSession, {_COALESCE_CACHED: "true"}):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
