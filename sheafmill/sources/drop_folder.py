"""Read files from a drop folder on the executors.

Spark's `binaryFile` source silently skips empty files and names that start with `_` or `.`.
Users can upload such files and every file must be accounted for, so this module uses Arrow's
file systems instead: local, HDFS, S3, GCS or Azure.
"""

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sheafmill.session import materialize
from sheafmill.sources.filesystem import FileSystem

PDF_PATTERN = "*.pdf"
_TASK_BYTES = 128 * 2**20
_BATCH_BYTES = 32 * 2**20
_FILE_OPEN_COST_BYTES = 32 * 2**10
_NAMES_PER_PAGE = 10_000
_FILE_SCHEMA = pa.schema({"source": pa.string(), "content": pa.binary()})


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve `folder` with Spark's Hadoop configuration to a URI that every node can use."""
    return FileSystem(spark).resolve(folder)


def open_filesystem(folder_uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a resolved folder URI."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(//[^/]*)?(.*)", folder_uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    fs, root = arrow_fs.FileSystem.from_uri(f"{scheme}:{authority or '//'}/")
    return fs, root.rstrip("/") + path


def scan_folder(folder_uri: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file directly under a resolved folder URI.

    Local and mounted folders are listed lazily. For other stores, Arrow loads the full listing.
    """
    fs, path = open_filesystem(folder_uri)
    if isinstance(fs, arrow_fs.LocalFileSystem):
        with os.scandir(path) as entries:
            for entry in filter(os.DirEntry.is_file, entries):
                with suppress(FileNotFoundError):
                    yield entry.name, entry.stat().st_size
    else:
        file_infos = fs.get_file_info(arrow_fs.FileSelector(path))
        yield from (
            (entry.base_name, entry.size) for entry in file_infos if entry.is_file
        )


def list_files(
    spark: SparkSession, folder: str, pattern: str = PDF_PATTERN
) -> DataFrame:
    """List files directly under `folder` whose names match a case-sensitive glob pattern.

    Returns (source, size_bytes), where `source` is the file name. Listing is sequential, so it
    runs in a single task that emits one page of names at a time and never reads file contents.
    """
    folder_uri = resolve_folder_uri(spark, folder)

    def list_matching_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file for file in scan_folder(folder_uri) if fnmatchcase(file[0], pattern)
        )
        while page := list(islice(files, _NAMES_PER_PAGE)):
            yield pa.record_batch(
                list(map(pa.array, zip(*page))), names=["source", "size_bytes"]
            )

    single_partition_df = spark.range(1, numPartitions=1)
    return single_partition_df.mapInArrow(
        list_matching_files, "source string, size_bytes bigint"
    )


def fetch_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read the files in a materialized listing of `folder` in parallel, as (source, content).

    The task count scales with total file size, and each task buffers one batch at a time.
    Files removed since the listing was taken have null content.
    """
    spark = listing.sparkSession
    folder_uri = resolve_folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_filesystem(folder_uri)
        records, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["source"].to_pylist()):
            content = _read_if_present(fs, f"{path}/{name}")
            records.append({"source": name, "content": content})
            buffered_bytes += len(content or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _FILE_SCHEMA)
                records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, _FILE_SCHEMA)

    total_cost_bytes = (
        listing.select(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        total_cost_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    file_names = listing.select("source").repartition(num_partitions, "source")
    return file_names.mapInArrow(read_partition, "source string, content binary")


def read_files(
    spark: SparkSession, folder: str, pattern: str = PDF_PATTERN
) -> DataFrame:
    """Read the matching files directly under `folder` as (source, content).

    The listing is materialized first, so task retries read the same files even if new ones arrive.
    """
    return fetch_files(materialize(list_files(spark, folder, pattern)), folder)


def _read_if_present(fs: arrow_fs.FileSystem, path: str) -> bytes | None:
    try:
        with fs.open_input_stream(path, compression=None) as stream:
            return stream.readall()
    except FileNotFoundError:
        return None
