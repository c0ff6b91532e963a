"""Split documents into chunks without shuffling text. The chunkers also support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    size,
    struct,
)

from sheafmill.functions.splitter import (
    DEFAULT_CHUNK_SIZE,
    ChunkSize,
    recursive_chunk_lengths,
    recursive_chunks,
)
from sheafmill.functions.text import sliding_windows
from sheafmill.operators.chunks import MIN_RETRIEVAL_LENGTH


def chunk_recursively(
    documents: DataFrame, limits: ChunkSize = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Split each `text` on paragraph, line or word boundaries into trimmed, overlapping chunks.

    Other columns are preserved, and `chunk_id` starts at 0 within each document.
    """
    return _explode_chunks(documents, recursive_chunks("text", limits))


def chunk_in_windows(
    documents: DataFrame, limits: ChunkSize = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Split each raw `text` into fixed-size overlapping windows, ignoring word boundaries."""
    windows = sliding_windows("text", limits.size, limits.stride)
    window_count = limits.window_count(F.length("text")).cast("int")
    return _explode_chunks(
        documents.filter(col("text") != ""), F.slice(windows, 1, window_count)
    )


def compare_chunk_sizes(
    documents: DataFrame, candidates: Sequence[ChunkSize]
) -> DataFrame:
    """Count the chunks, short chunks and characters for each candidate size in a single scan."""
    columns = {f"lengths_{i}": limits for i, limits in enumerate(candidates)}
    lengths = documents.select(
        *(
            recursive_chunk_lengths("text", limits).alias(name)
            for name, limits in columns.items()
        )
    )
    totals = lengths.agg(
        *(
            _chunk_size_stats(name, limits).alias(name)
            for name, limits in columns.items()
        )
    )
    return totals.select(inline(array(*columns)))


def _chunk_size_stats(lengths_col: str, limits: ChunkSize) -> Column:
    doc_metrics = {
        "chunk_count": size(lengths_col),
        "short_count": size(
            F.filter(lengths_col, lambda length: length < MIN_RETRIEVAL_LENGTH)
        ),
        "total_length": aggregate(
            lengths_col, lit(0).cast("bigint"), lambda acc, x: acc + x
        ),
    }
    return struct(
        lit(limits.size).alias("chunk_size"),
        lit(limits.overlap).alias("chunk_overlap"),
        *(
            coalesce(F.sum(value), lit(0)).alias(name)
            for name, value in doc_metrics.items()
        ),
    )


def _explode_chunks(documents: DataFrame, chunks: Column) -> DataFrame:
    other_cols = [name for name in documents.columns if name != "text"]
    exploded = documents.select(
        *other_cols, posexplode(chunks).alias("chunk_id", "text")
    )
    return exploded.withColumn("chunk_id", col("chunk_id").cast("bigint"))
