"""Cleaning, enrichment and key generation for chunk rows of (source, chunk_id, text)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    desc_nulls_last,
    lit,
    lower,
    xxhash64,
)

from sheafmill.functions.text import contains_keyword
from sheafmill.operators.groups import first_rows, first_rows_per_key
from sheafmill.sources.names import quote_name

KEY = ("source", "chunk_id")
MIN_RETRIEVAL_LENGTH = 20


def chunk_key() -> Column:
    """Build the `source:chunk_id` identifier used by retrieval systems, skipping null parts."""
    return concat_ws(":", *KEY).alias("chunk_key")


def has_key() -> Column:
    """Return whether both key columns are non-null."""
    return col("source").isNotNull() & col("chunk_id").isNotNull()


def filter_nonempty_text(chunks: DataFrame) -> DataFrame:
    """Keep chunks whose text is neither null nor empty; whitespace-only text is kept."""
    # Unlike a length check, this predicate is pushed down to the file scan.
    return chunks.filter(col("text") != "")


def filter_by_min_length(
    chunks: DataFrame, min_length: int = MIN_RETRIEVAL_LENGTH
) -> DataFrame:
    """Keep chunks that meet the minimum text length for retrieval."""
    return chunks.filter(F.length("text") >= min_length)


def with_search_columns(chunks: DataFrame) -> DataFrame:
    """Add `text_length` and the lowercased `search_text`."""
    return chunks.withColumns(
        {"text_length": F.length("text"), "search_text": lower("text")}
    )


def with_metadata(chunks: DataFrame, keyword: str) -> DataFrame:
    """Add the search columns and the `contains_<keyword>` flag."""
    has_keyword = contains_keyword("search_text", keyword)
    return with_search_columns(chunks).withColumn(f"contains_{keyword}", has_keyword)


def clean_chunks(chunks: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Keep non-empty chunks; add the search columns and a constant `loaded_at` (default: now)."""
    load_timestamp = current_timestamp() if loaded_at is None else lit(loaded_at)
    nonempty_chunks = filter_nonempty_text(chunks).select(*KEY, "text")
    return with_search_columns(nonempty_chunks).withColumn("loaded_at", load_timestamp)


def prepare_for_retrieval(
    chunks: DataFrame, min_length: int = MIN_RETRIEVAL_LENGTH
) -> DataFrame:
    """Filter chunks by minimum length and add `chunk_key` and the search columns."""
    return with_search_columns(
        filter_by_min_length(chunks, min_length).select(chunk_key(), *KEY, "text")
    )


def summarise_sources(chunks: DataFrame) -> DataFrame:
    """Return chunk counts and the total, minimum and maximum text length for each source."""
    length = F.length("text")
    return chunks.groupBy("source").agg(
        count("*").alias("chunk_count"),
        count_if(length.isNull() | (length == 0)).alias("empty_count"),
        coalesce(F.sum(length), lit(0)).alias("total_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def get_longest_chunks(chunks: DataFrame, keyword: str, n: int = 20) -> DataFrame:
    """Rank the `n` longest chunks, each with its length and keyword flag."""
    flag_col = quote_name(f"contains_{keyword}")
    chunk_lengths = with_metadata(chunks, keyword).select(*KEY, "text_length", flag_col)
    return first_rows(
        chunk_lengths, [desc_nulls_last("text_length"), *KEY, flag_col], n
    )


def get_shortest_chunks(chunks: DataFrame, n: int = 20) -> DataFrame:
    """Rank the `n` shortest non-empty chunks."""
    chunk_lengths = filter_nonempty_text(chunks).select(
        *KEY, F.length("text").alias("text_length"), "text"
    )
    return first_rows(chunk_lengths, ["text_length", *KEY, "text"], n)


def sample_per_source(chunks: DataFrame, n: int = 3, seed: int = 0) -> DataFrame:
    """Sample up to `n` distinct keys per source as (source, sample_no, chunk_id, chunk_count).

    Taking the keys with the lowest hashes gives a uniform sample that depends only on the keys and
    the seed, so it is unaffected by reruns, task retries and duplicate rows.
    """
    keys = chunks.filter(has_key()).select(*KEY).distinct()
    counts = keys.groupBy("source").agg(count("*").alias("chunk_count"))
    hashed_keys = keys.withColumn("lot", xxhash64(lit(seed), *KEY))
    sampled = first_rows_per_key(
        hashed_keys, ["source"], ["lot", "chunk_id"], n
    ).select(*KEY)
    numbered = first_rows_per_key(sampled, ["source"], ["chunk_id"], n)
    return numbered.join(counts, "source").select(
        "source", col("row_no").alias("sample_no"), "chunk_id", "chunk_count"
    )
