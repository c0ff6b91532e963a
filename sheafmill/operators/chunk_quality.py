"""Data quality checks for chunk tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    sha2,
    unhex,
    when,
)

from sheafmill.functions.splitter import DEFAULT_CHUNK_SIZE
from sheafmill.operators.chunks import (
    KEY,
    MIN_RETRIEVAL_LENGTH,
    has_key,
    filter_nonempty_text,
)
from sheafmill.operators.groups import first_rows
from sheafmill.operators.quality import duplicate_keys
from sheafmill.operators.skew import flag_first

PUBLISHED = "published"


def find_duplicate_keys(chunks: DataFrame) -> DataFrame:
    """List the repeated keys of chunks with text; a `text_count` above 1 marks a conflict.

    Texts are compared by their SHA-256, so 32 bytes of each are shuffled instead of all.
    """
    text_count = count_distinct(unhex(sha2("text", 256))).alias("text_count")
    return duplicate_keys(filter_nonempty_text(chunks), KEY, text_count)


def reconcile_loads(
    chunks: DataFrame, min_length: int = MIN_RETRIEVAL_LENGTH
) -> DataFrame:
    """Count, per load, the raw rows kept or dropped by cleaning and the retrieval filter."""
    length = F.length("text")
    return chunks.groupBy("load_no").agg(
        count("*").alias("raw_rows"),
        count_if(length.isNull()).alias("null_rows"),
        count_if(length == 0).alias("empty_rows"),
        count_if(length > 0).alias("clean_rows"),
        count_if(length.between(1, min_length - 1)).alias("short_rows"),
        count_if(length >= min_length).alias("retrieval_rows"),
    )


def rank_sources_by_invalid_chunks(
    chunks: DataFrame,
    n: int = 20,
    min_length: int = MIN_RETRIEVAL_LENGTH,
    max_length: int = DEFAULT_CHUNK_SIZE.size,
) -> DataFrame:
    """Rank the `n` sources with the most invalid chunks.

    A chunk is invalid if it lacks an id or text, is too short or too long, or has a duplicate key
    within the same load.
    """
    is_valid = col("chunk_id").isNotNull() & F.length("text").between(
        min_length, max_length
    )
    key_counts = (
        chunks.filter(col("source").isNotNull())
        .groupBy("source", "load_no", "chunk_id")
        .agg(count("*").alias("rows"), count_if(is_valid).alias("sound_rows"))
    )
    is_unique_and_valid = (col("rows") == 1) & (col("sound_rows") == 1)
    source_stats = (
        key_counts.groupBy("source")
        .agg(
            F.sum("rows").alias("chunk_count"),
            (F.sum("rows") - count_if(is_unique_and_valid)).alias("faulty_count"),
        )
        .filter(col("faulty_count") > 0)
        .withColumn("faulty_share", col("faulty_count") / col("chunk_count"))
    )
    return first_rows(source_stats, [desc("faulty_count"), "chunk_count", "source"], n)


def with_outcome(
    chunks: DataFrame, min_length: int = MIN_RETRIEVAL_LENGTH
) -> DataFrame:
    """Add an `outcome` column marking each row as publishable or giving its first failed check.

    `outcome` is "missing_key", "no_text", "too_short", "duplicate_key" or "published". Among a
    key's valid rows, the highest `load_no` is published, with ties broken by descending text.
    """
    reject_reason = (
        when(~has_key(), "missing_key")
        .when(col("text").isNull() | (col("text") == ""), "no_text")
        .when(F.length("text") < min_length, "too_short")
    )
    rejected = chunks.filter(reject_reason.isNotNull()).withColumn(
        "outcome", reject_reason
    )
    order_by = [desc("load_no"), desc("text")]
    ranked = flag_first(chunks.filter(reject_reason.isNull()), KEY, order_by, "best")
    outcome = when(col("best"), PUBLISHED).otherwise("duplicate_key")
    return ranked.withColumn("outcome", outcome).drop("best").unionByName(rejected)
