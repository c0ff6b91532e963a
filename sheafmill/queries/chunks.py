"""Queries that enrich, publish, summarise and merge the chunk table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheafmill.functions.text import count_split_parts, count_words, preview
from sheafmill.jobs.chunks import (
    merge_chunk_batch,
    publish_cleaned,
    publish_for_retrieval,
)
from sheafmill.operators import chunks, reloads, sequences
from sheafmill.operators.chunks import KEY
from sheafmill.operators.groups import first_rows
from sheafmill.operators.quality import count_by
from sheafmill.queries.workspace import (
    KEYWORD,
    split_loads,
    create_warehouse_from_input,
)
from sheafmill.sources.inputs import read_input
from sheafmill.sources.warehouse import Warehouse

PREVIEW_LENGTH = 120


def publish_cleaned_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the non-empty chunks with their length, search text and load time."""
    warehouse = create_warehouse_from_input(spark, data_dir, "pdf_chunks")
    publish_cleaned(warehouse, "pdf_chunks", "cleaned_chunks")
    return warehouse.read("cleaned_chunks")


CLEANED_CHUNKS_WITHOUT_TIME_SQL = """
SELECT source, chunk_id, text, length(text)::INT AS text_length, lower(text) AS search_text
FROM pdf_chunks WHERE length(text) > 0
"""


def publish_retrieval_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chunks that meet the minimum length for retrieval, adding a chunk key."""
    warehouse = create_warehouse_from_input(spark, data_dir, "pdf_chunks")
    publish_for_retrieval(warehouse, "pdf_chunks", "retrieval_chunks")
    return warehouse.read("retrieval_chunks")


RETRIEVAL_CHUNKS_SQL = """
SELECT concat_ws(':', source, chunk_id) AS chunk_key, source, chunk_id, text,
    length(text)::INT AS text_length, lower(text) AS search_text
FROM pdf_chunks WHERE length(text) >= 20
"""


def chunk_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add length, search text and a keyword flag to every chunk."""
    return chunks.with_metadata(
        read_input(spark, data_dir, "pdf_chunks").drop("load_no"), KEYWORD
    )


CHUNK_METADATA_SQL = """
SELECT source, chunk_id, text, length(text)::INT AS text_length, lower(text) AS search_text,
    contains(lower(text), 'spark') AS contains_spark
FROM pdf_chunks
"""


def chunk_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each chunk's parts when split on ASCII whitespace, and its words."""
    return read_input(spark, data_dir, "pdf_chunks").select(
        *KEY,
        count_split_parts("text").alias("piece_count"),
        count_words("text").alias("word_count"),
    )


CHUNK_WORD_COUNTS_SQL = r"""
SELECT source, chunk_id, len(regexp_split_to_array(text, '[\t-\r ]+'))::INT AS piece_count,
    len(regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+'))::INT AS word_count
FROM pdf_chunks
"""


def opening_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first chunk (id 0) of each load of each non-null source."""
    df = read_input(spark, data_dir, "pdf_chunks")
    first_chunks = df.filter(col("source").isNotNull() & (col("chunk_id") == 0))
    return first_chunks.select("source", "load_no", preview("text", PREVIEW_LENGTH))


OPENING_CHUNKS_SQL = """
SELECT source, load_no, left(text, 120) AS preview
FROM pdf_chunks WHERE source IS NOT NULL AND chunk_id = 0
"""


def chunks_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunks per source file."""
    return count_by(
        read_input(spark, data_dir, "pdf_chunks"), "source", name="chunk_count"
    )


CHUNKS_PER_SOURCE_SQL = (
    "SELECT source, count(*) AS chunk_count FROM pdf_chunks GROUP BY source"
)


def chunk_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 chunks, ordered by source and chunk id."""
    df = read_input(spark, data_dir, "pdf_chunks").select(
        *KEY, preview("text", PREVIEW_LENGTH)
    )
    return first_rows(df, df.columns, 20)


CHUNK_PREVIEWS_SQL = """
SELECT row_number() OVER (
        ORDER BY source NULLS FIRST, chunk_id NULLS FIRST, preview NULLS FIRST
    )::INT AS row_no, *
FROM (SELECT source, chunk_id, left(text, 120) AS preview FROM pdf_chunks) QUALIFY row_no <= 20
"""


def longest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 longest chunks, with their keyword flag."""
    return chunks.get_longest_chunks(read_input(spark, data_dir, "pdf_chunks"), KEYWORD)


LONGEST_CHUNKS_SQL = f"""
SELECT row_number() OVER (
        ORDER BY text_length DESC NULLS LAST, source NULLS FIRST, chunk_id NULLS FIRST,
            contains_spark NULLS FIRST
    )::INT AS row_no, source, chunk_id, text_length, contains_spark
FROM ({CHUNK_METADATA_SQL}) QUALIFY row_no <= 20
"""


def shortest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 shortest non-empty chunks."""
    return chunks.get_shortest_chunks(read_input(spark, data_dir, "pdf_chunks"))


SHORTEST_CHUNKS_SQL = """
SELECT row_number() OVER (
        ORDER BY length(text), source NULLS FIRST, chunk_id NULLS FIRST, text
    )::INT AS row_no, source, chunk_id, length(text)::INT AS text_length, text
FROM pdf_chunks WHERE text <> '' QUALIFY row_no <= 20
"""


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per file with its chunk counts and length statistics."""
    warehouse = Warehouse.scratch(spark)
    summary = chunks.summarise_sources(read_input(spark, data_dir, "pdf_chunks"))
    warehouse.publish(summary, "sources")
    return warehouse.read("sources")


SOURCE_SUMMARY_SQL = """
SELECT source, count(*) AS chunk_count, count(*) FILTER (coalesce(text, '') = '') AS empty_count,
    coalesce(sum(length(text)), 0)::BIGINT AS total_length,
    min(length(text))::INT AS min_length, max(length(text))::INT AS max_length
FROM pdf_chunks GROUP BY source
"""


def chunk_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chunk's overlap with the previous one and its offset in the document."""
    return sequences.offsets(read_input(spark, data_dir, "pdf_chunks"))


_DEDUPLICATED_CHUNKS_SQL = """
SELECT source, load_no, chunk_id, max(text) AS text FROM pdf_chunks
WHERE source IS NOT NULL AND chunk_id IS NOT NULL AND text IS NOT NULL GROUP BY ALL
"""

CHUNK_OFFSETS_SQL = f"""
WITH kept AS ({_DEDUPLICATED_CHUNKS_SQL}), measured AS (
    SELECT c.source, c.load_no, c.chunk_id, length(c.text) AS length,
        coalesce(max(k) FILTER (
            k <= least(length(c.text), length(p.text)) AND left(c.text, k) = right(p.text, k)
        ), 0)::INT AS overlap_length
    FROM (SELECT *, unnest(range(81)) AS k FROM kept) c
    LEFT JOIN kept p
        ON p.source = c.source AND p.load_no = c.load_no AND p.chunk_id = c.chunk_id - 1
    GROUP BY ALL
)
SELECT source, load_no, chunk_id, overlap_length,
    (sum(length - overlap_length) OVER (PARTITION BY source, load_no ORDER BY chunk_id) - length)
        ::BIGINT AS start_offset
FROM measured
"""


def sample_chunks_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic sample of up to three chunks per file for manual review."""
    return chunks.sample_per_source(read_input(spark, data_dir, "pdf_chunks"))


def replace_reloaded_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two batches and replay the first; each file keeps the chunks of its latest load."""
    warehouse = Warehouse.scratch(spark)
    first_batch, second_batch = split_loads(read_input(spark, data_dir, "pdf_chunks"))
    for batch in (first_batch, second_batch, first_batch):
        merge_chunk_batch(warehouse, batch, "current_chunks")
    return warehouse.read("current_chunks")


LATEST_LOAD_CHUNKS_SQL = """
FROM pdf_chunks WHERE source IS NOT NULL QUALIFY load_no = max(load_no) OVER (PARTITION BY source)
"""


def reloaded_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks that were added, removed or changed by each file's latest reload."""
    return reloads.diff_last_two_loads(read_input(spark, data_dir, "pdf_chunks"))


RELOAD_CHANGES_SQL = f"""
WITH kept AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY load_no DESC) AS age
    FROM ({_DEDUPLICATED_CHUNKS_SQL})
), loads AS (
    SELECT source, min(load_no) AS old_load, max(load_no) AS new_load
    FROM kept WHERE age <= 2 GROUP BY source HAVING max(age) = 2
)
SELECT source, chunk_id, old_load, new_load,
    CASE WHEN o.text IS NULL THEN 'added' WHEN n.text IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind
FROM (FROM kept WHERE age = 1) n FULL JOIN (FROM kept WHERE age = 2) o USING (source, chunk_id)
JOIN loads USING (source)
WHERE o.text IS DISTINCT FROM n.text
"""
