"""Keyword search queries."""

from pyspark.sql import DataFrame, SparkSession

from sheafmill.jobs.chunks import publish_for_retrieval
from sheafmill.jobs.documents import publish_chunks
from sheafmill.operators import search
from sheafmill.operators.chunks import (
    KEY,
    prepare_for_retrieval,
    has_key,
    filter_by_min_length,
)
from sheafmill.operators.groups import latest_per_key
from sheafmill.operators.ranking import rank_chunks
from sheafmill.queries.workspace import KEYWORD
from sheafmill.sources.inputs import read_input
from sheafmill.sources.warehouse import Warehouse


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of every retrieval-ready chunk that contains the keyword."""
    return search.search(
        prepare_for_retrieval(read_input(spark, data_dir, "pdf_chunks")), KEYWORD
    )


KEYWORD_HITS_SQL = """
SELECT concat_ws(':', source, chunk_id) AS chunk_key, source, chunk_id, left(text, 160) AS preview
FROM pdf_chunks WHERE length(text) >= 20 AND contains(lower(text), 'spark')
"""


def index_and_search_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the raw texts, publish them for retrieval, and search the stored table."""
    warehouse = Warehouse.scratch(spark)
    publish_chunks(warehouse, read_input(spark, data_dir, "pdf_texts"), "chunks")
    publish_for_retrieval(warehouse, "chunks", "retrieval_chunks")
    return search.search(warehouse.read("retrieval_chunks"), KEYWORD)


def keyword_hits_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword hit with the chunks before and after it."""
    return search.find_hits_with_context(
        read_input(spark, data_dir, "pdf_chunks"), KEYWORD
    )


HITS_IN_CONTEXT_SQL = """
WITH kept AS (
    SELECT source, load_no, chunk_id, max(text) AS text FROM pdf_chunks
    WHERE source IS NOT NULL AND chunk_id IS NOT NULL AND length(text) >= 20 GROUP BY ALL
)
SELECT source, load_no, chunk_id,
    CASE WHEN lag(chunk_id) OVER w = chunk_id - 1 THEN lag(text) OVER w END AS text_before, text,
    CASE WHEN lead(chunk_id) OVER w - 1 = chunk_id THEN lead(text) OVER w END AS text_after
FROM kept WINDOW w AS (PARTITION BY source, load_no ORDER BY chunk_id)
QUALIFY contains(lower(text), 'spark')
"""


def keyword_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching chunks and source files per saved keyword, in one pass over the chunks."""
    terms = read_input(spark, data_dir, "search_terms")
    return search.count_term_hits(read_input(spark, data_dir, "pdf_chunks"), terms)


TERM_HITS_SQL = """
SELECT term_id, source, chunk_id, load_no, left(text, 160) AS preview
FROM pdf_chunks JOIN search_terms ON contains(lower(text), lower(keyword))
WHERE length(text) >= 20 AND keyword <> ''
"""

TERM_HIT_COUNTS_SQL = f"""
SELECT term_id, keyword, count(preview) AS chunk_count, count(DISTINCT source) AS source_count
FROM search_terms LEFT JOIN ({TERM_HITS_SQL}) USING (term_id) GROUP BY term_id, keyword
"""


def keyword_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five source files per saved keyword, ranked by matching chunk count."""
    terms = read_input(spark, data_dir, "search_terms")
    return search.rank_sources_per_term(
        read_input(spark, data_dir, "pdf_chunks"), terms
    )


TOP_SOURCES_SQL = f"""
SELECT term_id, row_number() OVER (PARTITION BY term_id ORDER BY chunk_count DESC, source)::INT
    AS row_no, source, chunk_count, first_chunk_id
FROM (
    SELECT term_id, source, count(DISTINCT chunk_id) AS chunk_count, min(chunk_id) AS first_chunk_id
    FROM ({TERM_HITS_SQL}) WHERE source IS NOT NULL AND chunk_id IS NOT NULL GROUP BY ALL
)
QUALIFY row_no <= 5
"""


def rank_chunks_for_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest version of each chunk with BM25 and return the top 20 per saved search."""
    valid_chunks = filter_by_min_length(
        read_input(spark, data_dir, "pdf_chunks")
    ).filter(has_key())
    latest_chunks = latest_per_key(valid_chunks, KEY, ["load_no", "text"])
    return rank_chunks(latest_chunks, read_input(spark, data_dir, "search_terms"))


BM25_RANKING_SQL = r"""
WITH kept AS (
    SELECT source, chunk_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM pdf_chunks WHERE source IS NOT NULL AND chunk_id IS NOT NULL AND length(text) >= 20
    QUALIFY row_number() OVER (PARTITION BY source, chunk_id ORDER BY load_no DESC, text DESC) = 1
), postings AS (
    SELECT source, chunk_id, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT source, chunk_id, len(words) AS size, unnest(words) AS word FROM kept)
    GROUP BY source, chunk_id, size, word
), wanted AS (
    SELECT DISTINCT term_id, unnest(regexp_extract_all(lower(keyword), '[\pL\pM\pN]+')) AS word
    FROM search_terms
), scores AS (
    SELECT term_id, source, chunk_id, sum(
        ln(1 + ((SELECT count(*) FROM kept) - n + 0.5) / (n + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM kept)))) AS score
    FROM postings JOIN wanted USING (word) GROUP BY ALL
)
SELECT term_id, row_number() OVER (
    PARTITION BY term_id ORDER BY round(score, 6) DESC, source, chunk_id)::INT AS row_no,
    source, chunk_id, score
FROM scores QUALIFY row_no <= 20
"""
