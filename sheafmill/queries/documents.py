"""Queries over PDF files, their pages and their extracted text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sheafmill.functions.splitter import ChunkSize
from sheafmill.functions.text import WORD_CHARACTER
from sheafmill.operators import chunking, documents, pages
from sheafmill.sources.inputs import read_input

COMPARED_SIZES = (ChunkSize(250, 40), ChunkSize(500, 80), ChunkSize(1000, 160))


def extract_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text from each top-level PDF in the landing directory, flagging unreadable files."""
    files = read_input(spark, data_dir, "pdf_files")
    pdfs = files.filter(documents.is_top_level_pdf("file_path"))
    return documents.extract_text(
        pdfs.select(col("file_path").alias("source"), "content")
    )


def pdf_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each load's files by outcome: ingested, without text, unreadable or ignored."""
    files = read_input(spark, data_dir, "pdf_files")
    return (
        documents.classify_ingestion_outcomes(files)
        .groupBy("load_no", "outcome")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum("page_count").alias("page_count"),
        )
    )


def nonempty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip whitespace and drop empty documents, returning a placeholder row if none remain."""
    texts = read_input(spark, data_dir, "pdf_texts").select("source", "text")
    return documents.placeholder_if_empty(documents.strip_and_drop_empty(texts))


_STRIPPED_TEXT = f"regexp_extract(text, '(?s){WORD_CHARACTER}(.*{WORD_CHARACTER})?')"

NONEMPTY_DOCUMENTS_SQL = f"""
WITH kept AS (FROM (SELECT source, {_STRIPPED_TEXT} AS text FROM pdf_texts) WHERE text <> '')
FROM kept
UNION ALL
FROM (VALUES {documents.PLACEHOLDER}) WHERE NOT EXISTS (FROM kept)
"""


def assemble_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each file's pages into one document, dropping files without text."""
    return pages.assemble_documents(read_input(spark, data_dir, "pdf_pages"))


_DISTINCT_PAGES = (
    "SELECT DISTINCT source, page_no, coalesce(text, '') AS text FROM pdf_pages"
)

ASSEMBLED_DOCUMENTS_SQL = f"""
WITH joined AS (
    SELECT source, count(*) AS page_count, string_agg(text, chr(10) ORDER BY page_no) AS text
    FROM ({_DISTINCT_PAGES}) GROUP BY source
)
FROM (SELECT source, page_count, {_STRIPPED_TEXT} AS text FROM joined) WHERE text <> ''
"""


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page coverage per file: missing pages, duplicate rows and pages without text."""
    return pages.compute_page_coverage(read_input(spark, data_dir, "pdf_pages"))


PAGE_COVERAGE_SQL = f"""
SELECT source, count(DISTINCT page_no) AS pages_read, max(page_no) AS last_page,
    max(page_no) - count(DISTINCT page_no) AS missing_pages,
    count(*) - count(DISTINCT page_no) AS repeated_rows,
    count(DISTINCT page_no) FILTER (NOT regexp_matches(coalesce(text, ''), '{WORD_CHARACTER}'))
        AS textless_pages
FROM pdf_pages GROUP BY source
"""


def chunk_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents at natural boundaries into overlapping chunks of the default size."""
    texts = read_input(spark, data_dir, "pdf_texts")
    return chunking.chunk_recursively(texts.select("source", "text"))


def chunk_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into fixed overlapping windows of the default size."""
    texts = read_input(spark, data_dir, "pdf_texts")
    return chunking.chunk_in_windows(texts.select("source", "text"))


_WINDOW_IDS = "unnest(range(greatest(1, ceil((length(text) - 80) / 420))::BIGINT))"

FIXED_CHUNKS_SQL = f"""
SELECT source, chunk_id, substr(text, chunk_id * 420 + 1, 500) AS text
FROM (SELECT source, text, {_WINDOW_IDS} AS chunk_id FROM pdf_texts WHERE text <> '')
"""


def chunk_page_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk each document's pages and map each chunk to its source page range."""
    return pages.chunk_pages(read_input(spark, data_dir, "pdf_pages"))


PAGE_SPANS_SQL = f"""
WITH placed AS (
    SELECT *, sum(length(text) + 1) OVER (PARTITION BY source ORDER BY page_no) AS page_end
    FROM ({_DISTINCT_PAGES})
), joined AS (
    SELECT source, string_agg(text, chr(10) ORDER BY page_no) AS text FROM placed GROUP BY source
), chunks AS (
    SELECT source, chunk_id, substr(text, chunk_id * 420 + 1, 500) AS text
    FROM (SELECT source, text, {_WINDOW_IDS} AS chunk_id FROM joined WHERE text <> '')
)
SELECT source, chunk_id,
    min(page_no) FILTER (page_end > chunk_id * 420) AS first_page,
    min(page_no) FILTER (page_end >= chunk_id * 420 + length(chunks.text)) AS last_page,
    any_value(chunks.text) AS text
FROM chunks JOIN placed USING (source) GROUP BY source, chunk_id
"""


def chunk_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage footprint of small, default and large chunk sizes."""
    return chunking.compare_chunk_sizes(
        read_input(spark, data_dir, "pdf_texts"), COMPARED_SIZES
    )
