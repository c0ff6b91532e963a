"""Convert files and pages to documents, with one (source, text) row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, length, sha2, when

from sheafmill.functions.pdf import PdfReader, extract_page_texts, read_plain_pdf
from sheafmill.functions.text import is_blank, strip
from sheafmill.sources.inputs import create_literal_df

PLACEHOLDER = (
    "sample.txt",
    "No document with text has arrived yet; this sample stands in.",
)


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return (source, size_bytes, content_sha256) for detecting duplicate and changed files."""
    size = length("content").cast("bigint").alias("size_bytes")
    return files.select("source", size, sha2("content", 256).alias("content_sha256"))


def extract_text(files: DataFrame, reader: PdfReader = read_plain_pdf) -> DataFrame:
    """Replace each file's `content` with `readable`, `page_count` and `text`.

    Pages are joined with newlines, treating pages without text as empty. An unreadable file gets
    a null `page_count` and `text` instead of failing the job.
    """
    return (
        files.withColumn("_pages", extract_page_texts("content", reader))
        .withColumn("readable", col("_pages").isNotNull())
        .withColumn("page_count", array_size("_pages"))
        .withColumn("text", array_join("_pages", "\n", ""))
        .drop("content", "_pages")
    )


def strip_and_drop_empty(documents: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from `text` and drop blank documents."""
    return documents.filter(~is_blank("text")).withColumn("text", strip("text"))


def create_placeholder(spark: SparkSession) -> DataFrame:
    """Return a single placeholder document so downstream steps can run without real input."""
    return create_literal_df(spark, [PLACEHOLDER], "source string, text string")


def placeholder_if_empty(documents: DataFrame) -> DataFrame:
    """Return `documents`, or the placeholder if empty. The check stops at the first row."""
    return (
        create_placeholder(documents.sparkSession) if documents.isEmpty() else documents
    )


def is_top_level_pdf(path_column: str) -> Column:
    """Check that a path relative to the drop folder is top-level and ends in lowercase `.pdf`."""
    return col(path_column).endswith(".pdf") & ~col(path_column).contains("/")


def classify_ingestion_outcomes(
    files: DataFrame, reader: PdfReader = read_plain_pdf
) -> DataFrame:
    """Replace each file's `content` with `size_bytes`, `page_count` and its ingestion `outcome`.

    `outcome` is "ignored", "unreadable", "no_text" or "ingested". The content of ignored files
    is never passed to the reader.
    """
    is_eligible = is_top_level_pdf("file_path")
    reader_input = files.withColumns(
        {"size_bytes": length("content"), "content": when(is_eligible, col("content"))}
    )
    outcome = (
        when(~is_eligible, "ignored")
        .when(~col("readable"), "unreadable")
        .when(is_blank("text"), "no_text")
        .otherwise("ingested")
    )
    classified = extract_text(reader_input, reader).withColumn("outcome", outcome)
    return classified.fillna({"page_count": 0}).drop("readable", "text")
