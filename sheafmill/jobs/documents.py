"""Jobs that ingest documents into a chunk table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheafmill.functions.pdf import PdfReader, read_plain_pdf
from sheafmill.functions.splitter import DEFAULT_CHUNK_SIZE, ChunkSize
from sheafmill.operators.chunking import chunk_recursively
from sheafmill.operators.documents import extract_text, create_placeholder
from sheafmill.session import interim_tables
from sheafmill.sources.drop_folder import fetch_files, list_files
from sheafmill.sources.folders import REBALANCED_LAYOUT
from sheafmill.sources.history import WriteRecord
from sheafmill.sources.warehouse import Warehouse


class IngestionResult(NamedTuple):
    """Chunk and unreadable file counts, plus folders from earlier runs that could not be purged."""

    chunks: int
    unreadable_files: int
    folders_left: list[str]


def ingest_pdfs(
    warehouse: Warehouse,
    folder: str,
    table: str,
    limits: ChunkSize = DEFAULT_CHUNK_SIZE,
    reader: PdfReader = read_plain_pdf,
    use_placeholder: bool = False,
) -> IngestionResult:
    """Overwrite `table` with chunks from the PDF files in a drop folder, excluding subfolders.

    Text is never cached or shuffled. Only files that produced no chunks are reread, to record the
    unreadable ones in `<table>_unreadable`. If `use_placeholder` is set and the folder yields no
    text, a single placeholder chunk is written.
    """
    spark = warehouse.spark
    unreadable_table = f"{table}_unreadable"

    def read_documents(files_df: DataFrame) -> DataFrame:
        return extract_text(fetch_files(files_df, folder), reader)

    with interim_tables(spark) as store:
        files_df = store(list_files(spark, folder))
        chunks_write = publish_chunks(
            warehouse, read_documents(files_df), table, limits
        )
        chunked_sources_df = (
            warehouse.read(table).filter(col("chunk_id") == 0).select("source")
        )
        unchunked_df = read_documents(
            store(files_df.join(chunked_sources_df, "source", "anti"))
        )
        unreadable_df = unchunked_df.filter(~col("readable")).select("source")
        unreadable_write = warehouse.publish(
            unreadable_df, unreadable_table, REBALANCED_LAYOUT
        )
    if use_placeholder and chunks_write.rows_written == 0:
        chunks_write = publish_chunks(
            warehouse, create_placeholder(spark), table, limits
        )
    stale_folders = warehouse.purge_unused(table) + warehouse.purge_unused(
        unreadable_table
    )
    return IngestionResult(
        chunks_write.rows_written, unreadable_write.rows_written, stale_folders
    )


def publish_chunks(
    warehouse: Warehouse,
    docs_df: DataFrame,
    table: str,
    limits: ChunkSize = DEFAULT_CHUNK_SIZE,
) -> WriteRecord:
    """Overwrite `table` with the documents' (source, chunk_id, text) chunks, without a shuffle."""
    return warehouse.publish(
        chunk_recursively(docs_df.select("source", "text"), limits), table
    )
