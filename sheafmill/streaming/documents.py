"""Incremental document processing: PDF ingestion, text indexing and keyword alerts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sheafmill.functions.pdf import PdfReader, read_plain_pdf
from sheafmill.functions.splitter import DEFAULT_CHUNK_SIZE, ChunkSize
from sheafmill.functions.text import preview
from sheafmill.operators.chunking import chunk_recursively
from sheafmill.operators.chunks import KEY, chunk_key, filter_by_min_length
from sheafmill.operators.documents import extract_text, strip_and_drop_empty
from sheafmill.operators.matching import build_term_matcher
from sheafmill.operators.search import HIT_PREVIEW_LENGTH
from sheafmill.session import cached, interim_tables, materialize_with_stats
from sheafmill.sources.drop_folder import fetch_files, list_files
from sheafmill.sources.folders import REBALANCED_LAYOUT
from sheafmill.sources.warehouse import Warehouse
from sheafmill.streaming.sinks import append_stream, process_available_batches


def watch_pdf_folder(
    warehouse: Warehouse,
    folder: str,
    table: str,
    extra_columns: Mapping[str, Column] | None = None,
    reader: PdfReader = read_plain_pdf,
) -> None:
    """Append the source, stripped text and `extra_columns` of each new PDF in a drop folder.

    New file names are logged in `<table>_arrivals`, which serves as the streaming source. Each
    file is therefore read once regardless of its modification time, and seen names are tracked in
    a table instead of in memory. Files without text produce no row; unreadable ones are recorded
    in `<table>_unreadable`.
    """
    arrivals_table = f"{table}_arrivals"
    listing = list_files(warehouse.spark, folder)
    if (seen_files := warehouse.read_for_update(arrivals_table)) is None:
        warehouse.append(listing, arrivals_table)
    else:
        with interim_tables(warehouse.spark) as materialize:
            new_files = materialize_with_stats(
                listing.join(seen_files, "source", "left_anti"), materialize
            )
            # Skip empty appends so that a run with no new files does not trigger a micro-batch.
            if new_files.row_count:
                warehouse.append(new_files.rows, arrivals_table)

    def write_batch(batch: DataFrame, write_id: str | None) -> None:
        with cached(extract_text(fetch_files(batch, folder), reader)) as files:
            documents = strip_and_drop_empty(
                files.select("source", "text")
            ).withColumns(dict(extra_columns or {}))
            warehouse.append(documents, table, write_id=write_id)
            unreadable = files.filter(~col("readable")).select("source")
            warehouse.append(
                unreadable, f"{table}_unreadable", REBALANCED_LAYOUT, write_id
            )

    process_available_batches(
        warehouse, warehouse.read_stream(arrivals_table), table, write_batch
    )


def index_streamed_texts(
    warehouse: Warehouse,
    texts: DataFrame,
    document_table: str,
    chunk_table: str,
    chunk_size: ChunkSize = DEFAULT_CHUNK_SIZE,
) -> None:
    """Append streamed texts to `document_table`, then chunk its new rows into `chunk_table`."""
    append_stream(
        warehouse, strip_and_drop_empty(texts.select("source", "text")), document_table
    )
    chunks = filter_by_min_length(
        chunk_recursively(warehouse.read_stream(document_table), chunk_size)
    )
    append_stream(warehouse, chunks.select(chunk_key(), *KEY, "text"), chunk_table)


def append_keyword_alerts(
    warehouse: Warehouse, chunks: DataFrame, terms: DataFrame, table: str
) -> None:
    """Append (term_id, source, chunk_id, load_no, preview) for each term in a streamed chunk."""
    match_terms = build_term_matcher(terms)

    def write_batch(batch: DataFrame, write_id: str | None) -> None:
        hits = match_terms(batch).select(
            "term_id", *KEY, "load_no", preview("text", HIT_PREVIEW_LENGTH)
        )
        warehouse.append(hits, table, write_id=write_id)

    process_available_batches(
        warehouse, filter_by_min_length(chunks), table, write_batch
    )
