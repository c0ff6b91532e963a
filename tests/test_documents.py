import hashlib
import os
import tracemalloc
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from sheafmill.functions.splitter import ChunkSize
from sheafmill.jobs.documents import ingest_pdfs
from sheafmill.operators.documents import PLACEHOLDER, extract_text, fingerprint_files
from sheafmill.operators.pages import chunk_pages
from sheafmill.queries import documents
from sheafmill.queries.search import index_and_search_texts
from sheafmill.sources.drop_folder import fetch_files, read_files, scan_folder
from sheafmill.sources.inputs import read_input
from sheafmill.streaming.documents import watch_pdf_folder
from tests import brute_force
from tests.pdf_builder import build_text_pdf
from tests.support import assert_rows_equal, read_input_rows, simulate_restart


def drop(folder: Path, files: list[dict]) -> str:
    for file in files:
        path = folder / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    return str(folder)


def unreadable_names(files: list[dict]) -> list[tuple]:
    names = (
        file["file_path"]
        for file in files
        if brute_force.pdf_pages(file["content"]) is None
    )
    return [(name,) for name in names if brute_force.is_top_level_pdf(name)]


def test_extraction_reads_valid_pdfs_and_flags_unreadable_files(spark, tables_dir):
    expected = []
    for file in read_input_rows(tables_dir, "pdf_files"):
        if brute_force.is_top_level_pdf(file["file_path"]):
            pages = brute_force.pdf_pages(file["content"])
            extracted = (
                (False, None, None)
                if pages is None
                else (True, len(pages), "\n".join(pages))
            )
            expected.append((file["file_path"], *extracted))
    assert_rows_equal(documents.extract_pdf_text(spark, tables_dir), expected)


def test_intake_report_accounts_for_every_file(spark, tables_dir):
    groups = defaultdict(list)
    for file in read_input_rows(tables_dir, "pdf_files"):
        pages = brute_force.pdf_pages(file["content"])
        if not brute_force.is_top_level_pdf(file["file_path"]):
            outcome, pages = "ignored", []
        elif pages is None:
            outcome, pages = "unreadable", []
        else:
            outcome = "ingested" if "".join(pages).strip() else "no_text"
        groups[file["load_no"], outcome].append((1, len(file["content"]), len(pages)))
    expected = [
        (*key, *map(sum, zip(*file_stats))) for key, file_stats in groups.items()
    ]
    assert_rows_equal(documents.pdf_intake_report(spark, tables_dir), expected)


def test_recursive_chunking_matches_brute_force(spark, tables_dir):
    expected = brute_force.chunk_rows(read_input_rows(tables_dir, "pdf_texts"))
    assert_rows_equal(documents.chunk_recursive(spark, tables_dir), expected)


def test_index_and_search_returns_keyword_hits(spark, tables_dir):
    expected = [
        (f"{source}:{chunk_id}", source, chunk_id, text[:160])
        for source, chunk_id, text in brute_force.chunk_rows(
            read_input_rows(tables_dir, "pdf_texts")
        )
        if len(text) >= 20 and "spark" in text.lower()
    ]
    assert_rows_equal(index_and_search_texts(spark, tables_dir), expected)


def test_chunk_size_comparison_matches_brute_force(spark, tables_dir):
    texts = [row["text"] for row in read_input_rows(tables_dir, "pdf_texts")]
    expected = []
    for size, overlap in [(250, 40), (500, 80), (1000, 160)]:
        chunks_per_text = (brute_force.chunks(text, size, overlap) for text in texts)
        lengths = [len(chunk) for chunks in chunks_per_text for chunk in chunks]
        expected.append(
            (size, overlap, len(lengths), sum(n < 20 for n in lengths), sum(lengths))
        )
    assert_rows_equal(documents.chunk_size_comparison(spark, tables_dir), expected)


def test_empty_input_returns_zero_totals_and_placeholder(spark, empty_dir):
    totals = documents.chunk_size_comparison(spark, empty_dir).drop(
        "chunk_size", "chunk_overlap"
    )
    assert_rows_equal(totals, [(0, 0, 0)] * 3)
    assert_rows_equal(documents.nonempty_documents(spark, empty_dir), [PLACEHOLDER])


@pytest.mark.parametrize("limits", [ChunkSize(60, 0), ChunkSize(100, 75)])
def test_page_spans_are_correct_for_custom_chunk_sizes_and_across_blocks(
    spark, odd_dir, limits
):
    pages_by_source, expected = defaultdict(dict), []
    for row in read_input_rows(odd_dir, "pdf_pages"):
        pages_by_source[row["source"]][row["page_no"]] = row["text"] or ""
    for source, pages in pages_by_source.items():
        page_chars = [
            (page_no, char)
            for page_no in sorted(pages)
            for char in pages[page_no] + "\n"
        ][:-1]
        starts = range(
            0,
            max(len(page_chars) - limits.overlap, min(len(page_chars), 1)),
            limits.stride,
        )
        for chunk_id, start in enumerate(starts):
            page_numbers, chars = zip(*page_chars[start : start + limits.size])
            expected.append(
                (source, chunk_id, page_numbers[0], page_numbers[-1], "".join(chars))
            )
    actual = chunk_pages(read_input(spark, odd_dir, "pdf_pages"), limits, block_bits=1)
    assert_rows_equal(actual, expected)


def test_extract_text_accepts_custom_reader(table):
    files = table("source string, content binary", ("a", b"one||two"))
    actual = extract_text(
        files, lambda data: [page or None for page in data.decode().split("|")]
    )
    assert_rows_equal(actual, [("a", True, 3, "one\n\ntwo")])


def test_folder_listing_includes_empty_hidden_and_special_character_files(
    spark, odd_dir, tmp_path
):
    files = read_input_rows(odd_dir, "pdf_files")
    expected = [
        (
            file["file_path"],
            len(file["content"]),
            hashlib.sha256(file["content"]).hexdigest(),
        )
        for file in files
        if brute_force.is_top_level_pdf(file["file_path"])
    ]
    assert_rows_equal(
        fingerprint_files(read_files(spark, drop(tmp_path / "100% new", files))),
        expected,
    )


def test_file_deleted_after_listing_is_unreadable(table, tmp_path):
    listing = table("source string, size_bytes bigint", ("gone.pdf", 10))
    files = fetch_files(listing, str(tmp_path))
    assert_rows_equal(extract_text(files), [("gone.pdf", False, None, None)])


def test_ingestion_publishes_chunks_and_is_idempotent(warehouse, tables_dir, tmp_path):
    files = read_input_rows(tables_dir, "pdf_files")
    folder = drop(tmp_path / "drop", files)
    assert [
        ingest_pdfs(warehouse, folder, "chunks").folders_left for _ in range(2)
    ] == [[], []]
    assert_rows_equal(
        warehouse.read("chunks"),
        brute_force.chunk_rows(brute_force.extract_pdf_documents(files)),
    )
    assert_rows_equal(warehouse.read("chunks_unreadable"), unreadable_names(files))
    assert warehouse.unused_folders("chunks") == []


def test_ingestion_reports_leftover_folders_from_previous_run(
    spark, warehouse, tmp_path
):
    (tmp_path / "one.pdf").write_bytes(build_text_pdf("text"))
    ingest_pdfs(warehouse, str(tmp_path), "chunks")
    chunks_path, _ = ingest_pdfs(
        simulate_restart(warehouse), str(tmp_path), "chunks"
    ).folders_left
    assert_rows_equal(spark.read.parquet(chunks_path), [("one.pdf", 0, "text")])


def test_large_folder_is_scanned_in_constant_memory(tmp_path):
    for i in range(5000):
        (tmp_path / f"_{i:0100d}.pdf").touch()
    tracemalloc.start()
    count = sum(1 for _ in scan_folder(f"file:{tmp_path}"))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 5000 and peak_bytes < 100 * count


@pytest.mark.parametrize("use_placeholder", [False, True])
def test_empty_folder_produces_placeholder_only_when_enabled(
    warehouse, tmp_path, use_placeholder
):
    ingest_pdfs(warehouse, str(tmp_path), "chunks", use_placeholder=use_placeholder)
    assert_rows_equal(
        warehouse.read("chunks"), [("sample.txt", 0, PLACEHOLDER[1])] * use_placeholder
    )


def test_folder_watcher_reads_each_file_once_regardless_of_mtime(
    warehouse, odd_dir, tmp_path
):
    files = read_input_rows(odd_dir, "pdf_files")
    folder = tmp_path / "drop"
    watch_pdf_folder(warehouse, drop(folder, files), "documents", {"run": lit(1)})
    (folder / "plain.pdf").write_bytes(b"would be unreadable if it were read again")
    (folder / "_late.pdf").write_bytes(build_text_pdf(" late "))
    os.utime(folder / "_late.pdf", (0, 0))
    watch_pdf_folder(warehouse, str(folder), "documents", {"run": lit(2)})
    watch_pdf_folder(warehouse, str(folder), "documents", {"run": lit(3)})
    assert warehouse.history("documents").count() == 2

    texts = [
        (row["source"], row["text"].strip())
        for row in brute_force.extract_pdf_documents(files)
    ]
    expected = [(source, text, 1) for source, text in texts if text]
    assert_rows_equal(
        warehouse.read("documents"), [*expected, ("_late.pdf", "late", 2)]
    )
    assert_rows_equal(warehouse.read("documents_unreadable"), unreadable_names(files))
