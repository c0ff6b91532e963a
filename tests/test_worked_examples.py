"""Query tests on small synthetic inputs with hand-computed expected results."""

import json
import math
from datetime import timedelta

import pytest

from sheafmill.queries import chunks, documents, events, quality, search
from tests.odd_tables import START, write_tables
from tests.support import assert_rows_equal

TEXT_PADDING = " and enough padding."


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_chunk_offsets(run):
    texts = [(0, "abcde"), (1, "deaa"), (1, "defg"), (2, None), (3, "fgh"), (4, "Hi")]
    rows = [("a", idx, text, 1) for idx, text in texts] + [
        ("a", 1, "de", 2),
        (None, 0, "x", 1),
    ]
    expected = [
        ("a", 1, 0, 0, 0),
        ("a", 1, 1, 2, 3),
        ("a", 1, 3, 0, 7),
        ("a", 1, 4, 0, 10),
    ]
    assert_rows_equal(
        run(chunks.chunk_offsets, pdf_chunks=rows), [*expected, ("a", 2, 1, 0, 0)]
    )


def test_sources_to_inspect(run):
    rows = [
        ("twins", 0, TEXT_PADDING, 1),
        ("twins", 0, "short", 1),
        ("twins", 0, TEXT_PADDING, 2),
    ]
    rows += [
        ("twins", 1, "x" * 500, 2),
        ("sizes", 0, "x" * 19, 1),
        ("sizes", 1, "x" * 501, 1),
    ]
    rows += [
        ("b", None, TEXT_PADDING, 1),
        ("a", 0, None, 1),
        ("sound", 0, TEXT_PADDING, 1),
        (None, 0, None, 1),
    ]
    expected = [(1, "sizes", 2, 2, 1), (2, "twins", 4, 2, 0.5)]
    expected += [(3, "a", 1, 1, 1), (4, "b", 1, 1, 1)]
    assert_rows_equal(run(quality.sources_to_inspect, pdf_chunks=rows), expected)


def test_reloaded_source_changes(run):
    loads = {
        1: {9: "x"},
        3: {0: "same", 1: "old", 2: "gone"},
        8: {0: "same", 1: "Old", 3: "new"},
    }
    rows = [
        ("a", idx, text, load)
        for load, texts in loads.items()
        for idx, text in texts.items()
    ]
    rows += [("a", 0, "lesser", 8), ("a", 0, None, 9), ("once", 0, "x", 1)]
    expected = [
        ("a", 1, 3, 8, "changed"),
        ("a", 2, 3, 8, "removed"),
        ("a", 3, 3, 8, "added"),
    ]
    assert_rows_equal(run(chunks.reloaded_source_changes, pdf_chunks=rows), expected)


def test_keyword_top_sources(run):
    rows = [(source, 5, f"SPARKS{TEXT_PADDING}", 1) for source in "abcdeff"]
    rows += [
        ("f", 2, f"spark 5%{TEXT_PADDING}", 1),
        ("a", 0, "spark", 1),
        (None, 0, f"spark{TEXT_PADDING}", 1),
    ]
    terms = [(1, "Spark"), (2, "%"), (3, "s.ark"), (4, ""), (5, None)]
    expected = [
        (1, 1, "f", 2, 2),
        *((1, rank, source, 1, 5) for rank, source in enumerate("abcd", 2)),
    ]
    result_df = run(search.keyword_top_sources, pdf_chunks=rows, search_terms=terms)
    assert_rows_equal(result_df, [*expected, (2, 1, "f", 1, 2)])


def test_rank_chunks_for_searches(run):
    rows = [
        ("a", 0, "Sparkling, SPARKLING", 2),
        ("a", 0, "superseded by the next load", 1),
    ]
    rows += [("b", 0, "sparkling water is not still water", 1), ("c", 0, "water", 1)]
    result_df = run(
        search.rank_chunks_for_searches,
        pdf_chunks=rows,
        search_terms=[(1, "water-Water")],
    )
    assert_rows_equal(
        result_df,
        [(1, 1, "b", 0, math.log(2) * 4.4 / (2 + 1.2 * (0.25 + 0.75 * 6 / 4)))],
    )


def test_top_tags_by_action(run):
    tagged_events = [
        (1, "run", [*"fedcba", "f"]),
        (1, "run", ["e"]),
        (2, "run", ["f", "", None]),
    ]
    tagged_events += [(3, None, ["a"]), (4, "idle", None)]
    rows = [
        (event_id, None, action, tags, None, None, 1)
        for event_id, action, tags in tagged_events
    ]
    expected = [
        ("run", 1, "f", 2),
        *(("run", rank, tag, 1) for rank, tag in enumerate("abcd", 2)),
    ]
    expected.append((None, 1, "a", 1))
    assert_rows_equal(run(events.top_tags_by_action, activity_events=rows), expected)


def test_page_coverage(run):
    rows = [("a", 2, "text"), ("a", 5, "\x1c "), ("a", 5, "\x1c "), ("a", 3, None)]
    rows.append(("b", 1, "\u200b"))
    expected = [("a", 3, 5, 2, 1, 2), ("b", 1, 1, 0, 0, 0)]
    assert_rows_equal(run(documents.page_coverage, pdf_pages=rows), expected)


def test_reconcile_chunk_counts(run):
    texts = [None, "", "", " ", "x" * 19, "x" * 19, " " * 20]
    rows = [(None, None, text, 1) for text in texts] + [("a", 0, None, 2)]
    expected = [(1, 7, 1, 2, 4, 3, 1), (2, 1, 1, 0, 0, 0, 0)]
    assert_rows_equal(run(quality.reconcile_chunk_counts, pdf_chunks=rows), expected)


def test_department_activity(run):
    def make_line(user_id, seconds):
        user_info = {"id": user_id, "department": "lab"}
        return json.dumps(
            {"user": user_info, "action": "run", "duration_seconds": seconds}
        )

    lines = [
        make_line("u", 10),
        make_line("u", 10),
        make_line("v", -5),
        make_line(None, None),
        "{}",
    ]
    lines += [make_line("w", "12"), make_line("w", 1.5), make_line("w", 2**31), "cut {"]
    rows = [
        ("log.json", line_number, text, 1) for line_number, text in enumerate(lines, 1)
    ]
    result_df = run(events.department_activity, event_lines=rows)
    assert_rows_equal(
        result_df, [("lab", "run", 4, 2, 15, 5.0), (None, None, 1, 0, None, None)]
    )


def test_late_event_counts(run):
    hour_offsets = [(1, 0), (1, 1), (1, 25), (2, 0.5), (2, 1.5), (2, 26)]
    rows = [
        (0, None, None, None, None, START + timedelta(hours=n), load)
        for load, n in hour_offsets
    ]
    assert_rows_equal(
        run(events.late_event_counts, activity_events=rows),
        [(1, 2, 1, 0), (2, 1, 1, 1)],
    )
