import re
import sys
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from sheafmill import session
from sheafmill.functions import text
from sheafmill.functions.splitter import ChunkSize, split_text
from sheafmill.functions.values import add_duration, utc_date
from sheafmill.operators.chunking import chunk_in_windows
from sheafmill.operators.chunks import clean_chunks, with_metadata
from sheafmill.queries.training import enrich_training_events
from tests import brute_force
from tests.support import assert_rows_equal, read_input_rows

texts = st.lists(
    st.sampled_from(["a", "bc", "d" * 9, " ", " ", "\n", "\n\n", "\xa0"])
).map("".join)
sizes = st.integers(1, 25).flatmap(
    lambda size: st.builds(ChunkSize, st.just(size), st.integers(0, size - 1))
)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(texts, max_size=8).map("".join), sizes)
def test_splitter_matches_brute_force(document, limits):
    chunks = split_text(document, limits)
    assert chunks == brute_force.chunks(document, limits.size, limits.overlap)
    assert all(0 < len(chunk) <= limits.size and chunk in document for chunk in chunks)


@settings(deadline=None, database=None)
@given(texts, st.integers(1, 25))
def test_splitter_drops_only_whitespace(document, size):
    joined = "".join(split_text(document, ChunkSize(size, 0)))
    assert "".join(joined.split()) == "".join(document.split())


def test_splitter_prefers_paragraph_breaks_and_overlaps_trailing_words():
    chunks = split_text("one two three four\n\nfive", ChunkSize(13, 6))
    assert chunks == ["one two three", "three four", "five"]


@pytest.mark.parametrize("size, overlap", [(0, 0), (5, 5), (5, -1)])
def test_overlap_must_be_nonnegative_and_less_than_size(size, overlap):
    with pytest.raises(ValueError):
        ChunkSize(size, overlap)


@pytest.mark.parametrize(
    "limits", [ChunkSize(500, 80), ChunkSize(90, 70), ChunkSize(200_000, 0)]
)
def test_window_chunks_reconstruct_million_character_text(table, limits):
    document = "".join(f"{i}\U0001f4ce\r\n" for i in range(125_000))
    rows = (
        chunk_in_windows(table("text string", (document,)), limits)
        .orderBy("chunk_id")
        .collect()
    )
    assert (
        rows[0].text + "".join(row.text[limits.overlap :] for row in rows[1:])
        == document
    )


def test_whitespace_definition_matches_in_spark_and_python(table):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    without_words = regexp_replace("t", text.WORD_CHARACTER, "")
    [(whitespace,)] = table("t string", (all_chars,)).select(without_words).collect()
    assert whitespace == text.WHITE_SPACE == "".join(filter(str.isspace, all_chars))


def test_strip_and_word_counts_match_python(table):
    samples = ["", " a b ", "a\xa0b", "\u200b", "\x1f\u3000a\n\x85", "\U0001f4ce\x0b"]
    samples.append(text.WHITE_SPACE)
    actual = table("t string", *zip([None, *samples])).select(
        text.strip("t"),
        text.is_blank("t"),
        text.count_words("t"),
        text.count_split_parts("t"),
    )
    expected = [
        (
            s.strip(),
            not s.strip(),
            len(s.split()),
            len(re.split(r"\s+", s, flags=re.ASCII)),
        )
        for s in samples
    ]
    assert_rows_equal(actual, [(None, True, None, None), *expected])


def test_search_text_uses_full_unicode_case_mapping(table):
    sample = "\u0130 \u039f\u0394\u039f\u03a3 SPAR\u212a"
    actual = with_metadata(table("text string", (sample,)), "Spark")
    assert_rows_equal(actual, [(sample, len(sample), sample.lower(), True)])


def test_clean_chunks_accepts_fixed_load_timestamp(table):
    loaded_at = datetime(2025, 1, 2, tzinfo=UTC)
    chunks = table(
        "source string, chunk_id bigint, text string", ("a", 0, " "), ("a", 1, "")
    )
    assert_rows_equal(
        clean_chunks(chunks, loaded_at), [("a", 0, " ", 1, " ", loaded_at)]
    )


def test_enriched_events_have_uppercase_topics_and_share_load_timestamp(
    spark, tables_dir
):
    enriched = enrich_training_events(spark, tables_dir).toArrow()
    [loaded_at] = set(enriched["loaded_at"].to_pylist()) - {None}
    expected = [
        (
            row["id"],
            row["topic"],
            row["status"],
            row["topic"] and row["topic"].upper(),
            loaded_at,
        )
        for row in read_input_rows(tables_dir, "training_events")
    ]
    assert_rows_equal(enriched, expected)


def test_timestamp_arithmetic_ignores_session_time_zone(spark, table):
    times = [
        datetime(2025, 3, 9, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999, UTC),
    ]
    day = timedelta(days=1)
    with session.settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = table("t timestamp", *zip(times)).select(
            utc_date("t"), add_duration("t", day)
        )
        assert_rows_equal(
            actual, [(date(t.year, t.month, t.day), t + day) for t in times]
        )
