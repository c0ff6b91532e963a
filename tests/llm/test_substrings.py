import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sheafmill.llm.substrings import ReferenceShardConfig, remove_repeated_spans
from sheafmill.llm.suffix_automaton import SuffixAutomaton
from sheafmill.session import settings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def reference_substring_dedup(texts: list[str | None], width: int) -> list[list[bytes]]:
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams_by_doc = [
        [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduped = []
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        removed_indices = {i + offset for i in starts for offset in range(width)}
        deduped.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduped


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_return_longest_match_lengths(passages, text):
    automaton = SuffixAutomaton.from_bytes(SuffixAutomaton.of(passages).to_bytes())
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in p for p in passages)
        )
        for end in range(1, len(text) + 1)
    ]
    assert automaton.matching_statistics(text) == expected


@pytest.mark.parametrize(
    ("width", "shards", "broadcast_bytes"),
    [
        (35, ReferenceShardConfig(), "10m"),
        (
            35,
            ReferenceShardConfig(shard_bytes=700, broadcast=2, stream_bytes=2000),
            "-1",
        ),
        (7, ReferenceShardConfig(shard_bytes=300, broadcast=0), "10m"),
        (1, ReferenceShardConfig(shard_bytes=5000), "10m"),
    ],
    ids=["broadcast", "both ways", "routed", "single words"],
)
def test_span_removal_matches_brute_force(spark, table, width, shards, broadcast_bytes):
    rng = random.Random(width)
    passages = [
        random_words(rng, size) for size in (width - 1, width, width + 1, 90, 400)
    ]
    documents = [["same"] * width, ["again"] * (width + 1), ["tick", "tock"] * 60]
    for _ in range(60):
        span = rng.choice(passages)[rng.choice([0, 0, 1, 20]) :]
        documents.append(
            random_words(rng, rng.choice([0, 3, 50]))
            + span
            + random_words(rng, rng.choice([0, 9]))
        )
    documents += [random_words(rng, 80, vocabulary=3) for _ in range(10)]
    documents += [
        random_words(rng, 20) + passages[0] + random_words(rng, 20) for _ in range(15)
    ] * 2
    documents += [[f"the-same-{middle}-at-both-ends"] * width for middle in "xy"]
    documents.append(
        (long_span := random_words(rng, 9000)) + random_words(rng, 20_000) + long_span
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in documents),
    ]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        df = table(DOCUMENTS_SCHEMA, *enumerate(texts))
        cleaned_rows = remove_repeated_spans(df, width, shards).collect()
    actual = {
        row.doc_id: ((row.text or "").encode().split(), row.n_removed)
        for row in cleaned_rows
    }
    word_counts = [len((text or "").encode().split()) for text in texts]
    expected = reference_substring_dedup(texts, width)
    assert actual == {
        i: (kept_words, word_counts[i] - len(kept_words))
        for i, kept_words in enumerate(expected)
    }


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_overwrites_existing_removed_spans_column(spark, table, broadcast_bytes):
    schema = f"{DOCUMENTS_SCHEMA}, removed_spans array<struct<start: int, end: int>>"
    texts = ["a b c one", "two a b c", "nothing here is repeated"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        df = table(schema, *((i, text, [(0, 2)]) for i, text in enumerate(texts)))
        cleaned_df = remove_repeated_spans(df, 3).select(
            "text", "removed_spans", "n_removed"
        )
        assert_rows_equal(
            cleaned_df, [("one", [(0, 3)], 3), ("two", [(1, 4)], 3), (texts[2], [], 0)]
        )


def test_returns_cleaned_text_and_removed_spans_for_edge_case_rows(table):
    cases = [
        (
            (1, "keep\tthis\na b c d\n\nand  this\n"),
            "keep\tthis\nand  this\n",
            [(2, 6)],
        ),
        ((1, "same id a b c"), "same id", [(2, 5)]),
        ((None, "b c d then"), "then", [(0, 3)]),
        ((2, "a row twice"), "", [(0, 3)]),
        ((2, "a row twice"), "", [(0, 3)]),
        ((3, "  left  A B C alone\r\n"), "  left  A B C alone\r\n", []),
        ((None, None), None, []),
    ]
    df = with_conflicting_columns(table(DOCUMENTS_SCHEMA, *(row for row, *_ in cases)))
    cleaned_df = remove_repeated_spans(df, 3)
    expected = [(row[0], text, spans) for row, text, spans in cases]
    assert_rows_equal(cleaned_df.select("doc_id", "text", "removed_spans"), expected)
    assert_conflicting_columns_preserved(cleaned_df)
    assert (
        get_physical_plan(cleaned_df.filter("text <> ''")).count("ArrowEvalPython") == 1
    )
