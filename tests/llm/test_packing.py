import os
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheafmill.llm.packing import assemble_sequences, pack_best_fit, pack
from sheafmill.llm.tokens import ID_TYPE, Encoder, tokenize_into_pieces, load_tokenizer
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FRAGMENTS = [*"  \n\t\r\xa0\x1c\x85\u180e\u2003\u200b\u3000'sé1.,語🙂"]
FRAGMENTS += ["the", "'ll", "\n", "<|endoftext|>"]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path: Path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_packing(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_deduplicated_word_encoding_matches_reference_tokenizer(name):
    path = tokenizer_file(name)
    encoder = Encoder(*load_tokenizer(path))
    reference_encode = load_reference_encoder(path)

    @settings(max_examples=1000, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
        )
    )
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert pack_best_fit([6, 7, 3, 4, 5], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_document_tokens_round_trip_through_packed_sequences(table):
    rng = random.Random(0)
    reference_encode = load_reference_encoder(tokenizer_file())
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(random_words(rng, 20_000)),
    ]
    texts += [" ".join(random_words(rng, rng.randrange(60))) for _ in range(100)]
    pieces_df = tokenize_into_pieces(
        table(DOCUMENTS_SCHEMA, *enumerate(texts)), tokenizer_file(), 64, end_id=2
    )
    packed_df = pack(pieces_df, 64)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in sequence_rows
    }
    rows = sorted(packed_df.drop("ids").collect())
    rebuilt = defaultdict(list)
    for row in rows:
        assert row.start == len(rebuilt[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        rebuilt[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert rebuilt == {
        doc_id: [*reference_encode(text), 2] for doc_id, text in enumerate(texts)
    }
    assert len(rows) == sum(-(-len(ids) // 64) for ids in rebuilt.values())
    assert_contiguous_packing(rows, 64)


def test_tree_merge_consolidates_underfilled_bins_from_small_groups(table):
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(4000)]
    packed_rows = pack(
        table("length bigint", *zip(lengths)), 1024, group_items=10
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert assert_contiguous_packing(packed_rows, 1024) < 1.25 * sum(lengths) / 1024


def test_grouped_packing_is_within_one_percent_of_global_best_fit(table):
    rng = random.Random(2)
    lengths = sorted((rng.randint(1, 1024) for _ in range(20_000)), reverse=True)
    packed_rows = pack(
        table("length bigint", *zip(lengths)), 1024, group_items=5000
    ).collect()
    assert assert_contiguous_packing(packed_rows, 1024) <= 1.01 * len(
        set(pack_best_fit(lengths, 1024)[0])
    )


def test_tree_merge_terminates_when_no_bins_can_merge(table):
    packed_rows = pack(
        table("length bigint", *[(600,)] * 300), 1024, group_items=10
    ).collect()
    assert assert_contiguous_packing(packed_rows, 1024) == 300


def test_handles_invalid_lengths_and_duplicate_rows(table):
    packed_df = pack(
        with_conflicting_columns(
            table("length int", *zip([None, -1, 11, 0, 5, 5, 10]))
        ),
        10,
    )
    assert_rows_equal(
        packed_df.filter("sequence_id IS NULL").select("length"), zip([None, -1, 11])
    )
    assert (
        assert_contiguous_packing(
            packed_df.filter("sequence_id IS NOT NULL").collect(), 10
        )
        == 2
    )
    assert_conflicting_columns_preserved(packed_df)
    duplicates_df = with_conflicting_columns(
        table(DOCUMENTS_SCHEMA, (None, None), (None, None))
    )
    assert_rows_equal(
        tokenize_into_pieces(duplicates_df, tokenizer_file(), 8, 2),
        [(None, 0, 0, 1, b"\2\0\0\0")] * 2,
    )
