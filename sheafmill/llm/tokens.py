"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sheafmill.llm.rows import to_record_batches, release_memory
from sheafmill.llm.words import to_utf8

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTES_PER_BATCH = 2**23
_WORDS_PER_CALL = 256


class Encoder:
    """A `tokenizers` wrapper that encodes each distinct word only once when it is safe to do so.

    Byte-level BPE never merges across the start of the whitespace before a visible character, so
    texts can be split there and the parts concatenated in any order. It also never merges a letter
    with a following period or comma. Special token strings are encoded as ordinary text, so
    documents cannot inject special tokens.
    """

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray | None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without truncation or special tokens."""
        data, offsets = _to_buffers(texts)
        if self._token_bytes is None or not len(data):
            return [
                self._ids(data[start:end]).tobytes() for start, end in pairwise(offsets)
            ]
        is_split_point = _find_safe_split_points(data, offsets)
        is_split_point[offsets] = is_split_point[_find_periods_after_letters(data)] = (
            True
        )
        split_points = np.flatnonzero(is_split_point)
        words = _from_buffers(data, split_points).dictionary_encode()
        ids, id_offsets = _to_buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return [
            ids[a:b].tobytes()
            for a, b in pairwise(id_offsets[split_points.searchsorted(offsets)])
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then recover word boundaries from the token byte lengths."""
        data, offsets = _to_buffers(words)
        is_batch_start = ~_find_safe_split_points(data, offsets)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = np.concatenate(
            [self._ids(data[a:b]) for a, b in pairwise(offsets[is_batch_start])]
        )
        token_offsets = (
            self._token_bytes[ids].cumsum().searchsorted(offsets, side="right")
        )
        return _from_buffers(ids, token_offsets * ID_TYPE.itemsize)

    def _ids(self, text: np.ndarray) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [str(text, "utf-8")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Load a tokenizer JSON file and return the constructor arguments for `Encoder`."""
    config_json = Path(path).read_text(encoding="utf-8")
    return Tokenizer.from_str(config_json), _token_bytes(json.loads(config_json))


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize (doc_id, text) rows into (doc_id, piece, start, length, ids) without a shuffle.

    `end_id` is appended to every document, so null or empty text yields one token. Only documents
    longer than `max_tokens` are split: the first piece holds the remainder and the rest are full.
    Each row gets its own pieces, even if its doc_id is null or duplicated. `tokenizer_file` is read
    on the driver and broadcast, so each worker builds the tokenizer once.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_file)
    )
    end_token = np.array([end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    schema = StructType.fromDDL(
        "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = Encoder(*broadcast_tokenizer.value)
        for batch in _split_batches_by_size(batches):
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = text_ids + end_token
                split_points = [
                    0,
                    *reversed(range(len(ids) // id_size, 0, -max_tokens)),
                ]
                for piece, (start, stop) in enumerate(pairwise(split_points)):
                    yield doc_id, piece, start, stop - start, ids[
                        start * id_size : stop * id_size
                    ]
            release_memory()

    texts = documents.select("doc_id", to_utf8(make_valid_utf8("text")).alias("text"))
    return texts.mapInArrow(
        lambda batches: to_record_batches(tokenize(batches), to_arrow_schema(schema)),
        schema,
    )


def _split_batches_by_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_ids = (
            pc.binary_length(batch["text"]).to_numpy().cumsum() // _BYTES_PER_BATCH
        )
        _, starts, sizes = np.unique(group_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if not a plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    return np.bincount(
        list(model["vocab"].values()), list(map(len, model["vocab"]))
    ).astype(int)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines followed by a visible character in the same text."""
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_visible = np.arange(256) > ord(" ")
    is_visible[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    mask = np.zeros(len(data) + 1, bool)
    mask[spaces] = is_visible[data[1:][spaces]]
    mask[offsets - 1] = False
    return mask


def _find_periods_after_letters(data: np.ndarray) -> np.ndarray:
    prev_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return (
        prev_indices[
            (data[prev_indices] >= ord("a")) & (data[prev_indices] <= ord("z"))
        ]
        + 1
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's bytes and offsets: the start of each value, plus the final end."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
