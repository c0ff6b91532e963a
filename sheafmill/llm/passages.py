"""Find candidate duplicate segments in a corpus and extract one copy of each repeated passage.

A window is a fixed-length sequence of words, identified by its first word's position. A segment is
the text of consecutive windows. DataFrames store this text as bytes in a column named `words`.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    min_by,
    struct,
)
from pyspark.sql.types import StructType

from sheafmill.llm.rows import map_rows, release_memory, slices
from sheafmill.llm.words import word_bounds
from sheafmill.operators.skew import join_by_key
from sheafmill.session import Materializer

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
_MAX_PASSAGE_WINDOWS = 4096


def find_candidate_segments(
    texts: DataFrame, width: int, store: Materializer
) -> DataFrame:
    """Split (*keys, words) rows into segments, with their `start`, covering all repeated windows.

    Identical windows have the same anchor, so a window whose anchor occurs only once is pruned.
    """
    keys = texts.drop("words").columns
    runs = store(compute_anchor_runs(texts, width))
    is_shared = ((count("*") > 1) | bool_or("recurs")).alias("is_shared")
    shared_anchors = store(
        runs.groupBy("anchor").agg(is_shared).filter("is_shared").select("anchor")
    )
    ranges = store(
        collect_ranges(join_by_key(runs, shared_anchors, ["anchor"], "semi"), keys)
    )

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text, starts, ends in rows:
            words = text.split()
            for start, end in merge_ranges(starts, ends):
                yield *key, start, windows_text(words, start, end, width)

    candidates = join_by_key(texts, ranges, keys).select(*keys, "words", "start", "end")
    return map_rows(
        candidates,
        extract_segments,
        f"{runs.select(keys).schema.toDDL()}, start int, words binary",
    )


def find_repeated_passages(segments: DataFrame, width: int) -> DataFrame:
    """Return (words, copies) for passages that contain only repeated windows, each exactly once.

    `segments` has columns (number, words, copies), where `number` is unique. Windows are compared
    by 128-bit hash. A passage's `copies` is the occurrence count of its most frequent window.
    """

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, positions, counts in rows:
            words = text.split()
            copies = np.bincount(positions, counts)
            for start, end in find_consecutive_runs(positions):
                for lo in range(start, end, _MAX_PASSAGE_WINDOWS):
                    hi = min(end, lo + _MAX_PASSAGE_WINDOWS)
                    yield windows_text(words, lo, hi, width), int(copies[lo:hi].max())

    first_occurrences = (
        hash_windows(segments.select("number", "copies", "words"), width)
        .groupBy("high", "low")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("number").alias("number"),
            min_by("start", "number").alias("start"),
        )
        .filter(col("copies") > 1)
        .groupBy("number")
        .agg(collect_list(struct("start", "copies")).alias("own"))
    )
    matched = segments.join(first_occurrences, "number").select(
        "words", "own.start", "own.copies"
    )
    return map_rows(matched, extract_passages, "words binary, copies bigint")


def compute_anchor_runs(df: DataFrame, width: int) -> DataFrame:
    """Replace `words` with each `anchor` and the `start` and `end` of the windows that share it.

    A window's anchor is its minimum n-gram hash, where n is a third of the window width (winnowing:
    Schleimer, Wilkerson and Aiken, SIGMOD 2003). Adjacent windows usually share an anchor, so each
    text has few. Periodic text also collapses to a single row, with `recurs` set to true.
    """
    ngram_size = -(-width // 3)

    def find_anchors(
        text: bytes, starts: np.ndarray, ends: np.ndarray, positions: np.ndarray
    ) -> tuple:
        hashes = _ngram_hashes(_hash_words(text, starts, ends), ngram_size)
        rolling_min = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(width - ngram_size + 1):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        anchor_idx = np.where(
            positions >= 0, (rolling_min & _POSITION_MASK).view(np.int64), -1
        )
        boundaries = np.flatnonzero(np.diff(anchor_idx, prepend=-2, append=-2))
        is_valid = positions[boundaries[:-1]] >= 0
        first = boundaries[:-1][is_valid]
        last = boundaries[1:][is_valid] - 1
        anchors = hashes[anchor_idx[first]].view(np.int64)
        run_starts = np.flatnonzero(
            (anchors != np.roll(anchors, 1)) | (positions[first] == 0)
        )
        run_lengths = np.diff(run_starts, append=len(first))
        first = first[run_starts]
        last = last[run_starts + run_lengths - 1]
        return (
            first,
            anchors[run_starts],
            positions[first],
            positions[last] + 1,
            run_lengths > 1,
        )

    return _map_windows(
        df, width, find_anchors, "anchor bigint, start int, end int, recurs boolean"
    )


def hash_windows(df: DataFrame, width: int) -> DataFrame:
    """Replace `words` with each window's `start` and 128-bit hash, split into `high` and `low`."""

    def compute_hashes(
        text: bytes, _starts: np.ndarray, _ends: np.ndarray, positions: np.ndarray
    ) -> tuple:
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, text.split())), "<u8"
        )
        valid_idx = np.flatnonzero(positions >= 0)
        halves = (
            _ngram_hashes(digests[half::2], width)[valid_idx].view(np.int64)
            for half in (0, 1)
        )
        return valid_idx, positions[valid_idx], *halves

    return _map_windows(df, width, compute_hashes, "start int, high bigint, low bigint")


def collect_ranges(
    ranges: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Collect each key's distinct ranges into parallel arrays `start`, `end` and `extra_cols`."""
    fields = ["start", "end", *extra_cols]
    collected = ranges.groupBy(*keys).agg(collect_set(struct(*fields)).alias("own"))
    return collected.select(*keys, *(f"own.{name}" for name in fields))


def windows_text(words: Sequence[bytes], start: int, end: int, width: int) -> bytes:
    """Return the text covered by the windows from `start` to `end` (exclusive)."""
    return b" ".join(words[start : end + width - 1])


def find_consecutive_runs(positions: np.ndarray) -> list[tuple[int, int]]:
    """Return the half-open (start, end) range of each run of consecutive positions."""
    return merge_ranges(positions, positions + 1)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges into disjoint (start, end) pairs."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = starts[1:] > ends[:-1]
    merged_starts = starts[:1].tolist() + starts[1:][is_gap].tolist()
    return list(zip(merged_starts, ends[:-1][is_gap].tolist() + ends[-1:].tolist()))


def _map_windows(
    df: DataFrame, width: int, func: Callable, output_ddl: str
) -> DataFrame:
    """Replace `words` with the columns in `output_ddl`, computed by `func` on batches of texts.

    `func` receives the concatenated texts, the word boundaries, and each window's position within
    its text (-1 if it crosses into the next). It returns the selected window indices, followed by
    the output columns.
    """
    schema = StructType(
        [*df.drop("words").schema.toNullable(), *StructType.fromDDL(output_ddl)]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["words"].to_pylist()
            starts, ends = word_bounds(joined := b" ".join(texts))
            if (num_windows := len(starts) - width + 1) > 0:
                offsets = starts.searchsorted(
                    np.cumsum([0, *(len(text) + 1 for text in texts)])
                )
                text_idx = np.arange(len(texts)).repeat(np.diff(offsets))
                positions = (
                    np.arange(num_windows) - offsets[text_idx[:num_windows]]
                ).astype(np.int32)
                positions[text_idx[:num_windows] != text_idx[width - 1 :]] = -1
                window_idx, *output_cols = func(joined, starts, ends, positions)
                keys = batch.drop_columns("words").take(text_idx[window_idx])
                yield pa.record_batch([*keys.columns, *output_cols], names=schema.names)
        release_memory()

    return df.mapInArrow(process_batches, schema)


def _hash_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word's length and first and last eight bytes; collisions only affect speed."""
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(7), strides=(1,))
    sizes = (ends - starts).astype(np.uint64)
    mask = ~np.uint64(0) >> (64 - 8 * np.minimum(sizes, 8))
    head = uint64_view[starts] & mask
    tail = uint64_view[np.maximum(starts, ends - 8)] & mask
    return (head * _HASH_MULTIPLIER + tail + sizes) * _HASH_MULTIPLIER


def _ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into the hashes of all `width`-word n-grams by repeated doubling."""
    for step in _doubling_steps(width):
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one item to `width`, at most doubling each time."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step
