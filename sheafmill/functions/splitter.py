"""Recursive text splitting into overlapping chunks."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, ceil, greatest, lit

# Separators in priority order: paragraphs, lines, words. The fallback is to split by character.
SEPARATORS = ("\n\n", "\n", " ")


@dataclass(frozen=True)
class ChunkSize:
    """Maximum chunk length and maximum overlap with the previous chunk, in characters."""

    size: int = 500
    overlap: int = 80

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(f"Overlap must be at least 0 and below the size: {self}")

    @property
    def stride(self) -> int:
        return self.size - self.overlap

    def window_count(self, length: Column) -> Column:
        """Return the number of fixed-size windows covering a non-empty text of this length."""
        return greatest(lit(1), ceil((length - self.overlap) / self.stride))


DEFAULT_CHUNK_SIZE = ChunkSize()


def recursive_chunks(
    text: Column | str, limits: ChunkSize = DEFAULT_CHUNK_SIZE
) -> Column:
    """Split text into an array of chunks using `split_text`; null text yields an empty array.

    Uses a UDF because each chunk's start depends on the previous chunk's end, which Spark's
    built-in functions cannot express.
    """

    @arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        chunks = [split_text(text.as_py() or "", limits) for text in texts]
        return pa.array(chunks, pa.list_(pa.string()))

    return split_texts(text)


def recursive_chunk_lengths(
    text: Column | str, limits: ChunkSize = DEFAULT_CHUNK_SIZE
) -> Column:
    """Return the lengths of `recursive_chunks` without serializing the chunks back to the JVM."""

    @arrow_udf("array<int>")
    def compute_chunk_lengths(texts: pa.Array) -> pa.Array:
        lengths = [
            list(map(len, split_text(text.as_py() or "", limits))) for text in texts
        ]
        return pa.array(lengths, pa.list_(pa.int32()))

    return compute_chunk_lengths(text)


def split_text(text: str, limits: ChunkSize = DEFAULT_CHUNK_SIZE) -> list[str]:
    """Split text on its highest-priority separator and greedily merge the splits into chunks.

    Each separator is kept at the start of the following split. A chunk begins with as many splits
    from the previous chunk as fit in the overlap while leaving room for a new split. Oversized
    splits are chunked recursively with the remaining separators. Chunks are stripped, and only
    whitespace is discarded.
    """
    chunks = map(str.strip, _split_and_merge(text.strip(), SEPARATORS, limits))
    return [chunk for chunk in chunks if chunk]


def _split_and_merge(
    text: str, separators: Sequence[str], limits: ChunkSize
) -> Iterator[str]:
    offsets, remaining_separators = _find_split_offsets(text, separators)
    start = index = 0
    while index < len(offsets) - 1:
        split_start = offsets[index]
        split_end = offsets[index + 1]
        if split_end - split_start > limits.size:
            yield from _split_and_merge(
                text[split_start:split_end], remaining_separators, limits
            )
            start, index = split_end, index + 1
        else:
            min_start = max(
                start, split_start - limits.overlap, split_end - limits.size
            )
            start = offsets[bisect_left(offsets, min_start)]
            index = bisect_right(offsets, start + limits.size) - 1
            yield text[start : offsets[index]]


def _find_split_offsets(
    text: str, separators: Sequence[str]
) -> tuple[Sequence[int], Sequence[str]]:
    """Return the split boundary offsets and the remaining lower-priority separators."""
    for index, separator in enumerate(separators):
        if separator in text:
            first, *rest = text.split(separator)
            separator_length = len(separator)
            ends = accumulate(
                [len(part) + separator_length for part in rest], initial=len(first)
            )
            return [0, *ends] if first else list(ends), separators[index + 1 :]
    return range(len(text) + 1), ()
