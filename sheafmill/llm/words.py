"""Whitespace word splitting for the operators, consistent with Python's `bytes.split()`."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

# In Java regexes, \s matches the space character and U+0009 to U+000D.
WORD = r"\S+"


def split_words(text: Column | str) -> Column:
    """Split text into an array of words; null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text; null yields 0."""
    return size(split_words(text)).cast("bigint")


def to_utf8(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes; null yields empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the text."""
    codes = np.frombuffer(b" %b " % text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]
