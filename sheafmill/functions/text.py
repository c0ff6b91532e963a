"""Text column expressions. Lengths are in Unicode code points; nulls propagate unless noted."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rlike,
    substring,
    translate,
)

# Unicode White_Space plus the separators U+001C to U+001F, matching Python's str.split().
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Regex for any non-whitespace character. Characters are listed individually because Java looks
# them up in a single bitmap but tests ranges sequentially, which is ten times slower.
WORD_CHARACTER = r"[^\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; Spark's `trim` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return ~coalesce(rlike(text, lit(WORD_CHARACTER)), lit(False))


def count_words(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(f"{WORD_CHARACTER}+"))


def count_split_parts(text: Column | str) -> Column:
    """Count the parts between runs of ASCII whitespace, including empty parts at either end."""
    return regexp_count(text, lit(r"\s+")) + 1


def preview(text: Column | str, length: int) -> Column:
    """Return the first `length` characters of the text for display."""
    return substring(text, 1, length).alias("preview")


def contains_keyword(search_text: Column | str, keyword: str) -> Column:
    """Check whether already lowercased text contains the keyword as a literal substring.

    The keyword is lowercased before matching.
    """
    return contains(search_text, lower(lit(keyword)))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only ASCII letters, matching how identifiers are compared."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sliding_windows(text: Column | str, size: int, stride: int) -> Column:
    """Return an array of windows of up to `size` characters, starting every `stride` characters.

    A single regex scans the text in one pass. Calling `substring` per window would rescan from the
    start each time, which is quadratic in the text length.
    """
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{1,{size}}}+)).{{1,{stride}}}+"), 1)
