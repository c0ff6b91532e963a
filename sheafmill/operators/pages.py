"""Transform (source, page_no, text) rows, which may contain duplicates from retried pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    posexplode,
    repeat,
    size,
    sort_array,
    struct,
    substr,
)

from sheafmill.functions.splitter import DEFAULT_CHUNK_SIZE, ChunkSize
from sheafmill.functions.text import is_blank, sliding_windows
from sheafmill.functions.values import with_column_evaluated_once
from sheafmill.operators.documents import strip_and_drop_empty
from sheafmill.operators.groups import BLOCK_BITS, with_offsets


def assemble_documents(pages: DataFrame) -> DataFrame:
    """Concatenate each file's pages with newlines into (source, page_count, text).

    Text is stripped and blank files are dropped. Retries are deduplicated before the shuffle, so a
    group holds only the text of its output row. Use `chunk_pages` for files too large for one row.
    """
    page = struct("page_no", coalesce("text", lit("")).alias("text"))
    files = pages.groupBy("source").agg(collect_set(page).alias("pages"))
    documents = strip_and_drop_empty(
        with_column_evaluated_once(files, "text", _concat_in_page_order("pages", "\n"))
    )
    return documents.select(
        "source", size("pages").cast("bigint").alias("page_count"), "text"
    )


def compute_page_coverage(pages: DataFrame) -> DataFrame:
    """Count read, missing and blank pages, and duplicate rows, for each file."""
    page_stats = pages.groupBy("source", "page_no").agg(
        count("*").alias("reads"), bool_and(is_blank("text")).alias("textless")
    )
    expected_count = greatest(F.max("page_no"), lit(0))
    return page_stats.groupBy("source").agg(
        count("*").alias("pages_read"),
        F.max("page_no").alias("last_page"),
        (expected_count - count_if(col("page_no") >= 1)).alias("missing_pages"),
        F.sum(col("reads") - 1).alias("repeated_rows"),
        count_if("textless").alias("textless_pages"),
    )


def chunk_pages(
    pages: DataFrame,
    chunk_size: ChunkSize = DEFAULT_CHUNK_SIZE,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Split each file's newline-joined pages into fixed-size chunks with their page ranges.

    Returns (source, chunk_id, first_page, last_page, text); a separator belongs to the preceding
    page. Files are never assembled in full: each page is split by its offset into fragments for
    the chunks it overlaps, and the fragments are then concatenated per chunk.
    """
    deduplicated = pages.fillna({"text": ""}).dropDuplicates(["source", "page_no"])
    widths = pages.groupBy("source", "page_no").agg(
        (coalesce(F.max(length("text")), lit(0)) + 1).alias("width")
    )
    offsets = with_offsets(widths, ["source"], "page_no", col("width"), block_bits)
    fragments = _split_pages_by_window(
        deduplicated.join(offsets, ["source", "page_no"]), chunk_size
    )
    return fragments.groupBy("source", "chunk_id").agg(
        F.min("page_no").alias("first_page"),
        F.max("page_no").alias("last_page"),
        _concat_in_page_order(collect_list(struct("page_no", "text")), "").alias(
            "text"
        ),
    )


def _split_pages_by_window(
    pages_with_offsets: DataFrame, chunk_size: ChunkSize
) -> DataFrame:
    offset = col("offset")
    file_length = col("total_width") - 1
    page_end = least(offset + col("width"), file_length)
    text = left(concat("text", lit("\n")), (page_end - offset).cast("int"))

    first_id = greatest(
        lit(0), floor((offset - chunk_size.size) / chunk_size.stride) + 1
    )
    end_id = least(
        chunk_size.window_count(file_length), ceil(page_end / chunk_size.stride)
    )
    # Left-pad the page to align it with its first window. The padding is removed below.
    padding = (offset - first_id * chunk_size.stride).cast("int")
    padded = concat(repeat(lit(" "), padding), text)
    windows = sliding_windows(padded, chunk_size.size, chunk_size.stride)
    page_windows = F.slice(windows, 1, (end_id - first_id).cast("int"))

    remaining_padding = greatest(lit(0), padding - col("step") * chunk_size.stride)
    return (
        pages_with_offsets.filter(page_end > offset)
        .select("*", posexplode(page_windows).alias("step", "window"))
        .select(
            "source",
            "page_no",
            (first_id + col("step")).alias("chunk_id"),
            substr("window", remaining_padding + 1).alias("text"),
        )
    )


def _concat_in_page_order(parts: Column | str, separator: str) -> Column:
    return array_join(sort_array(parts)["text"], separator)
