"""Analyse the sequence of chunks within each document: gaps, overlaps and offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    instr,
    lag,
    least,
    lit,
    nvl,
    right,
    sequence,
    shiftleft,
    size,
    sort_array,
    substring,
    try_add,
    when,
)

from sheafmill.functions.splitter import DEFAULT_CHUNK_SIZE
from sheafmill.operators.chunks import has_key
from sheafmill.operators.groups import BLOCK_BITS, block_of, with_offsets

DOCUMENT_KEYS = ["source", "load_no"]
POSITION_KEYS = [*DOCUMENT_KEYS, "chunk_id"]
_RUN_BITS = 4
_PREFIX_LENGTH = 6


def id_gaps(chunks: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Find the ranges of missing chunk ids between 0 and each source's maximum id.

    Returns (source, first_missing, last_missing, missing_count). Gaps within a block of ids are
    computed per block; gaps between blocks need only each block's minimum and maximum id.
    """
    blocks = (
        chunks.filter(col("source").isNotNull() & (col("chunk_id") >= 0))
        .groupBy("source", block_of("chunk_id", block_bits).alias("block"))
        .agg(sort_array(collect_set("chunk_id")).alias("ids"))
    )
    adjacent_ids = arrays_zip("ids", F.slice("ids", 2, size("ids")))
    within_blocks = blocks.select(
        "source", inline(adjacent_ids).alias("before", "after")
    )
    source_window = Window.partitionBy("source").orderBy("least")
    between_blocks = blocks.select(
        "source", array_min("ids").alias("least"), array_max("ids").alias("greatest")
    ).select("source", lag("greatest", default=-1).over(source_window), "least")

    prev_id, next_id = col("before"), col("after")
    return (
        within_blocks.union(between_blocks)
        .filter(next_id - 1 > prev_id)
        .select(
            "source",
            (prev_id + 1).alias("first_missing"),
            (next_id - 1).alias("last_missing"),
            (next_id - 1 - prev_id).alias("missing_count"),
        )
    )


def with_neighbours(chunks: DataFrame) -> DataFrame:
    """Return (source, load_no, chunk_id, text_before, text, text_after) for every position.

    A document is one load of a source. Duplicate ids resolve to the maximum text, rows with a
    null key or text are dropped, and a neighbour is null if the adjacent id is missing. Each short
    run of ids, plus the id on either side, is aggregated into one row. This shuffles the text
    once, deduplicates before the shuffle, and avoids skew from large documents.
    """
    # `slot` is the index within a run; -1 and the run length hold neighbours from adjacent runs.
    run_slots = list(range(2**_RUN_BITS))
    padded_slots = [-1, *run_slots, len(run_slots)]
    slot = col("slot")
    texts = col("texts")
    run_start = shiftleft("run", _RUN_BITS)

    target_runs = (
        block_of(try_add("chunk_id", lit(delta)), _RUN_BITS) for delta in (-1, 0, 1)
    )
    max_text_per_slot = (
        F.max(when(slot == index, col("text"))) for index in padded_slots
    )
    runs = (
        chunks.filter(has_key() & col("text").isNotNull())
        .withColumn("run", explode(array_distinct(array(*target_runs))))
        .withColumn("slot", col("chunk_id") - run_start)
        .groupBy(*DOCUMENT_KEYS, "run")
        .agg(array(*max_text_per_slot).alias("texts"))
    )
    return (
        runs.withColumn("slot", explode(lit(run_slots)))
        .select(
            *DOCUMENT_KEYS,
            (run_start + slot).alias("chunk_id"),
            texts[slot].alias("text_before"),
            texts[slot + 1].alias("text"),
            texts[slot + 2].alias("text_after"),
        )
        .filter(col("text").isNotNull())
    )


def offsets(
    chunks: DataFrame,
    max_overlap: int = DEFAULT_CHUNK_SIZE.overlap,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Compute each chunk's start offset in its reassembled document.

    Returns (source, load_no, chunk_id, overlap_length, start_offset). The overlap is the longest
    prefix of the chunk that is also a suffix of the chunk with the preceding id.
    """
    overlap = col("overlap_length")
    overlaps = _with_overlap(with_neighbours(chunks), max_overlap)
    lengths = overlaps.select(*POSITION_KEYS, overlap, F.length("text").alias("length"))
    result = with_offsets(
        lengths, DOCUMENT_KEYS, "chunk_id", col("length") - overlap, block_bits
    )
    return result.select(
        *POSITION_KEYS, overlap, (col("offset") - overlap).alias("start_offset")
    )


def _with_overlap(neighbours: DataFrame, max_overlap: int) -> DataFrame:
    text, tail, prefix_pos, max_length = map(
        col, ("text", "tail", "opening_at", "longest")
    )

    def is_overlap(length: Column) -> Column:
        return text.startswith(right(tail, length))

    # No overlap starts before the first match of the text's prefix in the tail; most start there.
    bound = when(prefix_pos > 0, F.length(tail) - prefix_pos + 1).otherwise(
        _PREFIX_LENGTH - 1
    )
    fallback = array_max(F.filter(sequence(lit(0), max_length), is_overlap))
    return (
        neighbours.withColumn(
            "tail", right(nvl("text_before", lit("")), lit(max_overlap))
        )
        .withColumn("opening_at", instr(tail, substring(text, 1, _PREFIX_LENGTH)))
        .withColumn("longest", least(bound, F.length(tail)))
        .withColumn(
            "overlap_length",
            when(is_overlap(max_length), max_length).otherwise(fallback),
        )
    )
