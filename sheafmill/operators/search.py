"""Literal, case-insensitive keyword search over chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, lower

from sheafmill.functions.text import contains_keyword, preview
from sheafmill.operators.chunks import KEY, has_key, filter_by_min_length
from sheafmill.operators.groups import first_rows_per_key
from sheafmill.operators.matching import build_term_matcher
from sheafmill.operators.sequences import with_neighbours

HIT_PREVIEW_LENGTH = 160


def search(retrieval_chunks: DataFrame, keyword: str) -> DataFrame:
    """Return (chunk_key, source, chunk_id, preview) for the chunks that contain the keyword."""
    hits = retrieval_chunks.filter(contains_keyword("search_text", keyword))
    return hits.select("chunk_key", *KEY, preview("text", HIT_PREVIEW_LENGTH))


def find_hits_with_context(chunks: DataFrame, keyword: str) -> DataFrame:
    """Return each hit with the previous and next chunk's text, ignoring too-short chunks."""
    return with_neighbours(filter_by_min_length(chunks)).filter(
        contains_keyword(lower("text"), keyword)
    )


def count_term_hits(chunks: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the counts of matching chunks and distinct sources to each (term_id, keyword)."""
    hits = build_term_matcher(terms)(
        filter_by_min_length(chunks).select("source", "text")
    )
    counts = (
        hits.groupBy("term_id", "source")
        .count()
        .groupBy("term_id")
        .agg(F.sum("count").alias("chunk_count"), count("source").alias("source_count"))
    )
    return terms.join(counts, "term_id", "left").fillna(
        0, ["chunk_count", "source_count"]
    )


def rank_sources_per_term(chunks: DataFrame, terms: DataFrame, n: int = 5) -> DataFrame:
    """Rank the top `n` sources per term by number of distinct matching chunks."""
    hits = build_term_matcher(terms)(
        filter_by_min_length(chunks).filter(has_key()).select(*KEY, "text")
    )
    counts = hits.groupBy("term_id", "source").agg(
        count_distinct("chunk_id").alias("chunk_count"),
        F.min("chunk_id").alias("first_chunk_id"),
    )
    ranked = first_rows_per_key(counts, ["term_id"], [desc("chunk_count"), "source"], n)
    return ranked.select("term_id", "row_no", "source", "chunk_count", "first_chunk_id")
