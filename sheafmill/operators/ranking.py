"""Rank chunks for saved searches using BM25 (Robertson and Zaragoza, 2009)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    size,
)

from sheafmill.operators.chunks import KEY
from sheafmill.operators.groups import first_rows_per_key
from sheafmill.operators.skew import join_by_key
from sheafmill.session import interim_tables, materialize, materialize_with_stats

# Sentinel token added to every chunk to compute corpus statistics. Real tokens are never empty.
_ALL_CHUNKS_KEY = ""


def rank_chunks(
    chunks: DataFrame, terms: DataFrame, n: int = 20, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return (term_id, row_no, source, chunk_id, score) for each term's top `n` chunks.

    `chunks` must have one row per key. Tokens are lowercased runs of letters, marks and numbers,
    and each distinct token of a `keyword` counts once. Scores are compared to six decimals, with
    ties broken by key. Texts are scanned once, and only postings for query tokens are kept.
    """
    sentinel = array(lit(_ALL_CHUNKS_KEY))
    query_tokens = terms.select(
        "term_id", explode(array_distinct(_tokenize("keyword"))).alias("word")
    )
    with interim_tables(chunks.sparkSession) as store:
        index_tokens = terms.select(
            explode(concat(sentinel, _tokenize("keyword"))).alias("word")
        )
        vocabulary = materialize_with_stats(index_tokens.distinct(), store)
        occurrences = (
            chunks.select(*KEY, _tokenize("text").alias("words"))
            .withColumn("length", size("words"))
            .select(*KEY, "length", explode(concat(sentinel, "words")).alias("word"))
        )
        matched = join_by_key(
            occurrences, vocabulary.rows, ["word"], "semi", vocabulary.is_small
        )
        postings = store(
            matched.groupBy(*KEY, "length", "word").agg(count("*").alias("times"))
        )

        sentinel_postings = postings.filter(col("word") == _ALL_CHUNKS_KEY)
        chunk_count, mean_length = sentinel_postings.agg(
            count("*"), avg("length")
        ).first()
        idf = log1p((chunk_count - count("*") + 0.5) / (count("*") + 0.5)).alias(
            "rarity"
        )
        weights = materialize_with_stats(
            query_tokens.join(postings.groupBy("word").agg(idf), "word"), store
        )

        tf = col("times")
        length_norm = k1 * (1 - b + b * col("length") / (mean_length or 1))
        scores = (
            join_by_key(postings, weights.rows, ["word"], is_small=weights.is_small)
            .groupBy("term_id", *KEY)
            .agg(
                F.sum(col("rarity") * (k1 + 1) * tf / (tf + length_norm)).alias("score")
            )
        )
        top_chunks = first_rows_per_key(
            scores, ["term_id"], [F.round("score", 6).desc(), *KEY], n
        )
        return materialize(top_chunks.select("term_id", "row_no", *KEY, "score"))


def _tokenize(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
