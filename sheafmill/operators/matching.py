"""Match texts against many keywords at once without a cross join."""

from collections import defaultdict
from collections.abc import Callable
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    col,
    concat,
    contains,
    explode,
    left,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    unhex,
)

from sheafmill.operators.skew import join_by_key

Matcher = Callable[[DataFrame], DataFrame]

# Maximum total keyword length to broadcast, which gives an automaton of about 50 MB.
MAX_BROADCAST_CHARACTERS = 1_000_000

# A keyword's join key is its longest prefix with one of these lengths.
_PREFIX_LENGTHS = (1, 2, 4, 8)


def build_term_matcher(terms: DataFrame) -> Matcher:
    """Build a matcher from (term_id, keyword) rows.

    The matcher takes a DataFrame with a `text` column and returns one row per matching term, with
    `term_id` added. Keywords match as case-insensitive literal substrings; null and empty keywords
    never match. Small keyword lists are broadcast as an Aho-Corasick automaton that scans each
    text once without a shuffle. Other lists fall back to a join with the same result.
    """
    # Lowercase only in Spark, because Spark and Python use different Unicode versions.
    keyword = lower("keyword").alias("keyword")
    valid_terms = terms.filter(col("keyword") != "").select("term_id", keyword)
    total_length = valid_terms.select(F.sum(F.length("keyword"))).first()[0]
    if total_length and total_length <= MAX_BROADCAST_CHARACTERS:
        return _build_automaton_matcher(terms.sparkSession, valid_terms.collect())
    return partial(_match_by_join, valid_terms.withColumnRenamed("keyword", "_keyword"))


def _build_automaton_matcher(spark: SparkSession, terms: list[Row]) -> Matcher:
    ids_by_keyword = defaultdict(list)
    for term in terms:
        ids_by_keyword[term.keyword].append(term.term_id)
    automaton = ahocorasick.Automaton()
    for keyword, ids in ids_by_keyword.items():
        automaton.add_word(keyword, ids)
    automaton.make_automaton()
    broadcast_automaton = spark.sparkContext.broadcast(automaton)

    @arrow_udf("array<bigint>")
    def find_term_ids(texts: pa.Array) -> pa.Array:
        scan = broadcast_automaton.value.iter
        matches_per_text = (scan(text) if text else () for text in texts.to_pylist())
        term_ids = [
            list({term_id for _, ids in matches for term_id in ids})
            for matches in matches_per_text
        ]
        return pa.array(term_ids, pa.list_(pa.int64()))

    return lambda rows: rows.withColumn(
        "term_id", explode(find_term_ids(lower("text")))
    )


def _match_by_join(terms: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each text's character n-grams to keyword prefixes, then verify the full keyword."""
    prefix_length = array_max(
        F.filter(
            lit(list(_PREFIX_LENGTHS)), lambda length: length <= F.length("_keyword")
        )
    )
    term_prefixes = terms.withColumn("_anchor", left("_keyword", prefix_length))

    hashed_rows = rows.withColumn("_text_id", unhex(sha2("text", 256)))
    ngrams = (
        regexp_extract_all(lower("text"), lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in _PREFIX_LENGTHS
    )
    text_ngrams = (
        hashed_rows.select("_text_id", "text")
        .dropDuplicates(["_text_id"])
        .select("_text_id", explode(array_distinct(concat(*ngrams))).alias("_anchor"))
    )
    # Common letters occur in nearly every text, so the join keys are skewed.
    candidates = join_by_key(text_ngrams, term_prefixes, ["_anchor"])
    return (
        join_by_key(hashed_rows, candidates, ["_text_id"])
        .filter(contains(lower("text"), "_keyword"))
        .select(*rows.columns, "term_id")
    )
