"""Queries that register a catalog function and call it by name."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheafmill.functions.catalog import COUNT_WORDS, PythonFunction
from sheafmill.operators.tool_calls import apply_calls
from sheafmill.sources.inputs import read_input
from sheafmill.sources.names import unique_name


def register_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register count_words, replacing an outdated definition, and call it on every document."""
    replace(COUNT_WORDS, body="-1").register(spark)
    COUNT_WORDS.register(spark)
    texts = read_input(spark, data_dir, "pdf_texts")
    return texts.select("source", COUNT_WORDS.call(text="text").alias("word_count"))


_WORD_COUNT = r"len(regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+'))::INT"

DOCUMENT_WORD_COUNTS_SQL = f"SELECT source, {_WORD_COUNT} AS word_count FROM pdf_texts"


def apply_function_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logged count_words calls; invalid calls report a reason without failing the rest."""
    COUNT_WORDS.register(spark)
    call_results = apply_calls(read_input(spark, data_dir, "tool_calls"), [COUNT_WORDS])
    return call_results.select("call_id", "outcome", col("result").alias("word_count"))


CALL_OUTCOMES_SQL = f"""
WITH judged AS (
    SELECT call_id, j ->> '$.text' AS text, CASE
        WHEN lower(coalesce(function_name, ''))
            NOT IN ('count_words', 'demo.count_words', 'spark_catalog.demo.count_words')
            THEN 'unknown_function'
        WHEN json_keys(j) = ['text'] AND json_type(j, '$.text') = 'VARCHAR' THEN 'ok'
        ELSE 'bad_arguments' END AS outcome
    FROM (SELECT *, CASE WHEN json_valid(arguments) THEN arguments END AS j FROM tool_calls)
)
SELECT call_id, outcome, CASE WHEN outcome = 'ok' THEN {_WORD_COUNT} END AS word_count FROM judged
"""


def schema_scoped_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call, replace and drop same-named Python functions in two schemas independently."""

    def count_words(text: str) -> int:
        """The number of runs of characters other than white space."""
        return len(text.split())

    word_udf, piece_udf = (
        replace(
            PythonFunction.of(count_words, schema=unique_name(label)), returns="int"
        )
        for label in ("words", "pieces")
    )
    piece_udf = replace(
        piece_udf,
        description="The number of pieces between runs of ASCII white space.",
        body=lambda text: len(re.findall(r"\s+", text, re.ASCII)) + 1,
    )
    for function in (word_udf, replace(piece_udf, body=lambda text: -1), piece_udf):
        function.register(spark)
    count_columns = {
        "word_count": word_udf.call(text="text"),
        "piece_count": piece_udf.call(text="text"),
    }
    counts_df = read_input(spark, data_dir, "pdf_texts").withColumns(count_columns)
    piece_udf.drop(spark)
    return counts_df.select(
        "source", *count_columns, word_udf.call(text="text").alias("count_after_drop")
    )


COUNTS_PER_SCHEMA_SQL = rf"""
SELECT source, {_WORD_COUNT} AS word_count,
    len(regexp_extract_all(text, '[ \t-\r]+'))::INT + 1 AS piece_count,
    word_count AS count_after_drop
FROM pdf_texts
"""
