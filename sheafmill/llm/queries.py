"""Queries that run each operator on a full table with production settings and summarize the result.

Every query takes `(spark, data_dir)`. Where equivalent SQL exists, it is defined next to the query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
)

from sheafmill.llm.embedding_dedup import cluster_embeddings
from sheafmill.llm.extraction import extract_main_text, fit_token_weights
from sheafmill.llm.language import identify_languages, train_language_model
from sheafmill.llm.mixing import MixBudget, plan_mix
from sheafmill.llm.neighbours import nearest_neighbours
from sheafmill.llm.packing import pack
from sheafmill.llm.sharding import assign_shards, add_row_numbers
from sheafmill.llm.simhash import simhash_groups
from sheafmill.llm.substrings import remove_repeated_spans
from sheafmill.llm.tokens import ID_TYPE, tokenize_into_pieces
from sheafmill.llm.url_filter import apply_url_rules
from sheafmill.llm.words import to_utf8, word_count, split_words
from sheafmill.session import materialize
from sheafmill.sources.inputs import input_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = MixBudget(share=1.0, max_copies=3)
SHARDS = 8
MIN_COSINE = 0.98
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_WORDS = 35
QUERY_EVERY, NEIGHBOURS = 20, 20
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

URL_RULES_SQL = """
SELECT * FROM (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                      ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
AS rules (host, path, verdict)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `pages` table without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def rotating_weights(documents: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct()
    numbered, _ = add_row_numbers(sources, [asc_nulls_last("source")])
    weight = lit(list(SOURCE_WEIGHTS))[col("row_no") % len(SOURCE_WEIGHTS)]
    return numbered.select("source", weight.alias("weight"))


def is_held_out() -> Column:
    """Return whether a document is in the 25% held out from language model training."""
    return (crc32(to_utf8(col("doc_id").cast("string"))) % 4 == 2).alias("held_out")


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks with token `ids` and their checksum.

    `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = tokenize_into_pieces(documents, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document under round-robin source weights."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = plan_mix(doc_sizes, rotating_weights(doc_sizes), MIX_BUDGET)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts and report each one's assignment."""
    documents = read_table(spark, data_dir, "documents")
    size = F.length(to_utf8("text")).cast("bigint") + 1
    checksum = crc32(to_utf8("text"))
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(documents, SHARDS, order=["doc_id", size, checksum])
    digests = size.alias("size"), checksum.alias("text_crc32")
    return sharded.select(
        "doc_id", *digests, strategy, "shard", "slot", grown_shard, "row_no"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and flag one per cluster to keep."""
    clusters = cluster_embeddings(read_table(spark, data_dir, "embeddings"), MIN_COSINE)
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all long repeated spans; report word counts and a hash of each cleaned document."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    return cleaned.select(
        "doc_id", "n_removed", split_words("text").alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


KEPT_WORDS_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS width
    FROM words WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {MIN_REPEAT_WORDS - 1} FOLLOWING)
), starts AS (
    SELECT *, width = {MIN_REPEAT_WORDS} AND count(*) OVER (PARTITION BY run) > 1 AS repeats
    FROM windows
), judged AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS {MIN_REPEAT_WORDS - 1} PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark up their article."""
    pages = read_table(spark, data_dir, "pages")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    extracted = extract_main_text(pages, fit_token_weights(pages))
    return extracted.select("page_id", "url", "text", n_chars)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours, by inner product, of every 20th one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(queries, embeddings, NEIGHBOURS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and report each chunk's sequence and offset."""
    chunks = token_pieces(read_table(spark, data_dir, "documents"))
    length = (F.length("ids") / ID_TYPE.itemsize).cast("bigint")
    packed = pack(chunks, SEQUENCE_TOKENS)
    return packed.withColumns({"length": length, "ids_crc32": crc32("ids")}).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out set."""
    documents = read_table(spark, data_dir, "documents")
    predicted = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out()))
    )
    return predicted.select("doc_id", is_held_out(), "lang_pred", "score", "rejected")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, defaulting to allow."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules AS ({URL_RULES_SQL}), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM places p LEFT JOIN rules r
  ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
