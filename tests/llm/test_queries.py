"""Tests for the predefined queries, run against the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from sheafmill.llm import queries
from sheafmill.llm.packing import pack
from sheafmill.llm.sharding import assign_shards
from sheafmill.sources.inputs import input_path
from tests.llm.test_packing import (
    assert_contiguous_packing,
    load_reference_encoder,
    tokenizer_file,
)
from tests.llm.test_sharding import assert_balanced_contiguous_shards
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_rows_equal, data_dir, read_input_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] for row in read_input_rows(folder, "documents")}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.repeated_span_removal, queries.KEPT_WORDS_SQL, id="spans"),
        pytest.param(queries.url_verdicts, queries.URL_VERDICTS_SQL, id="urls"),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(folder, name)}'"
            )
        expected = pa.table(connection.sql(sql))
    actual = query(spark, folder).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def test_source_mix_approximates_total_word_count_and_source_targets(spark):
    folder = data_dir("sf0.01")
    sampled_sizes = Counter()
    targets = {}
    sources = {
        row["doc_id"]: row["source"] for row in read_input_rows(folder, "documents")
    }
    rows = queries.source_mix(spark, folder).collect()
    for row in rows:
        sampled_sizes[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = row.target
    assert len(rows) == len(sources) and all(row.taken <= 3 * row.size for row in rows)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_shards_contain_every_document(spark, folder, texts):
    rows = queries.shard_places(spark, folder).collect()
    assert_balanced_contiguous_shards(rows, 8)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)


def test_shard_checksums_are_computed_from_sharded_text(
    spark, folder, texts, monkeypatch
):
    def assign_shards_and_append_suffix(*args, **kwargs):
        return assign_shards(*args, **kwargs).withColumn(
            "text", concat("text", lit("!"))
        )

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_append_suffix)
    suffixed = {doc_id: f"{text}!".encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in suffixed.items()
    ]
    assignments_df = queries.shard_places(spark, folder)
    assert_rows_equal(assignments_df.select("doc_id", "size", "text_crc32"), expected)


def test_fingerprints_are_unsigned_hex(spark, folder, texts):
    expected = [
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.simhash_duplicates(spark, folder).drop("component_id"), expected
    )


def test_embedding_queries_match_brute_force(spark, folder):
    rows = sorted(read_input_rows(folder, "embeddings"), key=lambda row: row["vec_id"])
    ids, vectors, labels = (
        np.array(column) for column in zip(*(row.values() for row in rows))
    )
    dot_products = vectors @ vectors.T
    norms = np.linalg.norm(vectors, axis=1)
    np.fill_diagonal(dot_products, -np.inf)
    link_counts = (
        (dot_products >= 0.98 * np.outer(norms, norms)) & (labels[:, None] == labels)
    ).sum(axis=1)
    clusters_df = queries.embedding_duplicates(spark, folder)
    assert_rows_equal(
        clusters_df.select("vec_id", "n_links"), zip(ids.tolist(), link_counts.tolist())
    )

    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[i], vec_id)
        for i in query_indices
        for vec_id in ids[np.argsort(-dot_products[i])[:20]]
    }
    actual = set(
        queries.nearest_embeddings(spark, folder).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_main_text_matches_article_content(spark):
    folder, expected = data_dir("sf0.01"), []
    for page in read_input_rows(folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            re.sub("<br?>", " ", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, folder), expected)


def test_packed_pieces_have_correct_token_ids_and_low_padding(spark, folder, texts):
    rows = queries.packed_pieces(spark, folder).collect()
    encode = load_reference_encoder(tokenizer_file())
    token_ids = {
        doc_id: np.array([*encode(text), 2], "<u4") for doc_id, text in texts.items()
    }
    total_tokens = sum(map(len, token_ids.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start :][: row.length]
        )
    assert sum(row.length for row in rows) == total_tokens
    assert assert_contiguous_packing(rows, 1024) <= 1.05 * total_tokens / 1024


def test_piece_checksums_are_computed_from_packed_ids(spark, folder, monkeypatch):
    def pack_and_repeat_ids(*args):
        return pack(*args).withColumn("ids", concat("ids", "ids"))

    monkeypatch.setattr(queries, "pack", pack_and_repeat_ids)
    pieces = queries.token_pieces(
        queries.read_table(spark, folder, "documents")
    ).collect()
    expected = [(row.doc_id, 2 * row.length, zlib.crc32(2 * row.ids)) for row in pieces]
    packed_df = queries.packed_pieces(spark, folder)
    assert_rows_equal(packed_df.select("doc_id", "length", "ids_crc32"), expected)


def test_identifies_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    langs = {row["doc_id"]: row["lang"] for row in read_input_rows(folder, "documents")}
    rows = queries.document_languages(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert np.mean([row.rejected for row in rows]) <= 0.01
