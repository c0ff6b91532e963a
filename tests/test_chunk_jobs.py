import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, zip_longest

import pytest
from pyspark.sql.functions import lit, nullif

from sheafmill.jobs import chunks as jobs
from sheafmill.jobs.periods import merge_status_changes
from sheafmill.jobs.upserts import upsert
from sheafmill.operators.chunks import filter_by_min_length, sample_per_source
from sheafmill.operators.matching import build_term_matcher
from sheafmill.operators.periods import build_status_periods
from sheafmill.operators.sequences import id_gaps, offsets, with_neighbours
from sheafmill.queries.chunks import CHUNK_OFFSETS_SQL, sample_chunks_for_review
from sheafmill.queries.quality import ID_GAPS_SQL
from sheafmill.queries.search import TERM_HITS_SQL
from sheafmill.sources.inputs import SCHEMAS, read_input
from tests.odd_tables import START
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    changed_partitions,
    files_by_partition,
    read_input_rows,
    get_physical_plan,
    run_sql,
)

CHUNKS_SCHEMA = SCHEMAS["pdf_chunks"]


@pytest.mark.parametrize(
    "operator, sql",
    [(id_gaps, ID_GAPS_SQL), (offsets, CHUNK_OFFSETS_SQL)],
    ids=["gaps", "offsets"],
)
def test_block_size_does_not_change_results(spark, odd_dir, operator, sql):
    chunks = read_input(spark, odd_dir, "pdf_chunks")
    assert_matches_sql(operator(chunks, block_bits=1), sql, odd_dir)


def test_min_and_max_chunk_ids_do_not_overflow(table):
    min_id, max_id = -(2**63), 2**63 - 1
    texts = {min_id: "x", max_id - 1: "y", max_id: "z"}
    chunks = table(
        CHUNKS_SCHEMA, *(("a", chunk_id, text, 1) for chunk_id, text in texts.items())
    )
    assert_rows_equal(id_gaps(chunks), [("a", 0, max_id - 2, max_id - 1)])
    actual = with_neighbours(chunks).select("text_before", "text", "text_after")
    assert_rows_equal(actual, [(None, "x", None), (None, "y", "z"), ("y", "z", None)])


def test_join_matcher_agrees_with_broadcast_matcher(spark, tables_dir, monkeypatch):
    monkeypatch.setattr("sheafmill.operators.matching.MAX_BROADCAST_CHARACTERS", 3)
    matcher = build_term_matcher(read_input(spark, tables_dir, "search_terms"))
    hits = matcher(filter_by_min_length(read_input(spark, tables_dir, "pdf_chunks")))
    expected = run_sql(TERM_HITS_SQL, tables_dir).drop_columns("preview")
    assert_rows_equal(hits.select(*expected.column_names), expected)
    assert "Python" not in get_physical_plan(
        hits
    ) and "NestedLoop" not in get_physical_plan(hits)


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_both_matchers_use_spark_case_conversion(table, monkeypatch, max_broadcast):
    monkeypatch.setattr(
        "sheafmill.operators.matching.MAX_BROADCAST_CHARACTERS", max_broadcast
    )
    matcher = build_term_matcher(
        table(SCHEMAS["search_terms"], (1, "\u0264"), (2, "\ua7cb"))
    )
    hits = matcher(table("text string", ("a \ua7cb",), ("a \u0264",)))
    assert_rows_equal(hits.select("term_id"), [(1,), (2,)] * 2)


def test_null_and_empty_keywords_match_nothing(table):
    matcher = build_term_matcher(table(SCHEMAS["search_terms"], (1, None), (2, "")))
    assert matcher(table("text string", ("",), ("a",))).isEmpty()


def test_reloaded_file_replaces_its_chunks_and_replay_is_noop(warehouse, table):
    first_batch = table(
        CHUNKS_SCHEMA,
        ("a", 0, "x", 1),
        ("a", 1, "y", 1),
        ("b", 0, "z", 1),
        (None, 0, "?", 1),
    )
    for batch in (
        first_batch,
        table(CHUNKS_SCHEMA, ("a", 0, "new", 2), (None, 0, "!", 2)),
        first_batch,
    ):
        jobs.merge_chunk_batch(warehouse, batch, "chunks")
    assert_rows_equal(warehouse.read("chunks"), [("a", 0, "new", 2), ("b", 0, "z", 1)])
    assert_rows_equal(
        warehouse.read("chunks_unsourced"), [(None, 0, "?", 1), (None, 0, "!", 2)]
    )
    assert warehouse.history("chunks").count() == 2


def test_reload_rewrites_only_affected_partitions(warehouse, table):
    jobs.merge_chunk_batch(
        warehouse, table(CHUNKS_SCHEMA, ("a", 0, "x", 1), ("b", 0, "y", 2)), "chunks"
    )
    before = files_by_partition(warehouse, "chunks")
    jobs.merge_chunk_batch(
        warehouse, table(CHUNKS_SCHEMA, ("b", 0, "new", 3)), "chunks"
    )
    assert changed_partitions(before, files_by_partition(warehouse, "chunks")) == [
        "2",
        "3",
    ]
    assert_rows_equal(warehouse.read("chunks"), [("a", 0, "x", 1), ("b", 0, "new", 3)])


def test_upsert_rewrites_only_affected_partitions_and_replay_is_noop(warehouse, table):
    def upsert_rows(*rows):
        return upsert(
            warehouse, table("id int, at int", *rows), "current", ["id"], ["at"], "at"
        )

    upsert_rows((1, 1), (2, 2), (3, 2), (4, None))
    before = files_by_partition(warehouse, "current")
    upsert_rows((1, 0), (2, 3), (5, 3))
    assert upsert_rows((1, 1), (2, 2), (2, 3)) is None
    assert changed_partitions(before, files_by_partition(warehouse, "current")) == [
        "2",
        "3",
    ]
    upsert_rows((4, 1))
    assert_rows_equal(
        warehouse.read("current"), [(1, 1), (2, 3), (3, 2), (4, 1), (5, 3)]
    )


def test_late_changes_split_and_merge_periods_and_replay_is_noop(warehouse, table):
    def to_timestamp(day):
        return None if day is None else START + timedelta(days=day)

    def merge_changes(load_no, *changes):
        rows = (
            (entity_id, None, status, to_timestamp(day), load_no)
            for entity_id, status, day in changes
        )
        merge_status_changes(
            warehouse, table(SCHEMAS["training_events"], *rows), "periods"
        )

    first_batch = [
        (1, "a", 0),
        (1, "a", 2),
        (2, "a", 0),
        (2, "b", 3),
        (2, "a", 4),
        (3, None, 9),
    ]
    merge_changes(1, *first_batch, (4, "a", None))
    before = files_by_partition(warehouse, "periods")
    merge_changes(2, (1, "b", 1), (2, "a", 3), (3, None, 10))
    merge_changes(1, *first_batch, (4, "a", None))
    periods = [(1, "a", 0, 1), (1, "b", 1, 2), (1, "a", 2, None), (2, "a", 0, None)]
    expected = [
        (*fields, to_timestamp(start), to_timestamp(end))
        for *fields, start, end in [*periods, (3, None, 9, None)]
    ]
    assert_rows_equal(warehouse.read("periods").drop("from_date"), expected)
    assert "2025-03-12" not in changed_partitions(
        before, files_by_partition(warehouse, "periods")
    )
    assert warehouse.history("periods").count() == 2
    assert warehouse.read("periods_undated").count() == 1


def test_periods_span_time_buckets(table):
    rng = random.Random(0)
    timestamps = [
        START + timedelta(minutes=offset)
        for offset in sorted(rng.sample(range(5000), 400))
    ]
    changes = [(1, ts, rng.choice([None, None, "a", "a", "b"])) for ts in timestamps]
    starts = [next(run) for _, run in groupby(changes, key=lambda change: change[2])]
    ends = [ts for _, ts, _ in starts[1:]]
    expected = [
        (1, status, ts, end) for (_, ts, status), end in zip_longest(starts, ends)
    ]
    actual = build_status_periods(
        table("id int, changed_at timestamp, status string", *changes)
    )
    assert_rows_equal(actual, expected)


def test_upserts_do_not_depend_on_batch_order(warehouse, table):
    batches = [
        [(1, 2, "new"), (2, None, "only")],
        [(1, 1, "late"), (1, None, "undated")],
    ]
    for name, ordered_batches in (("forwards", batches), ("backwards", batches[::-1])):
        for rows in ordered_batches:
            upsert(
                warehouse,
                table("id int, at int, status string", *rows),
                name,
                ["id"],
                ["at"],
            )
        assert_rows_equal(warehouse.read(name), batches[0])


def test_small_upsert_changes_only_keys_in_the_batch(spark, warehouse, table):
    existing = spark.range(20_000).select(
        nullif("id", lit(0)).alias("id"), lit(5).alias("at")
    )
    warehouse.publish(existing, "current")
    batch = table("id bigint, at int", (None, 6), (1, 4), (2, 6), (-1, 1))
    assert upsert(warehouse, batch, "current", ["id"], ["at"]).rows_written == 20_001
    assert_rows_equal(
        warehouse.read("current").filter("at <> 5"), [(None, 6), (2, 6), (-1, 1)]
    )


def test_validation_reports_duplicate_keys_without_failing(warehouse, table):
    warehouse.publish(
        table(CHUNKS_SCHEMA, *[(None, 0, "x", 1)] * 3, ("a", 0, "", 1)), "raw"
    )
    jobs.publish_cleaned(warehouse, "raw", "cleaned")
    validation = jobs.validate_cleaned(warehouse, "raw", "cleaned")
    assert_rows_equal(validation.summary, [(4, 3, 3, 0, 0, 1, "overwrite")])
    assert_rows_equal(validation.duplicates, [(None, 0, 3)])


@pytest.mark.parametrize(
    "outcome, problem", [("published", "repeated keys"), (None, "add up")]
)
def test_publish_with_quarantine_raises_on_failed_quality_checks(
    warehouse, table, monkeypatch, outcome, problem
):
    bad_outcome = lit(outcome).cast("string")
    monkeypatch.setattr(
        jobs, "with_outcome", lambda chunks: chunks.withColumn("outcome", bad_outcome)
    )
    with pytest.raises(jobs.DataQualityError, match=problem):
        jobs.publish_with_quarantine(
            warehouse, table(CHUNKS_SCHEMA, *[("a", 0, "x" * 20, 1)] * 2), "checked"
        )


def test_sample_is_complete_ordered_and_unbiased(spark, tables_dir):
    chunk_ids = defaultdict(set)
    sampled_ids = defaultdict(list)
    for row in read_input_rows(tables_dir, "pdf_chunks"):
        if row["source"] is not None and row["chunk_id"] is not None:
            chunk_ids[row["source"]].add(row["chunk_id"])
    relative_ranks = []
    for row in (
        sample_chunks_for_review(spark, tables_dir).orderBy("chunk_id").collect()
    ):
        sampled_ids[row.source].append(row.chunk_id)
        assert (row.sample_no, row.chunk_count) == (
            len(sampled_ids[row.source]),
            len(chunk_ids[row.source]),
        )
        relative_ranks.append(
            (sorted(chunk_ids[row.source]).index(row.chunk_id) + 0.5) / row.chunk_count
        )
    assert all(
        len(set(sampled_ids[source])) == min(3, len(chunk_ids[source]))
        for source in chunk_ids
    )
    assert (
        abs(sum(relative_ranks) / len(relative_ranks) - 0.5)
        <= 1.5 / len(relative_ranks) ** 0.5
    )


def test_sample_depends_only_on_keys_and_seed(spark, odd_dir):
    chunks = read_input(spark, odd_dir, "pdf_chunks")
    sample = sample_per_source(chunks)
    assert_rows_equal(sample_per_source(chunks.union(chunks).repartition(5)), sample)
    assert not sample_per_source(chunks, seed=1).exceptAll(sample).isEmpty()
