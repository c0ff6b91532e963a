"""Test that query plans scale: scans and shuffles are bounded, and hot keys span multiple tasks."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from sheafmill.operators.events import accepted_events, decode_lines
from sheafmill.operators.pages import chunk_pages
from sheafmill.operators.sequences import id_gaps, offsets, with_neighbours
from sheafmill.operators.sessions import sessionize
from sheafmill.operators.skew import flag_first, join_by_key, join_in_blocks
from sheafmill.queries import (
    chunks,
    documents,
    estimates,
    events,
    functions,
    quality,
    search,
    streams,
    training,
)
from sheafmill.session import (
    build_session,
    estimate_size_bytes,
    interim_tables,
    materialize,
    materialize_with_stats,
    settings,
    get_shared_folder,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    get_physical_plan,
)

# Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Maximum (scans, shuffles, Python operators) allowed in each query's plan.
PLAN_BUDGETS = {
    chunks.chunk_metadata: (1, 0, 0),
    chunks.chunk_offsets: (1, 4, 0),
    chunks.chunk_previews: (1, 0, 0),
    chunks.chunk_word_counts: (1, 0, 0),
    chunks.chunks_per_source: (1, 1, 0),
    chunks.longest_chunks: (1, 0, 0),
    chunks.sample_chunks_for_review: (1, 3, 0),
    documents.assemble_page_texts: (1, 1, 0),
    documents.chunk_fixed: (1, 0, 0),
    documents.chunk_page_spans: (2, 7, 0),
    documents.chunk_recursive: (1, 0, 1),
    documents.chunk_size_comparison: (1, 1, 1),
    documents.extract_pdf_text: (1, 0, 1),
    documents.pdf_intake_report: (1, 1, 1),
    estimates.approx_chunk_key_counts: (1, 2, 0),
    estimates.approx_heavy_sources: (1, 1, 0),
    events.infer_json_fields: (1, 1, 1),
    functions.apply_function_calls: (1, 0, 0),
    functions.register_word_count: (1, 0, 0),
    quality.chunk_id_gaps: (1, 2, 0),
    quality.sources_to_inspect: (1, 2, 0),
    search.keyword_hits_in_context: (1, 1, 0),
    search.keyword_search: (1, 0, 0),
    search.keyword_top_sources: (1, 3, 1),
}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return "\n".join(
        line
        for line in get_physical_plan(df).splitlines()
        if "ReusedExchange" not in line
    )


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=lambda query: query.__name__)
def test_plan_stays_within_budget(spark, query):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_final_plan(query(spark, data_dir("sf0.001")))
    python_node_count = plan.count("ArrowEvalPython") + plan.count("MapInArrow")
    node_counts = plan.count("FileScan"), plan.count("Exchange "), python_node_count
    assert all(
        count <= limit for count, limit in zip(node_counts, PLAN_BUDGETS[query])
    ), node_counts
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        started_plan = get_physical_plan(
            training.started_events(spark, data_dir("sf0.001"))
        )
        counts_plan = get_physical_plan(
            chunks.chunks_per_source(spark, data_dir("sf0.001"))
        )
    assert "EqualTo(status,started)" in started_plan
    assert "ReadSchema: struct<topic:string,status:string>" in started_plan
    assert "ReadSchema: struct<source:string>" in counts_plan


@pytest.mark.parametrize(
    "query",
    [
        events.top_tags_by_action,
        search.keyword_top_sources,
        chunks.sample_chunks_for_review,
    ],
    ids=lambda query: query.__name__,
)
def test_window_group_limit_is_applied_before_shuffle(spark, query):
    plan = get_physical_plan(query(spark, data_dir("sf0.001")))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_log_line_is_parsed_once(spark):
    lines = spark.range(1).select(col("id").cast("string").alias("line"))
    assert (
        get_physical_plan(accepted_events(decode_lines(lines))).count("parseJson") == 1
    )


HOT_KEY_OPERATORS = {
    "flag_first": lambda df: flag_first(df, ["source"], ["text"], "first"),
    "join_by_key": lambda df: join_by_key(df, df.groupBy("source").count(), ["source"]),
    "join_in_blocks": lambda df: join_in_blocks(
        df,
        df.filter("chunk_id < 3").selectExpr("source", "chunk_id n"),
        ["source"],
        materialize,
    ),
    "with_neighbours": with_neighbours,
    "offsets": lambda df: offsets(df, block_bits=8),
    "id_gaps": lambda df: id_gaps(df.filter("chunk_id % 2 = 0"), block_bits=8),
    "sessionize": lambda df: sessionize(
        df.selectExpr("source", "timestamp_seconds(chunk_id * 3600)", "chunk_id").toDF(
            "user_id", "event_time", "event_id"
        )
    ),
    "chunk_pages": lambda df: chunk_pages(df.withColumnRenamed("chunk_id", "page_no")),
}


@pytest.mark.parametrize("name", HOT_KEY_OPERATORS)
def test_hot_key_is_distributed_across_partitions(spark, name):
    constants = {
        "source": lit("large"),
        "load_no": lit(1),
        "text": lit("the same text"),
    }
    df = spark.range(20_000, numPartitions=32).toDF("chunk_id").withColumns(constants)
    with settings(spark, LARGE_DATA_SETTINGS):
        result = (
            HOT_KEY_OPERATORS[name](df)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    max_partition_rows = max(result["task"].value_counts().field("counts").to_pylist())
    assert max_partition_rows < result.num_rows / 3


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, how):
    id_col = col("id")
    key = when(id_col % 3 == 0, 6).when(id_col % 5 == 0, 7).when(id_col % 7 > 0, id_col)
    df = spark.range(30_000, numPartitions=7).withColumn("key", key)
    lookup_df = spark.range(0, 5000, 2).select(
        id_col.cast("int").alias("key"), id_col.alias("fact")
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        salted = join_by_key(df, lookup_df, ["key"], how)
        assert "SPARK_PARTITION_ID" in get_physical_plan(salted)
        assert_rows_equal(salted, df.join(lookup_df, "key", how))


def test_salted_join_supports_struct_keys_with_different_nullability(spark):
    df = spark.range(10).select(struct("id").alias("key"))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert join_by_key(df, materialize(df.limit(3)), ["key"], "anti").count() == 7


def test_flag_first_marks_one_row_per_key_under_skew(spark):
    id_col = col("id")
    key = when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col % 500).alias("key")
    df = spark.range(30_000, numPartitions=7).select(key, (id_col % 11).alias("rank"))
    flagged = flag_first(df, ["key"], ["rank"], "first")
    assert "SPARK_PARTITION_ID" in get_physical_plan(flagged)
    assert_rows_equal(flagged.drop("first"), df)
    assert_rows_equal(
        flagged.filter("first").drop("first"), df.groupBy("key").min("rank")
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (chunks.reloaded_source_changes, chunks.RELOAD_CHANGES_SQL),
        (chunks.replace_reloaded_sources, chunks.LATEST_LOAD_CHUNKS_SQL),
        (events.tag_groups, events.TAG_GROUPS_SQL),
        (streams.stream_user_sessions, streams.USER_SESSIONS_SQL),
        (training.upsert_training_events, training.LATEST_CHANGES_SQL),
    ],
    ids=["changes", "merges", "tags", "sessions", "upserts"],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, query, sql):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_predictions_are_unchanged_with_broadcast_disabled(spark, odd_dir):
    expected = events.predict_event_durations(spark, odd_dir).toArrow()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows_equal(events.predict_event_durations(spark, odd_dir), expected)


def test_table_with_underestimated_size_is_not_broadcast(spark):
    padded = materialize(spark.range(40_000).withColumn("padding", lit("x" * 1000)))
    assert estimate_size_bytes(padded) < 2**20
    assert "Broadcast" not in get_physical_plan(
        join_by_key(spark.range(10**6), padded, ["id"])
    )
    assert "Broadcast" in get_physical_plan(
        join_by_key(spark.range(10**6), padded.select("id"), ["id"])
    )
    assert (
        materialize_with_stats(padded)[1:],
        materialize_with_stats(padded.select("id")).is_small,
    ) == ((40_000, False), True)


def test_block_join_matches_regular_join(spark):
    left = spark.range(300).selectExpr("if(id < 100, 0, id % 50) AS key", "id AS a")
    right = spark.range(200).selectExpr(
        "if(id < 150, id % 2, id % 70) AS key", "id AS b"
    )
    assert_rows_equal(
        join_in_blocks(left, right, ["key"], materialize, 16), left.join(right, "key")
    )


def test_checkpoint_dir_is_created_and_interim_tables_are_cleaned_up(spark, tmp_path):
    checkpoint_dir = tmp_path / "not" / "there"
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(
            spark, {"spark.checkpoint.dir": str(checkpoint_dir)}
        ), interim_tables(spark) as store:
            assert checkpoint_dir.is_dir() and store(spark.range(3)).count() == 3
    assert list(checkpoint_dir.iterdir()) == []


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized.inputFiles()
    )


def test_user_settings_override_defaults(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "8m"}):
        assert build_session().conf.get("spark.sql.files.openCostInBytes") == "8m"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
