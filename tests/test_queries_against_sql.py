"""Test that each query returns the same schema and rows as its reference SQL."""

import pytest

from sheafmill.queries import (
    chunks,
    documents,
    events,
    functions,
    quality,
    refreshes,
    search,
    streams,
    tables,
    training,
)
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_QUERY = {
    chunks.chunk_metadata: chunks.CHUNK_METADATA_SQL,
    chunks.chunk_offsets: chunks.CHUNK_OFFSETS_SQL,
    chunks.chunk_previews: chunks.CHUNK_PREVIEWS_SQL,
    chunks.chunk_word_counts: chunks.CHUNK_WORD_COUNTS_SQL,
    chunks.chunks_per_source: chunks.CHUNKS_PER_SOURCE_SQL,
    chunks.longest_chunks: chunks.LONGEST_CHUNKS_SQL,
    chunks.opening_chunks: chunks.OPENING_CHUNKS_SQL,
    chunks.publish_retrieval_chunks: chunks.RETRIEVAL_CHUNKS_SQL,
    chunks.reloaded_source_changes: chunks.RELOAD_CHANGES_SQL,
    chunks.replace_reloaded_sources: chunks.LATEST_LOAD_CHUNKS_SQL,
    chunks.shortest_chunks: chunks.SHORTEST_CHUNKS_SQL,
    chunks.source_summary: chunks.SOURCE_SUMMARY_SQL,
    documents.assemble_page_texts: documents.ASSEMBLED_DOCUMENTS_SQL,
    documents.chunk_fixed: documents.FIXED_CHUNKS_SQL,
    documents.chunk_page_spans: documents.PAGE_SPANS_SQL,
    documents.nonempty_documents: documents.NONEMPTY_DOCUMENTS_SQL,
    documents.page_coverage: documents.PAGE_COVERAGE_SQL,
    events.department_activity: events.DEPARTMENT_ACTIVITY_SQL,
    events.event_tags: events.EVENT_TAGS_SQL,
    events.export_events_json: events.EXPORTED_EVENTS_SQL,
    events.flatten_and_narrow_events: events.NARROWED_EVENTS_SQL,
    events.late_event_counts: events.EVENT_OUTCOMES_SQL,
    events.tag_groups: events.TAG_GROUPS_SQL,
    events.top_tags_by_action: events.TOP_TAGS_SQL,
    functions.apply_function_calls: functions.CALL_OUTCOMES_SQL,
    functions.register_word_count: functions.DOCUMENT_WORD_COUNTS_SQL,
    functions.schema_scoped_functions: functions.COUNTS_PER_SCHEMA_SQL,
    quality.chunk_id_gaps: quality.ID_GAPS_SQL,
    quality.duplicate_chunk_keys: quality.DUPLICATE_KEYS_SQL,
    quality.null_profile: quality.NULL_PROFILE_SQL,
    quality.publish_checked_chunks: quality.CHUNK_OUTCOMES_SQL,
    quality.reconcile_chunk_counts: quality.RECONCILED_COUNTS_SQL,
    quality.sources_to_inspect: quality.MOST_INVALID_SOURCES_SQL,
    quality.validate_cleaned_chunks: quality.CLEANED_TABLE_CHECKS_SQL,
    refreshes.append_flows_rerun: refreshes.APPENDED_FLOWS_SQL,
    refreshes.flow_settings: refreshes.DAILY_COUNTS_PER_ZONE_SQL,
    refreshes.refresh_status_counts: refreshes.STATUS_COUNTS_SQL,
    refreshes.refresh_view_after_change: refreshes.TOPIC_COUNTS_PER_RUN_SQL,
    refreshes.run_declared_datasets: refreshes.DATASET_SIZES_SQL,
    search.keyword_hits_in_context: search.HITS_IN_CONTEXT_SQL,
    search.keyword_list_counts: search.TERM_HIT_COUNTS_SQL,
    search.keyword_search: search.KEYWORD_HITS_SQL,
    search.keyword_top_sources: search.TOP_SOURCES_SQL,
    search.rank_chunks_for_searches: search.BM25_RANKING_SQL,
    streams.stream_append_flows: streams.TIMELINE_SQL,
    streams.stream_ingest_events: streams.DATED_EVENTS_SQL,
    streams.stream_keyword_alerts: search.TERM_HITS_SQL,
    streams.stream_user_sessions: streams.USER_SESSIONS_SQL,
    tables.append_loads: tables.APPENDED_LOADS_SQL,
    tables.append_new_columns: tables.EVOLVED_CHANGES_SQL,
    tables.catalog_listing: tables.CATALOG_LISTING_SQL,
    tables.format_round_trip: tables.PAGES_PER_FORMAT_SQL,
    tables.overwrite_folder: tables.LATER_CHUNKS_SQL,
    tables.refresh_at_stable_path: tables.TOTALS_PER_RUN_SQL,
    tables.republish_changed_columns: tables.CHUNK_LENGTHS_SQL,
    tables.scan_by_name_and_path: tables.TOTALS_PER_READ_SQL,
    tables.write_partitioned_events: tables.PARTITIONED_EVENTS_SQL,
    training.create_training_events: training.TYPED_EVENTS_SQL,
    training.enrolment_status_periods: training.STATUS_PERIODS_SQL,
    training.literal_rows_table: training.STEP_COUNTS_SQL,
    training.sql_status_counts: training.TOPIC_STATUS_COUNTS_SQL,
    training.started_events: training.STARTED_EVENTS_SQL,
    training.upsert_training_events: training.LATEST_CHANGES_SQL,
}


@pytest.mark.parametrize(
    "query", EXPECTED_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, tables_dir, query):
    assert_matches_sql(
        query(spark, tables_dir), EXPECTED_SQL_BY_QUERY[query], tables_dir
    )


def test_cleaned_chunks_match_sql_and_share_load_timestamp(spark, tables_dir):
    cleaned = chunks.publish_cleaned_chunks(spark, tables_dir)
    without_timestamp = cleaned.drop("loaded_at")
    assert_matches_sql(
        without_timestamp, chunks.CLEANED_CHUNKS_WITHOUT_TIME_SQL, tables_dir
    )
    [(loaded_at,)] = cleaned.select("loaded_at").distinct().collect()
    assert loaded_at is not None


def test_history_matches_sql_and_timestamps_are_nondecreasing(spark, tables_dir):
    history = tables.write_history(spark, tables_dir)
    assert_matches_sql(
        history.drop("written_at"), tables.HISTORY_WITHOUT_TIME_SQL, tables_dir
    )
    timestamps = [row.written_at for row in history.orderBy("version").collect()]
    assert timestamps == sorted(timestamps)
