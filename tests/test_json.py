import json
from collections import Counter, defaultdict

import pytest

from sheafmill.jobs.events import (
    export_events,
    load_events,
    downcast_events,
    read_event_logs,
)
from sheafmill.operators.json_fields import count_field_types
from sheafmill.queries.events import (
    DECODED_LINES_SQL,
    infer_json_fields,
    detect_json_field_drift,
    count_rejection_reasons,
)
from sheafmill.sources.inputs import read_input
from sheafmill.sources.json_lines import parse_lines, read_json_lines
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_input_rows,
    to_local_path,
)

# Deliberately malformed lines that lenient JSON readers accept.
INVALID_JSON_LINES = [
    '{"a": NaN}',
    '{"a": -Infinity}',
    '{"a": 1,}',
    '{"a": +1}',
    '{"a": "raw\ttab"}',
    '{"a": "\\x"}',
    '{"a": 1} // note',
    '{"a": 1}, 0]',
    '\xa0{"a": 1}',
]


def test_log_files_are_parsed_strictly(spark, tables_dir, tmp_path):
    lines = [row["line_text"] for row in read_input_rows(tables_dir, "event_lines")]
    (tmp_path / "log.json").write_text("\n".join(lines), encoding="utf-8")
    expected = f"SELECT * EXCLUDE (load_no) FROM ({DECODED_LINES_SQL})"
    assert_matches_sql(read_event_logs(spark, str(tmp_path)), expected, tables_dir)


def test_rejects_nonstandard_json(table):
    lines = table("line string", *zip(INVALID_JSON_LINES))
    assert_rows_equal(
        parse_lines(lines, "b string"), [(line, None) for line in INVALID_JSON_LINES]
    )
    assert count_field_types(lines).isEmpty()


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        (
            "int",
            {"-2147483648": -(2**31), "null": None},
            ["2147483648", "1.0", '"1"', "true"],
        ),
        ("double", {"1": 1.0, "2.5": 2.5, "1e3": 1000.0}, ['"1"', "false", "[1]"]),
        ("boolean", {"true": True}, ["1", '"true"']),
        (
            "array<struct<n:int>>",
            {'[{"n": 1}, null, {}]': [(1,), None, (None,)]},
            ['[{"n": "1"}]'],
        ),
    ],
)
def test_parse_lines_enforces_schema_types(table, data_type, accepted, refused):
    lines = table(
        "line string", *((f'{{"a b": {value}}}',) for value in [*accepted, *refused])
    )
    expected = [((value,),) for value in accepted.values()] + [(None,)] * len(refused)
    assert_rows_equal(
        parse_lines(lines, f"`a b` {data_type}").select("record"), expected
    )


def test_read_json_lines_infers_schema(spark, tmp_path):
    (tmp_path / "log.json").write_text('{"n": 1, "a": {"b": ["x"]}}\n')
    schema = read_json_lines(spark, str(tmp_path)).schema
    assert schema.simpleString() == "struct<a:struct<b:array<string>>,n:bigint>"


def test_rejected_lines_are_stored_verbatim_with_reason(warehouse, table):
    overflow_line = '{"duration_seconds": 2147483648}'
    load_events(
        warehouse,
        table("line string", *zip(["{}", " ", " {cut ", overflow_line])),
        "events",
    )
    assert_rows_equal(warehouse.read("events"), [(None,) * 5])
    expected = [(" {cut ", "invalid"), (overflow_line, "duration_overflow")]
    assert_rows_equal(warehouse.read("events_rejected"), expected)


def test_inferred_fields_match_brute_force(spark, tables_dir):
    lines = [row["line_text"] for row in read_input_rows(tables_dir, "event_lines")]
    counts = Counter(
        field for line in lines for field in brute_force.extract_json_fields(line)
    )
    assert_rows_equal(
        infer_json_fields(spark, tables_dir),
        [(*field, n) for field, n in counts.items()],
    )


def test_field_drift_matches_brute_force(spark, tables_dir):
    loads_by_field = defaultdict(list)
    for row in read_input_rows(tables_dir, "event_lines"):
        for field in brute_force.extract_json_fields(row["line_text"]):
            loads_by_field[field].append(row["load_no"])
    expected = [
        (*field, min(n), max(n), len(set(n)), len(n))
        for field, n in loads_by_field.items()
    ]
    assert_rows_equal(detect_json_field_drift(spark, tables_dir), expected)


def test_rejection_reasons_match_brute_force(spark, tables_dir):
    lines_by_reason = defaultdict(list)
    for row in read_input_rows(tables_dir, "event_lines"):
        if row["line_text"].strip(" \t"):
            lines_by_reason[brute_force.get_rejection_reason(row["line_text"])].append(
                row["line_text"]
            )
    expected = [
        (reason, len(lines), min(lines))
        for reason, lines in lines_by_reason.items()
        if reason
    ]
    assert_rows_equal(count_rejection_reasons(spark, tables_dir), expected)


def test_downcast_and_overflow_counts_sum_to_input_count(spark, warehouse, odd_dir):
    events = read_input(spark, odd_dir, "activity_events")
    valid_df, overflow_count = downcast_events(warehouse, events, "overflow")
    assert (
        0
        < overflow_count
        == warehouse.read("overflow").count()
        == events.count() - valid_df.count()
    )


def test_export_writes_plain_json_and_overwrites_previous_export(
    spark, warehouse, odd_dir
):
    events = read_input(spark, odd_dir, "activity_events")
    first_dir, export_dir = (
        export_events(warehouse, events, "export") for _ in range(2)
    )
    assert first_dir == export_dir and warehouse.purge_unused("export") == []
    files = set(to_local_path(export_dir).glob("*.json"))
    assert files == set(to_local_path(export_dir).parent.glob("*/*.json"))
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(records) == events.count()
    assert set().union(*records) == {
        "event_id",
        "user",
        "action",
        "tags",
        "duration_seconds",
    }
