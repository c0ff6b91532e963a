"""Small input tables that cover edge cases. All values are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheafmill.sources.inputs import SCHEMAS, input_path
from tests.pdf_builder import build_text_pdf

START = datetime(2025, 3, 3, tzinfo=UTC)

WORDS = [
    "a",
    "ab",
    "abab",
    "Spark",
    "SPARKLE",
    "50%",
    "a_b",
    "[x]",
    "\xdf",
    "\xc9t\xe9",
    "(x\\",
]
EXTENDED_WORDS = [
    "\U0001f4ce",
    "\ufb01n",
    "e\u0301",
    "\u200b",
    "\uffff",
    "\x00",
    "x" * 501,
    "y" * 499,
]
SEPARATORS = [" "] * 30 + ["\n"] * 3 + ["\n\n", "\n\n\n", "  ", "\t", "\r\n", "\xa0"]
EXTENDED_SEPARATORS = ["\u2028", "\u3000", "\x1f", "\x85", "\x0b"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\xa0\n",
    "x" * 19,
    "spark" * 4,
    " " * 20,
    "z" * 500,
    "z" * 501,
]
ACTIONS = [
    None,
    "",
    " ",
    "007",
    "a/b=c%41",
    "..",
    "_x",
    "NULL",
    "caf\xe9",
    "Run",
    "run",
    "run ",
]
KEYWORDS = [
    None,
    "",
    " ",
    "a",
    "spark",
    "SPARK",
    "b a",
    "50%",
    "_",
    ".*",
    "[x]",
    "\xe9T\xc9",
    "qq",
    "\U0001f4ce",
    "x" * 30,
]
FUNCTION_NAMES = [
    None,
    "",
    "count_words",
    "Demo.COUNT_words",
    "spark_catalog.demo.count_words",
    "x.count_words",
]

# Log lines with deliberately malformed JSON or type mismatches.
EDGE_CASE_LINES = [
    "",
    " \t",
    "\x0c",
    "WARN lost the writer",
    "17",
    "null",
    '"text"',
    "[]",
    '[{"event_id": 1}]',
    "{}",
    ' {"event_id": 1} ',
    '{"event_id": 1',
    '{"event_id": 1} x',
    '{"event_id": 1}{}',
    '{"event_id": 1}, 2',
    '{"event_id": 1}]',
    "{'event_id': 1}",
    '{"event_id": 01}',
    '{"event_id": "12"}',
    '{"event_id": ""}',
    '{"event_id": 1.0}',
    '{"event_id": 1e2}',
    '{"event_id": true}',
    '{"event_id": 9223372036854775807}',
    '{"event_id": 9223372036854775808}',
    '{"Event_Id": "other field"}',
    '{"event\\u005fid": 5}',
    '{"duration_seconds": 2147483647}',
    '{"duration_seconds": 2147483648}',
    '{"duration_seconds": -2147483649}',
    '{"action": 5}',
    '{"action": {"a": 1}}',
    '{"action": ["a"]}',
    '{"action": "caf\\u00e9 \\ud83d\\udcce \\n\\"\u2028"}',
    '{"user": null}',
    '{"user": {}}',
    '{"user": "u"}',
    '{"user": ""}',
    '{"user": []}',
    '{"user": {"id": 7}}',
    '{"user": {"id": null, "x": [1]}}',
    '{"tags": []}',
    '{"tags": [null]}',
    '{"tags": "a"}',
    '{"tags": {}}',
    '{"tags": ["a", 1]}',
    '{"tags": [["a"]]}',
    '{"tags": ["a", null, "", "a"]}',
    '{"x": {"y.z": [[1, 2.5], {"": null}]}, "n": -1E+999}',
    '{"n": 123456789012345678901234567890123456789012345}',
    '{"corrupt_line": "x", "line": 1}',
]

# Tool call arguments with deliberately malformed JSON or type mismatches, plus a few valid ones.
EDGE_CASE_ARGUMENTS = [
    None,
    "",
    "{}",
    "[]",
    '"a b"',
    '{"text": "a b"}',
    ' {"text" : "a\\u00a0b\\u200bc"}\n',
    '{"text": ""}',
    '{"te\\u0078t": "a"}',
    '{"text": "a"',
    '{"text": "a"} x',
    '{"text": null}',
    '{"text": 1}',
    '{"text": ["a"]}',
    '{"Text": "a"}',
    '{"text": "a", "x": null}',
    '{"text": "a", "text": "b"}',
    '[{"text": "a"}]',
    "{'text': 'a'}",
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table as a folder of three Parquet files; omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table_dir = Path(input_path(str(folder), name))
        table_dir.mkdir()
        for part in range(3):
            arrow_table = pa.Table.from_pylist(records[part::3], schema)
            pq.write_table(arrow_table, table_dir / f"{part}.parquet")
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab " * 400,
        "\U0001f4ce" * 921,
        *(random_text(rng, 600) for _ in range(25)),
    ]
    calls = [
        (name, arguments)
        for name in FUNCTION_NAMES
        for arguments in EDGE_CASE_ARGUMENTS
    ]
    events = _make_activity_events(rng)
    return {
        "pdf_files": _make_pdf_files(rng),
        "pdf_pages": _make_pdf_pages(rng),
        "pdf_texts": [(f"{i}.pdf", text, _load(rng)) for i, text in enumerate(texts)],
        "pdf_chunks": _make_pdf_chunks(rng),
        "search_terms": list(enumerate(KEYWORDS)),
        "event_lines": _make_event_lines(rng, events),
        "activity_events": events,
        "training_events": _make_training_events(rng),
        "tool_calls": [(i, *call, START) for i, call in enumerate(calls)],
    }


def random_text(rng: random.Random, max_words: int, cp1252_only: bool = False) -> str:
    words = WORDS * 30 + ([] if cp1252_only else EXTENDED_WORDS)
    separators = rng.sample(
        SEPARATORS + ([] if cp1252_only else EXTENDED_SEPARATORS), 12
    )
    return "".join(
        rng.choice(words) + rng.choice(separators)
        for _ in range(rng.randint(1, max_words))
    )


def _load(rng: random.Random) -> int:
    return rng.randint(1, 14)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _make_pdf_files(rng: random.Random) -> list[tuple]:
    readable_names = [
        "plain.pdf",
        "_draft.pdf",
        ".hidden.pdf",
        ".pdf",
        "a b+c 100%25.pdf",
        "a:b.pdf",
        "[x]*{y}?#.pdf",
        "r\xe9sum\xe9.pdf",
        "k=v.pdf",
        "upper.PDF",
        "old.pdf.bak",
        "sub/inner.pdf",
        "folder.pdf/inner.pdf",
    ]
    files = {
        name: build_text_pdf(
            random_text(rng, 300, True),
            None,
            random_text(rng, 300, True),
            compress=i % 2 == 0,
        )
        for i, name in enumerate(readable_names)
    }
    files |= {
        "copy.pdf": files["plain.pdf"],
        "empty.pdf": b"",
        "cut.pdf": files["plain.pdf"][:-1],
        "page.pdf": b"<html></html>",
        "scan.pdf": build_text_pdf(None, "", None),
        "blank.pdf": build_text_pdf(" \xa0\n"),
        "no pages.pdf": build_text_pdf(),
        "keywords.pdf": build_text_pdf(
            "endstream endobj 1 0 obj startxref 0 ) Tj T* ( /Kids %%EOF"
        ),
    }
    return [(name, content, START, _load(rng)) for name, content in files.items()]


def _make_pdf_pages(rng: random.Random) -> list[tuple]:
    def random_page_text() -> str | None:
        return rng.choice(
            [
                *EDGE_CASE_TEXTS,
                "w" * 419,
                "w" * 79,
                random_text(rng, 30),
                random_text(rng, 400),
            ]
        )

    rows = [
        ("large", page_no, random_page_text())
        for page_no in [*range(1, 60), *range(16380, 16390), 2**31 - 1]
    ]
    rows += [("textless", page_no, None) for page_no in range(1, 600)]
    rows += [(f"single {i}", 3, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (f"file {i}", page_no, random_page_text())
        for i in range(25)
        for page_no in rng.sample(range(1, 13), 4)
    ]
    return _with_duplicates(rng, rows)


def _make_pdf_chunks(rng: random.Random) -> list[tuple]:
    rows = []
    for source in ["large"] * 4 + [
        None,
        "",
        "a:1",
        "A",
        "a",
        "\uffff",
        "\U0001f4ce",
    ] * 3:
        first_id, load_no, text = (
            rng.choice([-2, 0, 0, 0, 16370, 2**62]),
            _load(rng),
            "",
        )
        for chunk_id in range(
            first_id, first_id + (50 if source == "large" else rng.randint(1, 20))
        ):
            text = text[-rng.choice([1, 5, 6, 40, 80, 81]) :] + random_text(rng, 40)
            if rng.random() < 0.9:
                rows.append((source, chunk_id, text, load_no))
            if rng.random() < 0.2:
                rows.append(
                    (
                        source,
                        rng.choice([chunk_id, None]),
                        rng.choice(EDGE_CASE_TEXTS),
                        load_no,
                    )
                )
    rows += [
        (source, chunk_id, text, 14)
        for source, chunk_id, text, _ in rows
        if source == "a"
    ]
    return _with_duplicates(rng, rows)


def _make_activity_events(rng: random.Random) -> list[tuple]:
    users = [
        None,
        (None, None),
        ("", ""),
        ("u", "r&d"),
        ("U", None),
        *[("busy", "ops")] * 3,
    ]
    durations = [None, 0, 5, 60, -1, 86401, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1]
    tag_pool = [f"crowd {i}" for i in range(40)]
    rows = []
    for i in range(400):
        load_no, stage = _load(rng), rng.randrange(30)
        day_offset = min(load_no // 4, rng.choice([0, 2, 9, 9]))
        half_hour_boundary = START + timedelta(
            day_offset, minutes=30 * rng.randrange(48)
        )
        event_time = half_hour_boundary + timedelta(microseconds=rng.randint(-1, 1))
        stage_tags = [f"s{stage}", f"s{stage + 1}"]
        tags = rng.choice([None, [], [None, ""], ["x", "x", "X"], *[stage_tags] * 4])
        if i % 100 == 0:
            tags = [*rng.sample(tag_pool, 30), "s1", "s9"]
        event_id = rng.choice([i, i, i, i // 2, 2**31 + i])
        user = rng.choice(users)
        action = rng.choice(ACTIONS)
        duration = rng.choice(durations)
        rows.append(
            (
                event_id,
                user,
                action,
                tags,
                duration,
                event_time if i % 20 else None,
                load_no,
            )
        )
    rows += [(*row[:-1], 14) for row in rows[:40]]
    return _with_duplicates(rng, rows)


def _make_event_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    lines = EDGE_CASE_LINES * 2
    for event_id, user, action, tags, duration, _, _ in events[:100]:
        user_info = user and {"id": user[0], "department": user[1]}
        fields = {
            "tags": tags,
            "user": user_info,
            "event_id": event_id,
            "action": action,
        }
        lines.append(
            json.dumps({**fields, "duration_seconds": duration}, ensure_ascii=False)
        )
    lines_with_load = [(line, _load(rng)) for line in lines]
    return [
        (f"{load_no}.json", line_no, line, load_no)
        for line_no, (line, load_no) in enumerate(lines_with_load, 1)
    ]


def _make_training_events(rng: random.Random) -> list[tuple]:
    topics = [None, "", "spark", "spark", "Spark", "stra\xdfe", "\uffff", "\U0001f4ce"]
    statuses = [None, "", "started", "started", "Started", "started ", "passed"]
    timestamps = [None, START, START + timedelta(microseconds=1)]
    rows = [
        (
            rng.choice([7, i // 3, 2**40]),
            *map(rng.choice, (topics, statuses, timestamps)),
            _load(rng),
        )
        for i in range(300)
    ]
    return _with_duplicates(rng, rows)
