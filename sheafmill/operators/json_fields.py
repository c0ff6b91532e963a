"""Discover the fields of JSON logs without assuming a schema."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FIELD_COUNTS_SCHEMA = "field_path string, json_type string, value_count bigint"
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "fraction",
}


def count_field_types(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count values per (*by, field_path, json_type) over each `line` that is a single JSON object.

    Nested paths are joined with "." and array elements end in "[]". Parsing runs in Python because
    numbers are classified by their literal form, which Spark's JSON types do not preserve. Each
    batch is aggregated locally, so only partial counts are shuffled.
    """
    schema = StructType(
        [*lines.select(*by).schema, *StructType.fromDDL(_FIELD_COUNTS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def count_batch_fields(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := list(_count_partition_fields(zip(*batch.to_pydict().values()))):
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    partial_counts = (
        lines.select("line", *by)
        .dropna(subset="line")
        .mapInArrow(count_batch_fields, schema)
    )
    total = F.sum("value_count").alias("value_count")
    return partial_counts.groupBy(*by, "field_path", "json_type").agg(total)


def summarize_field_history(lines: DataFrame) -> DataFrame:
    """Return the first load, last load, load count and value count per field path and type."""
    return (
        count_field_types(lines, by=["load_no"])
        .groupBy("field_path", "json_type")
        .agg(
            F.min("load_no").alias("first_load"),
            F.max("load_no").alias("last_load"),
            F.count("*").alias("load_count"),
            F.sum("value_count").alias("value_count"),
        )
    )


def _count_partition_fields(rows: Iterable[tuple]) -> Iterator[tuple]:
    # Only types matter, so skip integer conversion, which Python rejects for very long literals.
    decoder = json.JSONDecoder(parse_int=len, parse_constant=_reject_json_constant)
    counts_by_key = defaultdict(Counter)
    for row in rows:
        try:
            value = decoder.decode(row[0])
        except (ValueError, RecursionError):
            continue
        if isinstance(value, dict):
            counts_by_key[row[1:]].update(_iter_field_types(value))
    for key, field_counts in counts_by_key.items():
        for (path, value_type), count in field_counts.items():
            yield *key, path.encode(errors="replace").decode(), _TYPE_NAMES[
                value_type
            ], count


def _iter_field_types(record: dict) -> Iterator[tuple[str, type]]:
    stack = list(record.items())
    while stack:
        path, value = stack.pop()
        value_type = type(value)
        yield path, value_type
        if value_type is dict:
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif value_type is list:
            stack += [(f"{path}[]", child) for child in value]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
