"""Batch chat model inference over a table of prompts, with catalog functions as tools.

The library does not include a model client. The caller supplies a `model_factory` that runs on the
executors, so neither clients nor credentials are serialized with tasks.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, max_by, posexplode_outer, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sheafmill.functions.catalog import NamedFunction
from sheafmill.operators.tool_calls import apply_calls
from sheafmill.sources.warehouse import Warehouse

_RESPONSE_SCHEMA = (
    "struct<reply:string,tool_calls:array<struct<function_name:string,arguments:string>>,"
    "error:string>"
)
_JSON_TYPES = {
    "string": "string",
    "int": "integer",
    "bigint": "integer",
    "double": "number",
    "boolean": "boolean",
}


class ChatResponse(NamedTuple):
    """A model's reply text and requested tool calls, as (function name, JSON arguments) pairs."""

    text: str | None
    tool_calls: Sequence[tuple[str, str]] = ()


ChatModel = Callable[[str, list[dict]], ChatResponse]


@dataclass(frozen=True)
class RequestPolicy:
    """Concurrent requests per task, attempts per prompt, and initial exponential backoff delay."""

    concurrency: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0


def build_tool_schema(function: NamedFunction) -> dict:
    """Build a chat model tool definition: name, description and a JSON Schema of the parameters."""
    properties = {
        name: {"type": _JSON_TYPES[data_type], "description": description}
        for name, data_type, description in function.parameters
    }
    return {
        "name": function.name.name,
        "description": function.description,
        "parameters": {
            "type": "object",
            "properties": properties,
            "required": list(properties),
        },
    }


def run_chat_with_tools(
    warehouse: Warehouse,
    requests_df: DataFrame,
    table: str,
    model_factory: Callable[[], ChatModel],
    tools: Sequence[NamedFunction],
    policy: RequestPolicy | None = None,
) -> None:
    """Send each unique (request_id, prompt) to the model and publish the results to `table`.

    The table has one row per tool call, or one row for a reply with no tool calls. Its columns are
    request_id, reply, error, call_no, function_name, arguments, outcome and result. Model calls are
    slow, costly and nondeterministic, so responses are first appended to `<table>_answers`, and a
    rerun sends only requests without a successful response. Tool calls are executed by Spark.
    """
    log_table = f"{table}_answers"
    if (log_df := warehouse.read_for_update(log_table)) is not None:
        succeeded_df = log_df.where(col("answer.error").isNull())
        requests_df = requests_df.join(succeeded_df, "request_id", "left_anti")
    response = _chat_response_column(
        model_factory,
        [build_tool_schema(tool) for tool in tools],
        policy or RequestPolicy(),
    )
    warehouse.append(
        requests_df.select("request_id", response.alias("answer")), log_table
    )

    preferred_response = max_by("answer", col("answer.error").isNull()).alias("answer")
    responses_df = (
        warehouse.read(log_table).groupBy("request_id").agg(preferred_response)
    )
    calls_df = responses_df.select(
        "*", posexplode_outer("answer.tool_calls").alias("call_no", "call")
    )
    flat_df = calls_df.select(
        "request_id", "answer.reply", "answer.error", "call_no", "call.*"
    )
    outcome = when(col("call_no").isNotNull(), col("outcome"))
    warehouse.publish(apply_calls(flat_df, tools).withColumn("outcome", outcome), table)


def _chat_response_column(
    model_factory: Callable[[], ChatModel], tools: list[dict], policy: RequestPolicy
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_RESPONSE_SCHEMA))

    def call_with_retries(model: ChatModel, prompt: str) -> tuple:
        for attempt in range(1, policy.attempts + 1):
            try:
                text, tool_calls = model(prompt, tools)
                return text, list(tool_calls), None
            except Exception as error:
                if attempt == policy.attempts:
                    return None, [], repr(error)
                time.sleep(policy.pause_seconds * 2 ** (attempt - 1))

    @arrow_udf(_RESPONSE_SCHEMA)
    def generate_responses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        call_model = partial(call_with_retries, model_factory())
        with ThreadPoolExecutor(policy.concurrency) as pool:
            for prompts in batches:
                yield pa.array(
                    list(pool.map(call_model, prompts.to_pylist())), arrow_type
                )

    return generate_responses.asNondeterministic()("prompt")
