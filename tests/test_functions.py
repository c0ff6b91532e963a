from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from sheafmill.functions.catalog import COUNT_WORDS, PythonFunction
from sheafmill.jobs.chat import (
    RequestPolicy,
    ChatResponse,
    run_chat_with_tools,
    build_tool_schema,
)
from sheafmill.operators.tool_calls import apply_calls
from tests.support import assert_rows_equal

CALLS_SCHEMA = "function_name string, arguments string"


@pytest.fixture
def repeat_text(spark):
    def repeat_text(text: str, times: int) -> str:
        """Repeat a text."""
        if times < 0:
            raise ValueError("must only run for calls that were accepted")
        return text * times

    function = PythonFunction.of(repeat_text)
    function.register(spark)
    yield function
    function.drop(spark)


def test_function_is_registered_with_description_and_can_be_dropped(spark, warehouse):
    function = replace(COUNT_WORDS, name=warehouse.qualify("words"))
    function.drop(spark)
    function.register(spark)
    metadata = spark.sql(f"DESCRIBE FUNCTION EXTENDED {function.identifier}").collect()
    assert function.description in str(metadata)
    assert_rows_equal(spark.range(1).select(function.call(text="' one  two '")), [(2,)])
    function.drop(spark)
    with pytest.raises(AnalysisException):
        spark.range(1).select(function.call(text="'a'"))


def test_python_function_is_callable_from_sql(spark, repeat_text):
    actual = spark.sql(
        "SELECT demo.repeat_text('a', 2) AS a, demo.repeat_text(times => 3, text => 'b') AS b,"
        " spark_catalog.demo.repeat_text(string(NULL), 1) AS c"
    )
    assert_rows_equal(actual, [("aa", "bbb", None)])


def test_same_python_function_name_can_be_registered_in_two_schemas(
    spark, warehouse, repeat_text
):
    other = replace(
        repeat_text, name=warehouse.qualify("repeat_text"), body=lambda text, times: ""
    )
    other.register(spark)
    calls = [function.call(text="'a'", times="2") for function in (repeat_text, other)]
    assert spark.range(1).select(*calls).collect() == [("aa", "")]
    metadata = spark.sql(f"DESCRIBE FUNCTION EXTENDED {other.identifier}").collect()
    assert "Repeat a text." in str(metadata) and "times BIGINT" in str(metadata)
    with pytest.raises(Exception, match="not registered in this session"):
        spark.newSession().range(1).select(calls[1]).collect()
    other.drop(spark)
    assert_rows_equal(spark.range(1).select(calls[0]), [("aa",)])
    with pytest.raises(AnalysisException):
        spark.range(1).select(calls[1])


def test_python_function_requires_type_hints_and_description():
    with pytest.raises(ValueError, match="type hints"):
        PythonFunction.of(lambda text: text)


def test_calls_are_dispatched_by_function_name(spark, table, repeat_text):
    COUNT_WORDS.register(spark)
    expected = [
        ("DEMO.count_words", '{"text": "a b"}', "ok", "2"),
        ("repeat_text", '{"times": 2, "text": "a"}', "ok", "aa"),
        ("repeat_text", '{"times": "-2", "text": "a"}', "bad_arguments", None),
        ("repeat_text", '{"text": "a"}', "bad_arguments", None),
        ("count_words", '{"times": -1, "text": "a"}', "bad_arguments", None),
        (
            "spar\u212a_catalog.demo.count_words",
            '{"text": "a"}',
            "unknown_function",
            None,
        ),
        ("upper", '{"text": "a"}', "unknown_function", None),
    ]
    calls = table(CALLS_SCHEMA, *(row[:2] for row in expected))
    assert_rows_equal(apply_calls(calls, [COUNT_WORDS, repeat_text]), expected)


def test_tools_are_described_by_json_schema(repeat_text):
    tool = build_tool_schema(repeat_text)
    assert (tool["name"], tool["description"]) == ("repeat_text", "Repeat a text.")
    assert tool["parameters"]["properties"]["times"]["type"] == "integer"
    assert tool["parameters"]["required"] == ["text", "times"]


def test_prompts_are_retried_and_rerun_sends_only_failed_requests(
    spark, warehouse, table
):
    # The prompts are synthetic and both models are test stubs.
    def connect_flaky():
        seen_prompts = set()

        def model(prompt, tools):
            if prompt == "down" or prompt not in seen_prompts:
                seen_prompts.add(prompt)
                raise TimeoutError
            calls = [(tools[0]["name"], '{"text": "a b c"}'), ("other", "{}")]
            return (
                ChatResponse(None, calls)
                if prompt == "count"
                else ChatResponse("hello")
            )

        return model

    def connect_healthy():
        return lambda prompt, tools: ChatResponse("back again")

    def run_chat(connect):
        requests = table(
            "request_id int, prompt string", (1, "count"), (2, "greet"), (3, "down")
        )
        run_chat_with_tools(
            warehouse,
            requests,
            "chat",
            connect,
            [COUNT_WORDS],
            RequestPolicy(pause_seconds=0),
        )
        return warehouse.read("chat").select(
            "request_id", "reply", "error", "outcome", "result"
        )

    COUNT_WORDS.register(spark)
    completed_rows = [
        (1, None, None, "ok", 3),
        (1, None, None, "unknown_function", None),
        (2, "hello", None, None, None),
    ]
    assert_rows_equal(
        run_chat(connect_flaky),
        [*completed_rows, (3, None, "TimeoutError()", None, None)],
    )
    assert_rows_equal(
        run_chat(connect_healthy),
        [*completed_rows, (3, "back again", None, None, None)],
    )
