"""Execute a DataFrame of tool calls against catalog functions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import DataType

from sheafmill.functions.catalog import NamedFunction
from sheafmill.functions.strict_json import JsonValue, parse_column
from sheafmill.functions.text import ascii_lower
from sheafmill.sources.names import quote_name


def apply_calls(calls: DataFrame, functions: Sequence[NamedFunction]) -> DataFrame:
    """Call each row's `function_name` with its JSON `arguments`, adding `outcome` and `result`.

    Only the given, registered functions can be called, by fully qualified, schema-qualified or
    unqualified name (ASCII case-insensitive); other names give "unknown_function". The arguments
    must be one object that exactly matches the function's parameter names and types, or the
    outcome is "bad_arguments". `result` is null unless the outcome is "ok", and is cast to string
    if the functions' return types differ.
    """
    df, arguments = parse_column(calls, "arguments")
    has_mixed_types = len({function.returns for function in functions}) > 1
    outcomes, results = [], []
    for index, function in enumerate(functions):
        # Spark evaluates a Python UDF on every row, so pass it arguments only for valid calls.
        name_matches = ascii_lower("function_name").isin(function.name.spellings())
        valid_args = when(
            name_matches & _matches_signature(arguments, function),
            _cast_arguments(arguments, function),
        )
        args_col = f"_values_{index}"
        df = df.withColumn(args_col, valid_args)

        is_valid = col(args_col).isNotNull()
        result = function.call(
            **{p.name: quote_name(args_col, p.name) for p in function.parameters}
        )
        outcomes.append(when(is_valid, "ok").when(name_matches, "bad_arguments"))
        results.append(
            when(is_valid, result.cast("string") if has_mixed_types else result)
        )
    outcome = coalesce(*outcomes, lit("unknown_function")).alias("outcome")
    return df.select(*calls.columns, outcome, coalesce(*results).alias("result"))


def _cast_arguments(arguments: JsonValue, function: NamedFunction) -> Column:
    return struct(
        *(
            arguments.field(p.name).get(p.data_type).alias(p.name)
            for p in function.parameters
        )
    )


def _matches_signature(arguments: JsonValue, function: NamedFunction) -> Column:
    type_checks = (
        arguments.field(p.name).has_type(DataType.fromDDL(p.data_type))
        for p in function.parameters
    )
    return reduce(
        and_, type_checks, arguments.field_count() == len(function.parameters)
    )
