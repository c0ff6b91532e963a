"""Strict JSON parsing and type validation using Spark's variant type."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    is_variant_null,
    lit,
    map_keys,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

from sheafmill.functions.values import with_column_evaluated_once


@dataclass(frozen=True, eq=False)
class JsonValue:
    """A value within a variant column, referenced by `path` to avoid copying it."""

    variant: Column
    path: str = "$"

    def get(self, data_type: str) -> Column:
        """Return the value cast to a SQL type, or null if it is missing or the cast fails."""
        return try_variant_get(self.variant, self.path, data_type)

    def field(self, name: str) -> "JsonValue":
        return JsonValue(self.variant, f'{self.path}["{name}"]')

    def field_count(self) -> Column:
        """Return the number of fields in an object, or null if the value is not an object."""
        return array_size(map_keys(self.get("map<string,variant>")))

    def conforms(self, data_type: DataType) -> Column:
        """Check whether the value matches `data_type`, is null or is missing."""
        value = self.get("variant")
        return self.has_type(data_type) | value.isNull() | is_variant_null(value)

    def has_type(self, data_type: DataType) -> Column:
        """Check whether the value matches `data_type` without type coercion.

        For example, "12" and 1.0 are not integers. Nested fields and elements may be null or
        missing.
        """
        actual_type = schema_of_variant(self.get("variant"))
        match data_type:
            case StructType():
                is_object = self.get("struct<>").isNotNull()
                checks = (
                    self.field(field.name).conforms(field.dataType)
                    for field in data_type
                )
                return reduce(and_, checks, is_object)
            case ArrayType(elementType=StringType()):
                return actual_type.isin("ARRAY<STRING>", "ARRAY<VOID>")
            case ArrayType(elementType=item_type):
                items = self.get("array<variant>")
                return items.isNotNull() & forall(
                    items, lambda x: JsonValue(x).conforms(item_type)
                )
            case StringType():
                return actual_type == "STRING"
            case BooleanType():
                return actual_type == "BOOLEAN"
            case LongType():
                return actual_type == "BIGINT"
            case IntegralType():
                return (actual_type == "BIGINT") & self.get(
                    data_type.simpleString()
                ).isNotNull()
            case FractionalType():
                return actual_type.isin("BIGINT", "DOUBLE") | actual_type.startswith(
                    "DECIMAL"
                )
            case _:
                raise ValueError(
                    f"JSON has no values of type {data_type.simpleString()}"
                )


def parse_column(df: DataFrame, column: str) -> tuple[DataFrame, JsonValue]:
    """Parse a JSON column once; return the DataFrame with a helper column, and the parsed value.

    The value is missing unless the text is exactly one JSON value with no duplicate keys.
    """
    # Spark ignores trailing content after the first value. To detect it, wrap the text in an array
    # followed by its hash: the hash is the second element only if the text is exactly one value.
    sentinel = xxhash64(column)
    wrapped_json = concat(lit("["), column, lit(","), sentinel.cast("string"), lit("]"))
    is_single_value = try_variant_get("_listed", "$[1]", "bigint") == sentinel
    parsed_df = with_column_evaluated_once(df, "_listed", try_parse_json(wrapped_json))
    validated_df = parsed_df.withColumn(
        "_listed", when(is_single_value, col("_listed"))
    )
    return validated_df, JsonValue(col("_listed"), "$[0]")
