"""SQL and Python UDFs registered in the catalog with their documentation."""

import inspect
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, get_type_hints

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sheafmill.functions.text import WORD_CHARACTER
from sheafmill.sources.catalog import create_schema
from sheafmill.sources.names import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    QualifiedName,
    quote_name,
    quote_text,
    unique_name,
)

_SQL_TYPES = {str: "string", int: "bigint", float: "double", bool: "boolean"}


class Parameter(NamedTuple):
    name: str
    data_type: str
    description: str = ""


@dataclass(frozen=True)
class NamedFunction(ABC):
    """A function's name, signature and description. All types are SQL types."""

    name: QualifiedName
    parameters: Sequence[Parameter]
    returns: str
    description: str

    @property
    def identifier(self) -> str:
        """The identifier used to call the function from SQL."""
        return self.name.sql

    @abstractmethod
    def register(self, spark: SparkSession) -> None:
        """Register the function, replacing any existing function with the same name."""

    def drop(self, spark: SparkSession) -> None:
        """Drop the function if it is registered."""
        if spark.catalog.databaseExists(
            quote_name(self.name.catalog, self.name.schema)
        ):
            spark.sql(f"DROP FUNCTION IF EXISTS {self.identifier}")

    def call(self, /, **kwargs: str) -> Column:
        """Call the function registered under this name; each argument is a SQL expression."""
        named_args = ", ".join(
            f"{quote_name(name)} => {value}" for name, value in kwargs.items()
        )
        return expr(f"{self.identifier}({named_args})")


@dataclass(frozen=True)
class SqlFunction(NamedFunction):
    """A SQL UDF stored in the catalog. Spark inlines it, so there is no call overhead."""

    body: str

    def register(self, spark: SparkSession) -> None:
        create_schema(spark, self.name.catalog, self.name.schema)
        signature = ", ".join(
            f"{quote_name(name)} {data_type} COMMENT {quote_text(description)}"
            for name, data_type, description in self.parameters
        )
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {self.identifier}({signature}) RETURNS {self.returns} "
            f"COMMENT {quote_text(self.description)} RETURN {self.body}"
        )

    def drop(self, spark: SparkSession) -> None:
        if spark.catalog.databaseExists(
            quote_name(self.name.catalog, self.name.schema)
        ):
            spark.sql(f"DROP FUNCTION IF EXISTS {self.identifier}")


@dataclass(frozen=True)
class PythonFunction(NamedFunction):
    """A Python UDF evaluated on Arrow batches. Returns null if any argument is null.

    The catalog stores the name, parameters and description, but cannot store Python code. Each
    session must register the body again; until then, calls fail with an explanatory error.
    """

    body: Callable

    @classmethod
    def of(
        cls,
        body: Callable,
        catalog: str = DEFAULT_CATALOG,
        schema: str = DEFAULT_SCHEMA,
    ) -> "PythonFunction":
        """Build a spec from a Python function's name, type hints and docstring."""
        types = {
            name: _SQL_TYPES.get(hint) for name, hint in get_type_hints(body).items()
        }
        names = list(inspect.signature(body).parameters)
        if not (
            names
            and body.__doc__
            and all(types.get(name) for name in [*names, "return"])
        ):
            raise ValueError(
                f"{body.__name__} needs parameters, scalar type hints and a docstring"
            )
        parameters = [Parameter(name, types[name]) for name in names]
        name = QualifiedName.parse(body.__name__, catalog, schema)
        return cls(name, parameters, types["return"], inspect.getdoc(body), body)

    def register(self, spark: SparkSession) -> None:
        body = self.body
        signature = inspect.signature(self.body)
        result_type = to_arrow_type(DataType.fromDDL(self.returns))

        def evaluate_batch(*args: pa.Array, **kwargs: pa.Array) -> pa.Array:
            rows = pa.table(signature.bind(*args, **kwargs).arguments).to_pylist()
            results = [None if None in row.values() else body(**row) for row in rows]
            return pa.array(results, result_type)

        message = quote_text(
            f"The Python body of {self.name} is not registered in this session"
        )
        stub_body = f"CAST(raise_error({message}) AS {self.returns})"
        stub = SqlFunction(
            self.name, self.parameters, self.returns, self.description, stub_body
        )
        stub.register(spark)
        spark.udf.register(
            temp_name := unique_name("body"), arrow_udf(evaluate_batch, self.returns)
        )
        _register_function_override(spark, temp_name, self.name)
        spark.sql(f"DROP TEMPORARY FUNCTION {temp_name}")


def _register_function_override(
    spark: SparkSession, temp_name: str, name: QualifiedName
) -> None:
    """Override the persistent function `name` with a temporary function for this session."""
    # PySpark only registers unqualified names, but the session registry accepts qualified ones too.
    state = spark._jsparkSession.sessionState()
    registry = state.functionRegistry()
    parser = state.sqlParser()
    scala_some = getattr(spark._jvm, "scala.Some")
    identifier_cls = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.FunctionIdentifier"
    )
    func_id = identifier_cls(
        name.name, scala_some(name.schema), scala_some(name.catalog)
    )
    builder = registry.lookupFunctionBuilder(
        parser.parseFunctionIdentifier(temp_name)
    ).get()
    registry.registerFunction(
        func_id, state.catalog().lookupPersistentFunction(func_id), builder
    )


COUNT_WORDS = SqlFunction(
    name=QualifiedName.parse("count_words"),
    parameters=[Parameter("text", "string", "The text whose words are counted.")],
    returns="int",
    description="The number of runs of characters other than white space in a text.",
    body=f"regexp_count(text, {quote_text(WORD_CHARACTER + '+')})",
)
