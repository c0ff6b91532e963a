"""Refresh declared datasets according to their declaration and query type.

| Declaration                        | Batch query            | Streaming query        |
| ---------------------------------- | ---------------------- | ---------------------- |
| `temporary_view`                   | registered, not stored | registered, not stored |
| `materialized_view`                | overwritten            | rejected               |
| `table`                            | overwritten            | appended incrementally |
| `append_flow` to a streaming table | appended on every run  | appended incrementally |
"""

from typing import NamedTuple

from pyspark.pipelines.flow import Flow
from pyspark.pipelines.output import Output, StreamingTable, Table
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sheafmill.plans.declarations import DeclarationError, Declarations
from sheafmill.session import settings
from sheafmill.sources.evolution import evolve_schema
from sheafmill.sources.folders import DEFAULT_LAYOUT, Layout
from sheafmill.sources.warehouse import Warehouse
from sheafmill.streaming.sinks import append_stream


class RefreshReport(NamedTuple):
    datasets: int
    flows: int


class FlowFailedError(RuntimeError):
    """A flow failed. Earlier flows are not rolled back, and later flows did not run."""

    def __init__(self, flow: Flow, completed: int):
        super().__init__(
            f"Flow {flow.name} into {flow.target} failed after {completed} finished"
        )
        self.flow = flow.name


def refresh(warehouse: Warehouse, declarations: Declarations) -> RefreshReport:
    """Run the flows in declaration order, stopping at the first failure.

    The warehouse provides the checkpoint root and the default catalog and schema, which flows also
    use to resolve unqualified table names. Declarations are validated before any write. A flow's
    Spark configuration applies only while its own query is built and written.
    """
    steps = declarations.steps(warehouse)
    with warehouse.as_default():
        for completed, (flow, dataset) in enumerate(steps):
            try:
                with settings(warehouse.spark, flow.spark_conf):
                    _run_flow(warehouse, flow, dataset)
            except DeclarationError:
                raise
            except Exception as error:
                raise FlowFailedError(flow, completed) from error
    return RefreshReport(len(declarations.of_kind(Output)), len(steps))


def _run_flow(warehouse: Warehouse, flow: Flow, dataset: Output) -> None:
    match flow.func(), dataset:
        case DataFrame() as df, Table():
            _write_flow_output(warehouse, df, flow, dataset)
        case DataFrame() as df, _:
            df.createOrReplaceTempView(dataset.name)
        case other, _:
            raise DeclarationError(
                f"{flow.name} gave a {type(other).__name__} instead of rows"
            )


def _write_flow_output(
    warehouse: Warehouse, df: DataFrame, flow: Flow, table: Table
) -> None:
    if schema := table.schema:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = df.to(evolve_schema(schema, df.schema))
    layout = _build_layout(table)
    if not df.isStreaming:
        write = warehouse.publish if flow.name == table.name else warehouse.append
        write(df, table.name, layout)
    elif isinstance(table, StreamingTable):
        append_stream(warehouse, df, table.name, flow.name, layout)
    else:
        raise DeclarationError(
            f"The materialized view {table.name} cannot read a stream"
        )


def _build_layout(table: Table) -> Layout:
    comment = {"comment": table.comment} if table.comment else {}
    return Layout(
        file_format=table.format or DEFAULT_LAYOUT.file_format,
        partition_by=table.partition_cols or (),
        sort_by=table.cluster_by or (),
        properties={**table.table_properties, **comment},
    )
