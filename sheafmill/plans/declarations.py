"""Collect the datasets and flows declared with `pyspark.pipelines` decorators."""

import runpy
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.pipelines import graph_element_registry
from pyspark.pipelines.flow import Flow
from pyspark.pipelines.output import Output, Sink, StreamingTable
from pyspark.sql import SparkSession

from sheafmill.sources.warehouse import Warehouse


class DeclarationError(ValueError):
    """The declarations are invalid or unsupported and cannot be refreshed."""


class Declarations(graph_element_registry.GraphElementRegistry):
    """An ordered registry of pipeline declarations, validated together by `steps`."""

    def __init__(self) -> None:
        self.items: list[Output | Flow | Path] = []

    def register_output(self, output: Output) -> None:
        self.items.append(output)

    def register_flow(self, flow: Flow) -> None:
        self.items.append(flow)

    def register_sql(self, sql_text: str, file_path: Path) -> None:
        self.items.append(Path(file_path))

    def of_kind(self, kind: type) -> list:
        return [item for item in self.items if isinstance(item, kind)]

    def steps(self, warehouse: Warehouse) -> list[tuple[Flow, Output]]:
        """Pair each flow with its target dataset, or raise one error listing every problem.

        Names are fully qualified before comparison, so `events` and `demo.Events` are the same
        dataset.
        """
        qualify = warehouse.qualify
        outputs = self.of_kind(Output)
        flows = self.of_kind(Flow)
        datasets = {qualify(output.name): output for output in outputs}
        flow_counts = Counter(qualify(flow.target) for flow in flows)

        errors = [
            f"{path}: SQL declarations are unsupported" for path in self.of_kind(Path)
        ]
        errors += [
            f"{sink.name}: external sinks are unsupported"
            for sink in self.of_kind(Sink)
        ]
        for name in _find_duplicates(qualify(output.name) for output in outputs):
            errors.append(f"{name} is declared twice")
        for target, name in _find_duplicates(
            (qualify(flow.target), flow.name) for flow in flows
        ):
            errors.append(f"{target} has two flows named {name}")
        for target, flow_count in flow_counts.items():
            if target not in datasets:
                errors.append(f"{target} is fed by a flow but never declared")
            elif flow_count > 1 and not isinstance(
                datasets[target], StreamingTable | Sink
            ):
                errors.append(f"{target} is a view and takes no append flows")
        if errors:
            raise DeclarationError("; ".join(errors))
        return [(flow, datasets[qualify(flow.target)]) for flow in flows]


@contextmanager
def declare() -> Iterator[Declarations]:
    """Collect the datasets and flows that are declared inside the block."""
    declarations = Declarations()
    with graph_element_registry.graph_element_registration_context(declarations):
        yield declarations


def load_declarations(spark: SparkSession, files: Iterable[str | Path]) -> Declarations:
    """Load declarations from Python files, exposing the session to each as the global `spark`."""
    with declare() as declarations:
        for file in map(Path, files):
            if file.suffix.lower() == ".sql":
                declarations.register_sql(file.read_text(), file)
            else:
                runpy.run_path(str(file), init_globals={"spark": spark})
    return declarations


def _find_duplicates(values: Iterable) -> list:
    return [value for value, count in Counter(values).items() if count > 1]
