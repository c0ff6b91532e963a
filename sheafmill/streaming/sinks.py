"""Exactly-once streaming sinks for warehouse tables.

Spark's built-in file sink tracks its output folder with its own metadata log, which hides batch
appends and makes a second stream into the same folder lose batches. These sinks produce a plain
table that any number of batch or streaming flows can write to, one at a time.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from sheafmill.sources.filesystem import FileSystem
from sheafmill.sources.folders import Layout
from sheafmill.sources.history import WriteRecord
from sheafmill.sources.inputs import create_empty_df
from sheafmill.sources.warehouse import Warehouse

DEFAULT_FLOW = "default"


def process_available_batches(
    warehouse: Warehouse,
    stream: DataFrame,
    table: str,
    write_batch: Callable[[DataFrame, str | None], None],
    flow: str = DEFAULT_FLOW,
    output_mode: str = "append",
) -> None:
    """Call `write_batch` on each micro-batch available since the flow's checkpoint, then stop.

    `write_batch` writes to `table`. It receives each batch with a write id that is stable across
    retries and unique to that batch, even under a new checkpoint. If there has never been any
    input, it is called once with an empty batch so that the table is created.
    """
    checkpoint = warehouse.checkpoint_folder(table, flow)
    fs = FileSystem(warehouse.spark)

    def write_batch_with_id(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(fs.read_text(f"{checkpoint}/metadata"))["id"]
        write_batch(batch, f"{query_id}_{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).trigger(availableNow=True)
    writer.foreachBatch(write_batch_with_id).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
    if warehouse.exists(table):
        warehouse.register(table)
    else:
        write_batch(create_empty_df(warehouse.spark, stream.schema), None)


def append_stream(
    warehouse: Warehouse,
    stream: DataFrame,
    table: str,
    flow: str = DEFAULT_FLOW,
    layout: Layout | None = None,
    on_write: Callable[[WriteRecord], None] | None = None,
) -> None:
    """Append a stream's new rows to `table`, using a separate checkpoint for each `flow`.

    `on_write` is called after each batch is written, before it is committed to the checkpoint.
    """

    def write_batch(batch: DataFrame, write_id: str | None) -> None:
        write = warehouse.append(batch, table, layout, write_id)
        if on_write:
            on_write(write)

    process_available_batches(warehouse, stream, table, write_batch, flow)


def publish_stream(warehouse: Warehouse, aggregate: DataFrame, table: str) -> None:
    """Overwrite `table` with the complete result of a low-cardinality streaming aggregation."""

    def write_batch(result: DataFrame, _: str | None) -> None:
        warehouse.publish(result, table)

    process_available_batches(
        warehouse, aggregate, table, write_batch, output_mode="complete"
    )
