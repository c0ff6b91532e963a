"""Handle reloaded source files: select the latest load and detect changes between loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, sort_array, when

from sheafmill.operators.chunks import KEY, has_key
from sheafmill.operators.skew import join_by_key
from sheafmill.session import MaterializedTable, materialize


def find_newer_loads(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return (source, load_no, stored_load) for sources that are new or newer in `batch`."""
    incoming_loads = batch.filter(col("source").isNotNull()).select("source", "load_no")
    stored_loads = stored.select("source", col("load_no").alias("stored_load"))
    return (
        incoming_loads.unionByName(stored_loads, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.max("load_no").alias("load_no"), F.max("stored_load").alias("stored_load")
        )
        .filter(col("stored_load").isNull() | (col("load_no") > col("stored_load")))
    )


def replace_sources(
    stored: DataFrame, batch: DataFrame, loads: MaterializedTable
) -> DataFrame:
    """Replace all stored chunks of each source in `loads` with that load's chunks from `batch`."""
    unchanged = join_by_key(stored, loads.rows, ["source"], "anti", loads.is_small)
    replacements = join_by_key(
        batch, loads.rows, ["source", "load_no"], "semi", loads.is_small
    )
    return unchanged.unionByName(replacements).select(*stored.columns)


def diff_last_two_loads(chunks: DataFrame) -> DataFrame:
    """Compare each source's last two loads, chunk by chunk.

    Returns (source, chunk_id, old_load, new_load, change_kind) for the chunks that were "added",
    "removed" or "changed". Duplicate ids within a load resolve to the maximum text. Reloaded
    sources are identified first to avoid aggregating the text of sources loaded only once.
    """
    valid_chunks = chunks.filter(has_key() & col("text").isNotNull())
    loads_desc = sort_array(collect_set("load_no"), asc=False)
    last_two_loads = valid_chunks.groupBy("source").agg(
        get(loads_desc, 1).alias("old_load"), get(loads_desc, 0).alias("new_load")
    )
    reloaded_sources = materialize(last_two_loads.filter(col("old_load").isNotNull()))

    load_no, text = col("load_no"), col("text")
    old, new = (
        F.max(when(load_no == col(side), text)) for side in ("old_load", "new_load")
    )
    kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    return (
        join_by_key(valid_chunks, reloaded_sources, ["source"])
        .filter(load_no >= col("old_load"))
        .groupBy(*KEY, "old_load", "new_load")
        .agg(kind.alias("change_kind"))
        .filter(col("change_kind").isNotNull())
    )
