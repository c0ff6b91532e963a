"""Upserts that keep the latest row per key in a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from sheafmill.jobs.partitions import rewrite_partitions
from sheafmill.operators.groups import latest_per_key
from sheafmill.operators.skew import join_by_key
from sheafmill.session import (
    estimate_size_bytes,
    can_broadcast,
    interim_tables,
    materialize_with_stats,
)
from sheafmill.sources.folders import DEFAULT_LAYOUT, Layout
from sheafmill.sources.history import WriteRecord
from sheafmill.sources.warehouse import Warehouse

# Below this batch-to-table size ratio, it is cheaper to filter to the batch keys before shuffling.
_SMALL_BATCH_RATIO = 0.1


def upsert(
    warehouse: Warehouse,
    batch_df: DataFrame,
    table: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: str | None = None,
) -> WriteRecord | None:
    """Insert new keys into `table` and update existing keys for which the batch has a newer row.

    Late, duplicate and replayed rows never overwrite a newer existing row, and a batch with no
    changes writes nothing. With `partition_by` (an integer or date column), only the affected
    partitions are rewritten; otherwise the whole table is.
    """
    if (existing_df := warehouse.read_for_update(table)) is None:
        layout = (
            Layout(partition_by=[partition_by], gather=True)
            if partition_by
            else DEFAULT_LAYOUT
        )
        return warehouse.publish(
            latest_per_key(batch_df, keys, order_by), table, layout
        )

    with interim_tables(warehouse.spark) as store:
        candidates_df = _get_candidate_rows(existing_df, batch_df, keys)
        changes = materialize_with_stats(
            _detect_changes(candidates_df, batch_df, keys, order_by), store
        )

        def apply_changes(df: DataFrame) -> DataFrame:
            keyed_df = df.withColumn("_key", struct(*keys))
            unchanged_df = join_by_key(
                keyed_df, changes.rows, ["_key"], "anti", changes.is_small
            )
            return unchanged_df.drop("_key").unionByName(
                changes.rows.select("winner.*")
            )

        if not changes.row_count:
            return None
        if partition_by is None:
            return warehouse.publish(apply_changes(existing_df), table)
        affected_df = changes.rows.select(
            inline(array_compact(array("winner", "loser")))
        )
        return rewrite_partitions(
            warehouse, table, affected_df.select(partition_by), apply_changes
        )


def filter_to_key_range(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter existing rows to those whose integer `key` is within the batch's key range.

    The bounds are pushed down to the scan, so when ids increase over time, older files are skipped
    using their statistics. Null keys are retained. Non-integer keys are not filtered.
    """
    if not all(
        isinstance(df.schema[key].dataType, IntegralType)
        for df in (existing_df, batch_df)
    ):
        return existing_df
    min_key, max_key = batch_df.select(F.min(key), F.max(key)).first()
    return existing_df.filter(col(key).between(min_key, max_key) | isnull(key))


def _get_candidate_rows(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the existing rows whose key appears in the batch."""
    if estimate_size_bytes(batch_df) >= _SMALL_BATCH_RATIO * estimate_size_bytes(
        existing_df
    ):
        return existing_df
    existing_df = filter_to_key_range(existing_df, batch_df, keys[0])
    if not can_broadcast(batch_df):
        return existing_df
    # Wrapping the keys in a struct makes the join null-safe, matching groupBy semantics.
    join_key = struct(*keys).alias("_key")
    batch_keys = broadcast(batch_df.select(join_key).distinct())
    return (
        existing_df.select("*", join_key).join(batch_keys, "_key", "semi").drop("_key")
    )


def _detect_changes(
    existing_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return each changed `_key`, its new row (`winner`) and its previous row (`loser`), if any."""
    row_struct = struct(
        *order_by, *(name for name in batch_df.columns if name not in order_by)
    )
    flagged_df = existing_df.withColumn("_stored", lit(True))
    combined_df = flagged_df.unionByName(batch_df.withColumn("_stored", lit(False)))
    return (
        combined_df.groupBy(*keys)
        .agg(
            F.max(row_struct).alias("winner"),
            F.max(when(col("_stored"), row_struct)).alias("loser"),
        )
        .filter(~col("winner").eqNullSafe(col("loser")))
        .select(struct(*keys).alias("_key"), "winner", "loser")
    )
