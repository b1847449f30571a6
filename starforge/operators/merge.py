"""Upsert and merge operators with null-safe key matching."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from starforge.operators.joins import left_join, semi_join, anti_join
from starforge.sinks.scratch import materialize
from starforge.sinks.versioned import MicroBatch, VersionedTable

OUTCOME_COLUMN = "outcome"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any ``aggregates`` over the key's rows.

    Uses an aggregation rather than a window, so a skewed key is reduced before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    latest = F.max(struct(*order_by, *value_cols)).alias("_latest")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest, *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
    )


def upsert_into(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    batch: MicroBatch | None = None,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert one row per key, rewriting only the affected partitions.

    ``combine``, if given, reduces a key's existing and incoming rows to the row to store.
    """
    if batch is None or not table.has_applied(batch):
        _apply_upsert(table, materialize(changes, "changes"), keys, batch, combine)


def merge_into(
    table: VersionedTable, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``upsert_into``, but return the whole table with this merge's ``outcome`` for each row.

    A change replaces all rows with its key (``updated``) or is added (``inserted``). All other rows
    are ``kept``, including duplicates. The outcome is not persisted, so the schema is unchanged.
    """
    changes = materialize(changes, "changes")
    previous_df = _apply_upsert(table, changes, keys)
    existing_keys = (
        previous_df.select(*keys).distinct().withColumn(OUTCOME_COLUMN, lit(UPDATED))
    )
    outcomes = left_join(changes.select(*keys), existing_keys, keys).fillna(
        {OUTCOME_COLUMN: INSERTED}
    )
    return left_join(table.read(), outcomes, keys).fillna({OUTCOME_COLUMN: KEPT})


def _apply_upsert(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    batch: MicroBatch | None = None,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply the changes and return the previous contents of the affected partitions."""
    if table.slice_by not in (None, *keys):
        raise ValueError(
            f"the key must include {table.slice_by}, by which the table is stored"
        )
    table.create_if_absent(changes.schema)
    affected_df = table.read().filter(table.touched_by(changes))
    unchanged_df = anti_join(affected_df, changes, keys)
    if combine is not None:
        changes = combine(semi_join(affected_df, changes, keys).unionByName(changes))
    if table.slice_by is not None:
        # Rebalance so that each task does not write a small file to every partition.
        changes = changes.hint("rebalance", table.slice_by)
    table.replace_slices(unchanged_df.unionByName(changes), batch)
    return affected_df
