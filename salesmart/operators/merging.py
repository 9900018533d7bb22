"""Compute the changes needed to merge a batch into a stored table.

A change is a row with a `sign`: 1 inserts the row and -1 retracts what was stored under its key.
An update is a retraction plus an insert. Because retractions carry the old values, a table's
changes are enough to incrementally update its downstream aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import ColumnOrName, total
from salesmart.operators.cleaning import dedup_by_key
from salesmart.operators.frames import explode_rows, union_by_name
from salesmart.operators.grouping import reduce_by_key
from salesmart.session import repartition_if_large

ADDED, WITHDRAWN = 1, -1


def upsert_changes(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Return the changes that upsert `incoming`, keeping the first row per key by `order`.

    Stored rows take precedence on ties, so the merge is idempotent.
    """
    candidates = union_by_name(
        [
            stored.withColumn("sign", F.lit(WITHDRAWN)),
            dedup_by_key(incoming, key, *order).withColumn("sign", F.lit(ADDED)),
        ]
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*key).orderBy(*order, "sign")) == 1
    )
    is_change = F.col("_wins") == (F.col("sign") == ADDED)
    return (
        repartition_if_large(candidates, *key)
        .withColumn("_wins", is_first)
        .filter(is_change)
        .drop("_wins")
    )


def aggregate_changes(
    stored: DataFrame, deltas: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the changes that add `deltas` to stored totals, deleting groups with no `orders`."""
    measures = [name for name in stored.columns if name not in key]
    old_totals = F.struct(
        *(total(name, F.col("_is_old")).alias(name) for name in measures)
    )
    new_totals = F.struct(*(total(name).alias(name) for name in measures))
    unioned = union_by_name([stored.withColumn("_is_old", F.lit(True)), deltas])

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(old_totals.alias("old"), new_totals.alias("new"))

    changed = reduce_by_key(unioned, key, aggregate_totals).filter("old != new")
    change_rows = explode_rows(
        {"sign": F.lit(sign), **{name: F.col(side)[name] for name in measures}}
        for sign, side in ((WITHDRAWN, "old"), (ADDED, "new"))
    )
    return changed.select(*key, change_rows).filter("orders > 0")


def replacement_changes(keys: DataFrame, replacements: DataFrame) -> DataFrame:
    """Return the changes that overwrite all rows stored under `keys` with `replacements`."""
    return union_by_name(
        [
            replacements.withColumn("sign", F.lit(ADDED)),
            keys.withColumn("sign", F.lit(WITHDRAWN)),
        ]
    )


def order_deltas(changes: DataFrame) -> DataFrame:
    """Convert order changes to signed `orders`, `quantity` and `sales` for `aggregate_changes`."""
    signed_qty = F.col("quantity") * F.col("sign")
    return changes.withColumns(
        {
            "orders": F.col("sign"),
            "quantity": signed_qty,
            "sales": signed_qty * F.col("unit_price"),
        }
    )


def diff_snapshots(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with its `action` and `old_`/`new_` non-key columns."""
    measures = [name for name in new.columns if name not in key]
    snapshots = {"old": old, "new": new}
    unioned = union_by_name(
        df.select(*key, F.struct(*measures).alias(s)) for s, df in snapshots.items()
    )
    changed = (
        unioned.groupBy(*key)
        .agg(*(F.max(s).alias(s) for s in snapshots))
        .filter("NOT old <=> new")
    )
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    value_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for side in snapshots
        for name in measures
    )
    return changed.select(*key, action.alias("action"), *value_cols)
