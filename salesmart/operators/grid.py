"""Multiway join of a fact table to several large dimensions, shuffling the facts only once.

Each dimension is hash-partitioned into slices by its join key, with one task (grid cell) per
combination of slices. A fact row is routed to the one task that holds the slices for all its keys,
and the much smaller dimensions are replicated instead (Afrati and Ullman, "Optimizing Joins in a
Map-Reduce Environment", 2010).
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Based on Spark's size estimate. A task holds one slice per table, so slices stay broadcast-sized.
BYTES_PER_SLICE = 8 << 20


@dataclass(frozen=True)
class JoinGrid:
    """Partitioning for a multiway join. `slices` maps each table's join key to its slice count."""

    slices: Mapping[str, int]

    @classmethod
    def for_sizes(cls, sizes: Mapping[str, int], min_cells: int) -> JoinGrid:
        """Build a grid with at least `min_cells` cells, giving larger tables more slices."""
        slices = {key: size // BYTES_PER_SLICE + 1 for key, size in sizes.items()}
        while math.prod(slices.values()) < min_cells:
            slices[max(slices, key=lambda key: sizes[key] / slices[key])] += 1
        return cls(slices)

    @property
    def cells(self) -> int:
        """The number of grid cells, each of which runs as one task."""
        return math.prod(self.slices.values())

    def copies(self, key: str) -> int:
        """Return a table's replication factor: the number of tasks that receive each slice."""
        return self.cells // self.slices[key]

    def left_join(
        self,
        fact_df: DataFrame,
        tables: Mapping[str, DataFrame],
        hot_keys: Mapping[str, Collection[str]],
        spread_by: str,
    ) -> DataFrame:
        """Left-join each of `tables` on its key, which must have the same type in `fact_df`.

        Dimension rows for `hot_keys` are replicated to every slice. Fact rows with a hot or null
        key are assigned a slice by hashing `spread_by`.
        """
        cell_id = F.lit(0)
        for key, num_slices in self.slices.items():
            is_null_or_hot = F.isnull(key) | F.col(key).isin(list(hot_keys[key]))
            salted_slice = F.pmod(F.xxhash64(F.lit(key), spread_by), num_slices)
            cell_id += F.when(is_null_or_hot, salted_slice).otherwise(
                self._slice(key)
            ) * self._stride(key)
        joined = self._in_cells(fact_df, cell_id)
        for key, table in tables.items():
            replicated = self._copied(table, key, hot_keys[key])
            joined = joined.join(
                replicated.hint("shuffle_hash"), ["_cell", key], "left"
            )
        return joined.drop("_cell")

    def _copied(
        self, table: DataFrame, key: str, hot_keys: Collection[str]
    ) -> DataFrame:
        is_hot = F.col(key).isin(list(hot_keys))
        replica_id = F.col("_copy")
        stride = self._stride(key)
        num_replicas = F.when(is_hot, self.cells).otherwise(self.copies(key))
        replicated = table.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        base_cell_id = (
            replica_id % stride + (replica_id - replica_id % stride) * self.slices[key]
        )
        cell_id = F.when(is_hot, replica_id).otherwise(
            base_cell_id + self._slice(key) * stride
        )
        return self._in_cells(replicated, cell_id).drop("_copy")

    def _slice(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(key), key), self.slices[key])

    def _stride(self, key: str) -> int:
        """Return the place value of `key` in the mixed-radix cell id (one digit per table)."""
        return math.prod(
            num_slices
            for other_key, num_slices in self.slices.items()
            if other_key < key
        )

    def _in_cells(self, df: DataFrame, cell_id: Column) -> DataFrame:
        return df.withColumn("_cell", cell_id.cast("int")).repartitionById(
            self.cells, "_cell"
        )
