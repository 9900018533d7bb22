"""Incrementally updated Parquet tables whose writes are idempotent across replays and restarts."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions.arithmetic import ColumnOrName
from salesmart.operators import merging
from salesmart.operators.cleaning import dedup_by_key
from salesmart.operators.frames import empty_df, union_by_name
from salesmart.operators.joins import bloom_prefilter
from salesmart.operators.slices import search_sorted_bounds
from salesmart.schemas import TEXT, LONG, schema_of
from salesmart.sources.folders import (
    exists,
    find_paths,
    resolve_hadoop_path,
    replace_folder,
    archive_folder,
)

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
FILE_BOUNDS_SCHEMA = schema_of(batch=LONG, sign=LONG, file=TEXT, low=TEXT, high=TEXT)

Files = Mapping[tuple[int, int], Sequence[str]]


class _BatchRange(NamedTuple):
    """The folder of a single batch, or of batches `first` to `last` at compaction `level`."""

    first: int
    last: int
    level: int = 0

    @property
    def folder(self) -> str:
        return (
            f"fold={self.first}_{self.last}_{self.level}"
            if self.level
            else f"batch={self.last}"
        )

    def supersedes(self, other: _BatchRange) -> bool:
        return self.level > other.level and self.first <= other.last <= self.last


@dataclass(frozen=True)
class StoredTable:
    """A table stored as a per-batch changelog under `path/batch=<id>/sign=<1 or -1>`.

    A batch writes only its changes and never modifies earlier files. It is committed once its
    folder has a success marker. A partially written batch is invisible and is rewritten on replay;
    a committed one is skipped. Requires a single writer at a time and increasing batch ids.

    Every `fan_in` folders at one level are compacted into one at the next, so the folder count
    grows logarithmically with the batch count. Compacted rows are sorted by key, and a batch reads
    only the compacted files whose key range contains one of its keys.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType
    fan_in: int = 8
    rows_per_file: int = 2_000_000

    def batches(self) -> list[int]:
        """Return the committed batch ids in order, with only the last of each compacted range."""
        return [batch_range.last for batch_range in self._spans()]

    def next_batch(self) -> int:
        """Return the next batch id, for callers that do not have their own."""
        return max(self.batches(), default=-1) + 1

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(*self._sides(self._all_files(self._spans())))

    def changes(self, batch_id: int | None) -> DataFrame:
        """Return an uncompacted batch's changes with `sign`. The latest is never compacted."""
        uncompacted = [r for r in self._spans() if r == _BatchRange(batch_id, batch_id)]
        return union_by_name(self._sides(self._all_files(uncompacted))).select(
            *self.schema.names, "sign"
        )

    def upsert(self, batch_id: int, rows: DataFrame, *order: ColumnOrName) -> None:
        """Upsert `rows`, keeping the first row per key when sorted by `order`."""
        incoming = self._typed(rows)
        if self._spans():
            existing = self._read_near(incoming)
            self._commit(
                batch_id, merging.upsert_changes(existing, incoming, self.key, *order)
            )
        else:
            self.append(batch_id, dedup_by_key(incoming, self.key, *order))

    def accumulate(self, batch_id: int, deltas: DataFrame) -> None:
        """Apply signed deltas to an aggregate table that has an `orders` column."""
        incoming = self._typed(deltas)
        self._commit(
            batch_id,
            merging.aggregate_changes(self._read_near(incoming), incoming, self.key),
        )

    def replace(self, batch_id: int, keys: DataFrame, rows: DataFrame) -> None:
        """Atomically retract all rows matching `keys` and insert `rows`."""
        self._commit(
            batch_id, merging.replacement_changes(keys.select(*self.key), rows)
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append rows without reading the table. All share one sign, so no sort by it is needed."""

        def write(path: str) -> None:
            self._typed(rows).write.parquet(f"{path}/sign={merging.ADDED}")
            file_system, marker = resolve_hadoop_path(self.spark, f"{path}/_SUCCESS")
            file_system.create(marker).close()

        self._write_batch(batch_id, write)

    def compact(self) -> None:
        """Compact all batches except the latest into one folder, ahead of a read-heavy workload."""
        if len(older_ranges := self._spans()[:-1]) > 1:
            self._fold(older_ranges)

    def _commit(self, batch_id: int, changes: DataFrame) -> None:
        writer = (
            self._typed(changes, "sign")
            .write.options(**SUCCESS_MARKER_OPTIONS)
            .partitionBy("sign")
        )
        self._write_batch(batch_id, writer.parquet)

    def _write_batch(self, batch_id: int, write: Callable[[str], None]) -> None:
        ranges = self._spans()
        if any(r.first <= batch_id <= r.last for r in ranges):
            return
        if ranges and batch_id < ranges[-1].last:
            raise ValueError(f"Batch {batch_id} comes too late for {self.path}.")
        replace_folder(
            self.spark, self.path, _BatchRange(batch_id, batch_id).folder, write
        )
        while (
            len(candidates := [r for r in ranges if r.level == ranges[-1].level])
            >= self.fan_in
        ):
            self._fold(candidates)
            ranges = self._spans()[:-1]

    def _fold(self, ranges: Sequence[_BatchRange]) -> None:
        """Compact `ranges`, committing by writing `bounds`. Inputs remain until the next call."""
        active_ranges = self._spans()
        for superseded in set(self._finished_spans()) - set(active_ranges):
            archive_folder(self.spark, self.path, superseded.folder)
        added, retracted = self._sides(self._all_files(ranges))
        rows = self._current(added, retracted).withColumn("sign", F.lit(merging.ADDED))
        if ranges[0] != active_ranges[0]:
            rows = union_by_name([rows, retracted.select(*self.key, "sign").distinct()])
        compacted = _BatchRange(ranges[0].first, ranges[-1].last, ranges[0].level + 1)
        sort_key = self._sort_key()

        def write(path: str) -> None:
            writer = (
                rows.repartitionByRange(sort_key)
                .sortWithinPartitions("sign", sort_key)
                .write
            )
            writer.option("maxRecordsPerFile", self.rows_per_file).partitionBy(
                "sign"
            ).parquet(path)
            by_file = (
                self.spark.read.schema(rows.schema)
                .parquet(path)
                .groupBy(
                    F.lit(compacted.last).cast(LONG),
                    F.col("sign").cast(LONG),
                    "_metadata.file_name",
                )
            )
            bounds = by_file.agg(F.min(sort_key), F.max(sort_key)).toDF(
                *FILE_BOUNDS_SCHEMA.names
            )
            bounds.write.options(**SUCCESS_MARKER_OPTIONS).parquet(f"{path}/bounds")

        replace_folder(self.spark, self.path, compacted.folder, write)

    def _sort_key(self) -> Column:
        return F.coalesce(F.col(self.key[0]).cast(TEXT), F.lit(""))

    def _typed(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        return rows.select(
            *(F.col(f.name).cast(f.dataType) for f in self.schema), *extra_columns
        )

    def _read_near(self, incoming: DataFrame) -> DataFrame:
        """Read the current rows for the incoming keys, pruning early to limit I/O and shuffle."""
        ranges = self._spans()
        if not ranges:
            return empty_df(self.spark, self.schema)
        files = {
            **self._all_files([r for r in ranges if not r.level]),
            **self._touched_files([r for r in ranges if r.level], incoming),
        }
        prefiltered = (
            bloom_prefilter(df, incoming, self.key) for df in self._sides(files)
        )
        incoming_keys = incoming.select(
            *(F.col(name).alias(f"_{name}") for name in self.key)
        )
        keys_match = [F.equal_null(name, f"_{name}") for name in self.key]
        return self._current(*prefiltered).join(incoming_keys, keys_match, "left_semi")

    def _current(self, added: DataFrame, retracted: DataFrame) -> DataFrame:
        """Return the added rows that no later batch has retracted."""
        retracted = retracted.select(
            *(F.col(c).alias(f"_{c}") for c in (*self.key, "batch"))
        )
        keys_match = [F.equal_null(name, f"_{name}") for name in self.key]
        is_superseded = [*keys_match, F.col("_batch") > F.col("batch")]
        return added.join(retracted, is_superseded, "left_anti").select(
            *self.schema.names
        )

    def _sides(self, files: Files) -> list[DataFrame]:
        """Read added and retracted rows separately so that Spark has a size estimate for each."""
        schema = StructType([*self.schema, *schema_of(batch=LONG, sign=LONG)])
        by_sign = {
            sign: [empty_df(self.spark, schema)]
            for sign in (merging.ADDED, merging.WITHDRAWN)
        }
        for (batch_id, sign), paths in files.items():
            rows = self.spark.read.schema(self.schema).parquet(*paths)
            by_sign[sign].append(
                rows.withColumns({"batch": F.lit(batch_id), "sign": F.lit(sign)})
            )
        return [union_by_name(dfs) for dfs in by_sign.values()]

    def _all_files(self, ranges: Sequence[_BatchRange]) -> Files:
        folders = {
            (batch_range.last, sign): f"{self.path}/{batch_range.folder}/sign={sign}"
            for batch_range in ranges
            for sign in (merging.ADDED, merging.WITHDRAWN)
        }
        return {
            partition: [path]
            for partition, path in folders.items()
            if exists(self.spark, path)
        }

    def _touched_files(
        self, compacted_ranges: Sequence[_BatchRange], incoming: DataFrame
    ) -> Files:
        """Prune compacted files by bucketing the incoming keys on the files' min/max bounds."""
        folders = {r.last: f"{self.path}/{r.folder}" for r in compacted_ranges}
        if not folders:
            return {}
        bounds_paths = (f"{folder}/bounds" for folder in folders.values())
        bounds = (
            self.spark.read.schema(FILE_BOUNDS_SCHEMA).parquet(*bounds_paths).collect()
        )
        splits = sorted(
            {"", *(row.low for row in bounds), *(f"{row.high}\0" for row in bounds)}
        )
        splits_col = F.from_json(F.lit(json.dumps(splits)), "array<string>")
        buckets = incoming.select(
            search_sorted_bounds(self._sort_key(), splits_col, len(splits)) - 1
        )
        matched_starts = sorted(
            splits[index] for (index,) in buckets.distinct().collect()
        )
        files: dict[tuple[int, int], list[str]] = {}
        for batch_id, sign, name, low, high in bounds:
            if bisect_left(matched_starts, low) < bisect_left(
                matched_starts, f"{high}\0"
            ):
                files.setdefault((batch_id, sign), []).append(
                    f"{folders[batch_id]}/sign={sign}/{name}"
                )
        return files

    def _spans(self) -> list[_BatchRange]:
        committed = self._finished_spans()
        return sorted(
            r for r in committed if not any(other.supersedes(r) for other in committed)
        )

    def _finished_spans(self) -> list[_BatchRange]:
        def parse_folder_names(pattern: str) -> list[list[int]]:
            names = (
                path.rpartition("=")[2]
                for path in find_paths(self.spark, self.path, pattern)
            )
            return [list(map(int, name.partition("/")[0].split("_"))) for name in names]

        batches = (
            _BatchRange(batch_id, batch_id)
            for (batch_id,) in parse_folder_names("batch=*/_SUCCESS")
        )
        return [
            *batches,
            *map(_BatchRange._make, parse_folder_names("fold=*/bounds/_SUCCESS")),
        ]
