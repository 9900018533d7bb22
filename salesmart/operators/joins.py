"""Join orders to their dimensions, handling dimensions of any size and skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.grid import JoinGrid
from salesmart.operators.grouping import reduce_by_key
from salesmart.session import (
    estimate_input_bytes,
    repartition_if_large,
    shuffle_partitions,
    store,
    estimate_task_count,
)

SALTS_PER_PARTITION = 4
# A 16 MB bit array: the false positive rate is about 1% with ten million keys.
MAX_BLOOM_FILTER_WORDS = 1 << 21
# A broadcast row is several times the size of one word, so pack multiple words into each row.
WORDS_PER_BLOCK = 16
# A stored key takes about four bytes or more, so the filter has at least 16 bits per key.
STORED_BYTES_PER_WORD = 16


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str,
    hot_shares: Mapping[str, float],
    spread_by: str,
) -> DataFrame:
    """Perform a many-to-one shuffle join, salting hot keys to avoid skew.

    Fact rows with a hot key are salted with a hash of `spread_by`, and the matching dimension row
    is replicated once per salt. The salt count scales with the key's share of the rows, which
    keeps replication low. Null keys never match, so they can take any salt. The hash is
    deterministic, so a retried task assigns the same salts.
    """
    max_salts = shuffle_partitions(fact_df.sparkSession) * SALTS_PER_PARTITION
    num_salts = _salt_count(
        F.col(key), {value: share * max_salts for value, share in hot_shares.items()}
    )
    row_hash = F.hash(spread_by)
    salt = F.when(F.col(key).isNull(), row_hash).otherwise(F.pmod(row_hash, num_salts))
    replicated = dim_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted = repartition_if_large(fact_df.withColumn("_piece", salt), key, "_piece")
    return salted.join(replicated, [key, "_piece"], how).drop("_piece")


def _salt_count(key: Column, required_salts: Mapping[str, float]) -> Column:
    """Return the salt count for each key, rounded up to a power of two.

    Rounding limits each row to a few set lookups, regardless of the number of hot keys.
    """
    keys_by_salt_count: dict[int, list[str]] = {}
    for value, num_salts in required_salts.items():
        keys_by_salt_count.setdefault(
            2 ** math.ceil(math.log2(max(num_salts, 1))), []
        ).append(value)
    cases = (
        F.when(key.isin(values), num_salts)
        for num_salts, values in keys_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    The Bloom filter is capped at `MAX_BLOOM_FILTER_WORDS` words, so it is safe to broadcast for any
    number of keys. Too many keys only raise the false positive rate. Null keys match each other,
    and both sides must have the same key types.
    """
    return df.join(*_build_bloom_filter(keys_df, key), "left_semi")


def split_possible_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows known to have a unique key and possible duplicates.

    Rows with the same key always stay together. Only key hashes are shuffled, which pays off if
    the rows are next shuffled by a different key.
    """
    hashed = df.withColumn("_digest", F.xxhash64(*key))

    def find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
        return hashes.groupBy("_digest").count().filter("count > 1").select("_digest")

    duplicate_hashes = store(
        reduce_by_key(hashed.select("_digest"), ["_digest"], find_duplicate_hashes)
    )
    blocks, might_contain = _build_bloom_filter(duplicate_hashes, ["_digest"])
    unique, candidates = (
        hashed.join(blocks, might_contain, how) for how in ("left_anti", "left_semi")
    )
    return unique.drop("_digest"), candidates.drop("_digest")


def _build_bloom_filter(
    keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the blocks of a Bloom filter and the join condition that tests membership.

    The driver holds the filter, so it is sized from the input size of `keys_df` when known.
    """
    num_words = min(
        math.ceil(estimate_input_bytes(keys_df) / STORED_BYTES_PER_WORD)
        or MAX_BLOOM_FILTER_WORDS,
        MAX_BLOOM_FILTER_WORDS,
    )
    key_hash = F.xxhash64(*key)
    block_index = F.pmod(key_hash, math.ceil(num_words / WORDS_PER_BLOCK))
    word_index = F.pmod(F.shiftright(key_hash, 56), WORDS_PER_BLOCK).cast("int")
    bit_offsets = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (32, 40, 48)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    key_masks = keys_df.select(
        block_index.alias("_block"), word_index.alias("word"), mask.alias("mask")
    )
    word_exprs = ", ".join(
        f"bit_or(if(word = {n}, mask, 0))" for n in range(WORDS_PER_BLOCK)
    )
    blocks = key_masks.groupBy("_block").agg(F.expr(f"array({word_exprs}) AS _words"))
    might_contain = (block_index == F.col("_block")) & (
        mask.bitwiseAND(F.get("_words", word_index)) == mask
    )
    return F.broadcast(blocks), might_contain


@dataclass(frozen=True, eq=False)
class KeyFrequencies:
    """Value frequencies for each of the `keys` columns in `rows`, computed lazily in one scan."""

    rows: DataFrame
    keys: Collection[str]

    @cached_property
    def _counts(self) -> DataFrame:
        grouped = self.rows.groupingSets([[key] for key in self.keys], *self.keys)
        return store(grouped.agg(F.count("*").alias("uses")))

    @cached_property
    def _hot(self) -> list[Row]:
        total_count = self._counts.agg(F.sum("uses")).scalar()
        shares = self._counts.withColumn(
            "share", F.col("uses") * len(self.keys) / total_count
        )
        max_salts = shuffle_partitions(self.rows.sparkSession) * SALTS_PER_PARTITION
        return shares.filter(F.col("share") > 1 / max_salts).collect()

    def values(self, key: str) -> DataFrame:
        """Return the distinct non-null values of `key`."""
        return self._counts.filter(F.isnotnull(key)).select(key)

    def hot_shares(self, key: str) -> dict[str, float]:
        """Return the share of rows for each hot value of `key`.

        A value is hot if it fills over a quarter of a partition, which bounds the result size.
        """
        return {row[key]: row.share for row in self._hot if row[key] is not None}


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table with one row per `key`, and the fact rows that reference it.

    `referring_rows` must contain every key that will be looked up. It is only scanned if the table
    is too large to broadcast, and should be cheap to read: raw entries work as well as cleaned
    orders. Pass a shared `KeyFrequencies` instead to reuse that scan across dimensions.
    `spread_by` is the fact column used for salting, and should vary within a key.
    """

    table: DataFrame
    key: str
    referring_rows: DataFrame | KeyFrequencies
    spread_by: str = "row_id"

    def referred_by(self, rows: DataFrame | KeyFrequencies) -> Dimension:
        """Return a copy for looking up different fact rows, such as a streaming micro-batch."""
        return replace(self, referring_rows=rows)

    def spread(self, column: str) -> Dimension:
        """Return a copy that salts its joins on `column`."""
        return replace(self, spread_by=column)

    @cached_property
    def usage(self) -> KeyFrequencies:
        """The join key frequencies in `referring_rows`."""
        rows = self.referring_rows
        return (
            rows
            if isinstance(rows, KeyFrequencies)
            else KeyFrequencies(rows, [self.key])
        )

    @cached_property
    def few_unknown_keys(self) -> DataFrame | None:
        """Referenced keys that are missing from the dimension.

        None unless they can be broadcast and the dimension's own keys cannot.
        """
        known_keys = self.table.select(self.key)
        if broadcast_limit(known_keys.sparkSession) < 0 or fits_broadcast(known_keys):
            return None
        unknown_keys = store(
            self.usage.values(self.key).join(known_keys, self.key, "left_anti")
        )
        return unknown_keys if fits_broadcast(unknown_keys) else None

    def attributes(self, requested: Collection[str]) -> list[str]:
        """Return the `requested` non-key columns that this dimension provides."""
        return [
            name
            for name in self.table.columns
            if name in requested and name != self.key
        ]

    def needs_shuffle(self, *columns: str) -> bool:
        """Return whether looking up `columns` (or checking keys, if none) needs a shuffle."""
        if fits_broadcast(self.table.select(self.key, *columns)):
            return False
        return bool(columns) or self.few_unknown_keys is None

    def join(
        self, df: DataFrame, *columns: str | Column, how: str = "left"
    ) -> DataFrame:
        """Join `columns` to `df`, using a broadcast join if they fit or else a salted join."""
        dim_df = self.table.select(self.key, *columns)
        if fits_broadcast(dim_df):
            return df.join(F.broadcast(dim_df), self.key, how)
        hot_shares = self.usage.hot_shares(self.key)
        return salted_join(df, dim_df, self.key, how, hot_shares, self.spread_by)

    def keep_known(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose key exists in the dimension."""
        if self.few_unknown_keys is None:
            return self.join(df, how="left_semi")
        return self.mark_known(df).filter("is_known").drop("is_known")

    def mark_known(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left-join `columns` and add an `is_known` flag for keys that exist in the dimension.

        If no columns are requested, a small set of unknown keys can be broadcast in place of a
        large dimension, which avoids shuffling `df`.
        """
        unknown_keys = None if columns else self.few_unknown_keys
        if unknown_keys is None:
            flagged = self.join(df, *columns, F.lit(True).alias("is_known"))
            default_flag = F.lit(False)
        else:
            unknown_flags = F.broadcast(
                unknown_keys.withColumn("is_known", F.lit(False))
            )
            flagged = df.join(unknown_flags, self.key, "left")
            default_flag = F.isnotnull(self.key)
        return flagged.withColumn("is_known", F.coalesce("is_known", default_flag))


def star_join(
    orders: DataFrame, dimensions: Iterable[Dimension], attributes: Collection[str] = ()
) -> DataFrame:
    """Keep the orders whose ids exist in every dimension and add the requested attributes."""
    sequential_dims, multiway_dims = _plan_dimension_joins(
        orders, list(dimensions), attributes
    )
    for dimension in sequential_dims:
        if columns := dimension.attributes(attributes):
            orders = dimension.join(orders, *columns, how="inner")
        else:
            orders = dimension.keep_known(orders)
    if multiway_dims:
        orders = (
            _join_in_single_shuffle(orders, multiway_dims, attributes)
            .filter("_misses = 0")
            .drop("_misses")
        )
    return orders


def related_lookup(
    orders: DataFrame, dimensions: Iterable[Dimension], attributes: Collection[str] = ()
) -> DataFrame:
    """Left-join the requested attributes to the orders. Null or unknown ids yield nulls."""
    attribute_dims = [
        dimension for dimension in dimensions if dimension.attributes(attributes)
    ]
    sequential_dims, multiway_dims = _plan_dimension_joins(
        orders, attribute_dims, attributes
    )
    for dimension in sequential_dims:
        orders = dimension.join(orders, *dimension.attributes(attributes))
    return (
        _join_in_single_shuffle(orders, multiway_dims, attributes).drop("_misses")
        if multiway_dims
        else orders
    )


def lookup_with_unmatched_count(
    orders: DataFrame, dimensions: Iterable[Dimension], attributes: Collection[str] = ()
) -> DataFrame:
    """Like `related_lookup`, but also count each order's null or unknown ids in `unmatched_ids`.

    Broadcast attributes are joined last to keep them out of any shuffle.
    """

    def join_dimension(df: DataFrame, dimension: Dimension) -> DataFrame:
        flagged = dimension.mark_known(df, *dimension.attributes(attributes))
        unmatched_count = F.expr("unmatched_ids + if(is_known, 0, 1)")
        return flagged.withColumn("unmatched_ids", unmatched_count).drop("is_known")

    sequential_dims, multiway_dims = _plan_dimension_joins(
        orders, list(dimensions), attributes
    )
    attribute_dims = [d for d in sequential_dims if d.attributes(attributes)]
    broadcast_dims = [
        d for d in attribute_dims if not d.needs_shuffle(*d.attributes(attributes))
    ]
    orders = orders.withColumn("unmatched_ids", F.lit(0).cast("long"))
    orders = reduce(
        join_dimension, (d for d in sequential_dims if d not in broadcast_dims), orders
    )
    if multiway_dims:
        joined = _join_in_single_shuffle(orders, multiway_dims, attributes)
        unmatched_count = F.expr("unmatched_ids + _misses")
        orders = joined.withColumn("unmatched_ids", unmatched_count).drop("_misses")
    return reduce(join_dimension, broadcast_dims, orders)


def _plan_dimension_joins(
    orders: DataFrame, dimensions: Sequence[Dimension], attributes: Collection[str]
) -> tuple[list[Dimension], list[Dimension]]:
    """Split dimensions into those joined sequentially and those joined in a single shuffle.

    The largest are dropped from the multiway join until replicating the rest costs no more than
    the shuffles it saves.
    """
    dtypes = dict(orders.dtypes)
    same_type_dims = {
        d.key: d for d in dimensions if dtypes.get(d.key) == dict(d.table.dtypes)[d.key]
    }
    shuffle_dims = [
        d for d in same_type_dims.values() if d.needs_shuffle(*d.attributes(attributes))
    ]
    sizes = {
        key: estimated_bytes(table)
        for key, table in _project_dimensions(shuffle_dims, attributes).items()
    }
    while len(sizes) > 1:
        grid = _build_join_grid(orders, sizes)
        replicated_bytes = sum(
            size * (grid.copies(key) - 1) for key, size in sizes.items()
        )
        if replicated_bytes <= (len(sizes) - 1) * estimate_input_bytes(orders):
            multiway_dims = [same_type_dims[key] for key in sizes]
            return [d for d in dimensions if d not in multiway_dims], multiway_dims
        del sizes[max(sizes, key=sizes.get)]
    return list(dimensions), []


def _project_dimensions(
    dimensions: Iterable[Dimension], attributes: Collection[str]
) -> dict[str, DataFrame]:
    return {d.key: d.table.select(d.key, *d.attributes(attributes)) for d in dimensions}


def _build_join_grid(orders: DataFrame, sizes: Mapping[str, int]) -> JoinGrid:
    """Build the join grid. Orders only stream through it, so half the usual task count suffices."""
    return JoinGrid.for_sizes(sizes, estimate_task_count(orders, 1 / 2))


def _join_in_single_shuffle(
    orders: DataFrame, dimensions: Sequence[Dimension], attributes: Collection[str]
) -> DataFrame:
    """Left-join the requested attributes and count null or unknown ids in `_misses`."""
    tables = _project_dimensions(dimensions, attributes)
    grid = _build_join_grid(
        orders, {key: estimated_bytes(table) for key, table in tables.items()}
    )
    flag_cols = {key: f"_has_{key}" for key in tables}
    flagged = {
        key: table.withColumn(flag_cols[key], F.lit(True))
        for key, table in tables.items()
    }
    hot_keys = {d.key: d.usage.hot_shares(d.key) for d in dimensions}
    joined = grid.left_join(orders, flagged, hot_keys, dimensions[0].spread_by)
    unmatched_count = sum(
        F.isnull(flag_col).cast("long") for flag_col in flag_cols.values()
    )
    return joined.withColumn("_misses", unmatched_count).drop(*flag_cols.values())


def nullify_unknown_ids(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Set ids missing from the dimension to null, so they group as a single unknown member."""
    known_id = F.when(F.col("is_known"), F.col(dimension.key))
    return dimension.mark_known(df).withColumn(dimension.key, known_id).drop("is_known")


def attach_attributes(
    summary: DataFrame, dimension: Dimension, *columns: str
) -> DataFrame:
    """Inner-join attributes to aggregated rows. With few rows per key, no salting is needed."""
    return summary.join(dimension.table.select(dimension.key, *columns), dimension.key)
