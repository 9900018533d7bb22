"""Weighted mixing of corpus sources into shuffled shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.prefix_sums import prefix_sums
from salesmart.llm.scratch import ScratchDir, materialize_result
from salesmart.llm.splitting_tree import MAX_BLOCKS, SplittingTree
from salesmart.llm.text import document_key, select_documents, text_or_empty, word_count

MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float]
WeightRule = Callable[[Sequence[Source]], Weights]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix that targets `scale` times the corpus word count.

    Each document is sampled at most `max_repeats` times. `weights` maps sources to weights, or is a
    function that builds that mapping from the sorted sources. Sources without a weight are
    excluded. A shard holds up to `shard_blocks` blocks of `block_words` words; the block size is
    increased if the block count would otherwise reach a billion.
    """

    weights: Weights | WeightRule
    scale: float = 1.0
    max_repeats: int = 2
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "scale must not be negative, and repeats and sizes at least 1."
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Compute the target word count per source, redistributing any shortfall by weight."""
        raw_weights = (
            self.weights(list(sizes)) if callable(self.weights) else self.weights
        )
        weights = {
            source: Fraction(raw_weights[source])
            for source in sizes
            if raw_weights.get(source, 0) > 0
        }
        remaining_words = Fraction(str(self.scale)) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            fair_share = remaining_words * weights[source] / remaining_weight
            targets[source] = min(
                fair_share, Fraction(self.max_repeats * sizes[source])
            )
            remaining_words -= targets[source]
            remaining_weight -= weights[source]
        return targets


def cyclic_weights(*pattern: float) -> WeightRule:
    """Return a rule that assigns weights to the sources in order by cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


@dataclass(frozen=True)
class MixPlan:
    """Sampling and shard assignments for a mix, without the document text.

    `stream` contains every input row, keyed by `position`. `draws` contains one row each time an
    input row is sampled, with the repetition number as `epoch` and the assigned `shard` and `slot`.
    """

    stream: DataFrame
    draws: DataFrame

    def accounts(self) -> DataFrame:
        """Return each input row with its `shards` and word count `taken`, including repeats."""
        shards = F.sort_array(F.collect_list("shard")).alias("shards")
        joined = self.stream.join(
            self.draws.groupBy("position").agg(shards), "position", "left"
        )
        with_shards = joined.withColumn("shards", F.coalesce("shards", F.array()))
        sampled_words = (F.col("size") * F.size("shards")).alias("taken")
        metadata_cols = ("document.doc_id", "source", "size", "source_size", "target")
        return with_shards.select(*metadata_cols, sampled_words, "shards")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents, partitioned by shard and sorted by slot.

        `docs` must be the table the plan was built from. `epoch`, `shard` and `slot` overwrite any
        existing columns of those names.
        """
        sampled_docs = select_documents(docs, self.draws.drop("position"), "source")
        return sampled_docs.repartition("shard").sortWithinPartitions("shard", "slot")


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Deterministically plan each document's repeat count and shard assignments.

    Each source is cycled through in a seeded random order until it reaches its target. Documents
    are never split, so a source misses its target by at most half a document. The stream is divided
    into an exact quota of blocks, a `SplittingTree` assigns the blocks to shards, and documents are
    shuffled within each shard. No step partitions rows by source, so a dominant source causes no
    skew.

    A null source is treated as a separate source and sorts last. Null texts and texts without words
    have size 0 and are never sampled. Duplicate rows and null ids are treated as ordinary
    documents. Empty input returns no rows, and other columns are ignored. Raises `ValueError` if
    there are more than `MAX_SOURCES` sources.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        document_key("source").alias("document"),
        F.col("source").cast("string"),
        word_count(text_or_empty()).alias("size"),
    )
    with ScratchDir(spark) as scratch:
        materialized = scratch.store(doc_sizes)
        source_sizes = _collect_source_sizes(materialized)
        targets = config.targets(source_sizes)
        sources = F.broadcast(_build_source_table(spark, source_sizes, targets))
        enriched = materialized.join(
            sources, F.col("source").eqNullSafe(F.col("name"))
        ).drop("name")
        shuffle_key = F.xxhash64(F.lit(config.seed), "document").alias("lot")
        stream = materialize_result(
            prefix_sums(
                enriched, F.struct("source_no", shuffle_key, "document"), F.col("size")
            )
        )
    return MixPlan(
        stream, _assign_blocks(_explode_epochs(stream), list(targets.values()), config)
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    rows = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh at most {MAX_SOURCES} sources. Group them first."
        )
    return dict(rows)


def _build_source_table(
    spark: SparkSession, sizes: Mapping[Source, int], targets: Mapping[Source, Fraction]
) -> DataFrame:
    columns = {
        "name": pa.array(list(sizes), pa.string()),
        "source_no": pa.array(range(len(sizes)), pa.int64()),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "source_start": pa.array([0, *accumulate(sizes.values())][:-1], pa.int64()),
        "target": pa.array(map(float, targets.values()), pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _explode_epochs(stream: DataFrame) -> DataFrame:
    """Emit one row per `epoch` in which a document's `middle` word offset is below the target."""
    midpoint = F.col("offset") - F.col("source_start") + F.shiftright("size", 1)
    within_target = stream.withColumn("middle", midpoint).filter(
        "size > 0 AND middle < target"
    )
    last_epoch = F.expr("(ceil(target) - 1 - middle) DIV source_size")
    draws = within_target.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    return draws.withColumn(
        "middle", F.col("epoch") * F.col("source_size") + F.col("middle")
    )


def _assign_blocks(
    draws: DataFrame, targets: Sequence[Fraction], config: MixConfig
) -> DataFrame:
    """Assign each draw to the block containing its middle word, then to a shard and slot."""
    block_words = max(
        config.block_words, math.ceil(sum(targets) / (MAX_BLOCKS - MAX_SOURCES))
    )
    quotas = tuple(math.ceil(target / block_words) for target in targets)
    tree = SplittingTree(
        quotas, math.ceil(sum(quotas) / config.shard_blocks), config.seed
    )

    def generate_shard_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                sources, blocks = tree.blocks(shard)
                shards = np.full(len(blocks), shard, np.int32)
                yield pa.record_batch(
                    {"source_no": sources, "block": blocks, "shard": shards}
                )

    shards = draws.sparkSession.range(tree.shards)
    shard_blocks = shards.mapInArrow(
        generate_shard_blocks, "source_no long, block long, shard int"
    )
    block = F.expr(f"middle DIV {block_words}")
    # Force a sort-merge join: Spark sizes this large table by shard count and would broadcast it.
    assigned = draws.withColumn("block", block).join(
        shard_blocks.hint("merge"), ["source_no", "block"]
    )
    shuffle_key = F.xxhash64(F.lit(config.seed), "epoch", "position")
    slot = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy(shuffle_key, "epoch", "position")
        )
        - 1
    )
    return assigned.select(
        "position", "document", "epoch", "shard", slot.cast("long").alias("slot")
    )
