"""Shuffle many small postings as packed arrays of longs, which is far cheaper than one row each."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import AGG_FALLBACK_THRESHOLD_KEY
from salesmart.llm.text import evaluate_once

# Each task holds its postings in memory (about 25 bytes each), so task count scales with postings.
POSTINGS_PER_TASK = 1 << 20
BUCKETS_PER_TASK = 8
TAG_BITS = 28
# Size of the id range that `monotonically_increasing_id` reserves per partition; most is unused.
IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class PostingPacker:
    """Packs postings for shuffling: one long per (`tag`, `node`) and one array per `bucket`."""

    buckets: int = 1024
    partitions: int = 1
    nodes_per_partition: int = IDS_PER_PARTITION

    @classmethod
    def of(cls, nodes: DataFrame, posting_count: Column) -> PostingPacker:
        """Size a packer for `posting_count` postings per `node`. Node ids must be non-negative."""
        stats_df = nodes.agg(
            F.sum(posting_count),
            F.max("node"),
            F.max(F.col("node") % IDS_PER_PARTITION),
        )
        total_postings, max_node, max_row_index = (
            value or 0 for value in stats_df.first()
        )
        parallelism = nodes.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(math.ceil(total_postings / POSTINGS_PER_TASK), parallelism)
        return cls(
            num_tasks * BUCKETS_PER_TASK,
            max_node // IDS_PER_PARTITION + 1,
            max_row_index + 1,
        )

    @property
    def settings(self) -> dict[str, str]:
        """Spark settings that keep tasks small enough to aggregate postings without a sort."""
        num_tasks = str(math.ceil(self.buckets / BUCKETS_PER_TASK))
        return {
            "spark.sql.files.minPartitionNum": num_tasks,
            "spark.sql.shuffle.partitions": num_tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            AGG_FALLBACK_THRESHOLD_KEY: str(self.buckets + 1),
        }

    def gather(self, postings: DataFrame) -> DataFrame:
        """Partition postings by bucket and set `recurs` for tags duplicated within a bucket.

        Only the high bits of each `tag` are shuffled: as many as fit alongside the node id, up to
        `TAG_BITS`. The remaining bits are zeroed in the output.
        """
        node_bits = (self.partitions * self.nodes_per_partition - 1).bit_length()
        tag_mask = -1 << max(node_bits, 64 - TAG_BITS)
        compact_id = _change_stride(
            F.col("node"), IDS_PER_PARTITION, self.nodes_per_partition
        )
        packed_df = postings.withColumn(
            "both", F.col("tag").bitwiseAND(tag_mask).bitwiseOR(compact_id)
        )
        grouped_df = packed_df.groupBy("bucket").agg(
            F.collect_list("both").alias("bundle")
        )
        sorted_df = grouped_df.withColumn(
            "bundle", evaluate_once(F.sort_array("bundle"))
        )
        exploded_df = sorted_df.select("*", F.posexplode("bundle").alias("at", "both"))
        tag, compact_id = (
            F.col("both").bitwiseAND(mask) for mask in (tag_mask, ~tag_mask)
        )
        prev_tag, next_tag = (
            F.get("bundle", F.col("at") + offset).bitwiseAND(tag_mask)
            for offset in (-1, 1)
        )
        return exploded_df.select(
            "bucket",
            tag.alias("tag"),
            _change_stride(
                compact_id, self.nodes_per_partition, IDS_PER_PARTITION
            ).alias("node"),
            (prev_tag.eqNullSafe(tag) | next_tag.eqNullSafe(tag)).alias("recurs"),
        )


def _change_stride(node_id: Column, old_stride: int, new_stride: int) -> Column:
    return (
        F.call_function("div", node_id, F.lit(old_stride)) * new_stride
        + node_id % old_stride
    )
