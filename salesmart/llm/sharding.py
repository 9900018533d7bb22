"""Split a corpus into contiguous shards of approximately equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.prefix_sums import prefix_sums
from salesmart.llm.scratch import ScratchDir, materialize_result
from salesmart.llm.text import document_key, select_documents, text_or_empty


def assign_shards(
    docs: DataFrame, num_shards: int, *, overhead_bytes: int = 16
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it, in ascending `doc_id` order.

    A row's `size` is the UTF-8 length of its text plus `overhead_bytes`, and its `offset` is the
    cumulative size of the preceding rows. The total is split into equal byte ranges, and each row
    is assigned by its midpoint, so a shard deviates from its target size by at most the largest
    row. The result also includes `document`, `doc_id` and `text_crc32` for verifying stored shards.

    Null text is treated as empty, and null ids sort first. Duplicate rows and duplicate texts each
    get their own slot, so they cannot skew the shards. Texts are never split, so some shards may be
    empty if a text exceeds the shard size or there are too few rows. Empty input returns no rows,
    and other columns are ignored.
    """
    if num_shards < 1 or overhead_bytes < 1:
        raise ValueError("shards and overhead_bytes must be at least 1.")
    doc_stats = docs.select(
        document_key().alias("document"),
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + overhead_bytes).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sizes = scratch.store(doc_stats)
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
        midpoint_x2 = (2 * F.col("offset") + F.col("size")).cast("decimal(20,0)")
        shard = F.call_function(
            "div", midpoint_x2 * num_shards, F.lit(2 * total_bytes)
        ).cast("int")
        with_offsets = prefix_sums(sizes, F.col("document"), F.col("size"))
        sharded = materialize_result(with_offsets.withColumn("shard", shard))
    starts = sharded.groupBy("shard").agg(F.min("position").alias("start"))
    slot = (F.col("position") - F.col("start")).alias("slot")
    return sharded.join(F.broadcast(starts), "shard").select(
        *sizes.columns, "offset", "shard", slot
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Write documents to the new directory `path`, partitioned by `shard` and sorted by `slot`.

    Returns the shard assignment. Rows are range-partitioned, so a large shard spans several files
    whose names sort in slot order. Existing `shard` and `slot` columns are replaced.
    """
    assignment = assign_shards(docs, num_shards)
    sharded = select_documents(docs, assignment.select("document", "shard", "slot"))
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
    return assignment
