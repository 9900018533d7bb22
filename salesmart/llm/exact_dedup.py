"""Exact deduplication, using three-stage aggregation to avoid skew from large duplicate groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import materialize_result
from salesmart.llm.skew import salted_join
from salesmart.llm.text import (
    document_key,
    select_documents,
    text_or_empty,
    without_white_space,
)

TextFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: TextFunction = without_white_space,
    digest: TextFunction = sha256,
    salts: int = 64,
) -> DataFrame:
    """Group rows with identical normalised text and choose a canonical row for each group.

    The canonical row has the most code points in its original text, with ties broken by smallest
    id. Every row is returned, with `document`, `doc_id`, `keep_id`, `group_size`, `kept` and the
    `digest` of its normalised text. Every stage compares full texts and uses the digest only for
    partitioning, so hash collisions never merge different texts.

    Null text is treated as empty, and empty texts form one group. Null ids sort last in ties.
    Duplicate rows all count towards `group_size` and get the same result. Long texts are not
    truncated. Empty input returns no rows, and other columns are ignored.
    """
    sort_key = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.col("doc_id").isNull().alias("unnamed"),
        document_key().alias("document"),
    )
    normalised = docs.select(
        sort_key.alias("row"), normalise(text_or_empty()).alias("content")
    )
    normalised = normalised.withColumn("digest", digest(F.col("content")))
    groups = materialize_result(_aggregate_duplicate_groups(normalised, salts))

    def join_groups(join_keys: list[str], group_subset: DataFrame) -> DataFrame:
        doc_keys = normalised.select(
            F.col("row.document").alias("document"), *join_keys
        )
        return salted_join(
            doc_keys, group_subset, join_keys, spread_by="document", size="group_size"
        ).select(
            "document",
            F.col("document.doc_id").alias("doc_id"),
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("document") == F.col("winner")).alias("kept"),
            "digest",
        )

    # A collision-free digest identifies its group, so the join key can omit the text.
    labelled = join_groups(["digest"], groups.filter(F.col("content").isNull()))
    colliding_groups = groups.filter(F.col("content").isNotNull())
    if colliding_groups.isEmpty():
        return labelled
    return labelled.unionByName(join_groups(["digest", "content"], colliding_groups))


def drop_exact_duplicates(
    docs: DataFrame, *, normalise: TextFunction = without_white_space
) -> DataFrame:
    """Return one row per `find_exact_duplicates` group, with all its columns."""
    canonical = find_exact_duplicates(docs, normalise=normalise).filter("kept")
    return select_documents(docs, canonical.select("document").distinct())


def _aggregate_duplicate_groups(normalised: DataFrame, salts: int) -> DataFrame:
    """Compute `winner` and `group_size` per content. `content` is null unless its digest collides.

    All rows in a task share a salt, so the map side of the first aggregation deduplicates within
    the task before the shuffle. Its reduce side merges the tasks that share a salt. The second
    aggregation then sees at most `salts` rows per content.
    """
    salted = normalised.withColumn("salt", F.spark_partition_id() % salts)
    partial_groups = salted.groupBy("digest", "content", "salt").agg(
        F.min("row").alias("row"), F.count("*").alias("copies")
    )
    merged = (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("row").alias("row"), F.sum("copies").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return merged.select(
        "digest",
        F.when(has_collision, F.col("content")).alias("content"),
        F.col("row.document").alias("winner"),
        "group_size",
    )
