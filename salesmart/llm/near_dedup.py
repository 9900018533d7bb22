"""Near-duplicate document detection with bottom-k MinHash, verified on full shingle sets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import at_both_ends, with_component_min, node_degrees
from salesmart.llm.linking import (
    cluster_posting_lists,
    drop_singleton_postings,
    with_texts,
)
from salesmart.llm.scratch import ScratchDir, materialize_result
from salesmart.llm.shingles import Shingler
from salesmart.llm.skew import salted_join
from salesmart.llm.text import document_key, select_documents


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    `miss_rate` bounds the sketches' false negative rate for a pair exactly at the threshold.
    `sketch_size` and `long_list` are tuning parameters that only shift work between stages.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9
    long_list: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words at least 1."
            )
        if self.min_overlap < 1:
            raise ValueError(
                "The sketch is too small for this threshold and miss rate."
            )

    @property
    def min_overlap(self) -> int:
        """Minimum overlap of a match in a full union sketch, except with probability `miss_rate`."""
        n = self.sketch_size
        p = Fraction(str(self.threshold))
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= self.miss_rate for tail in accumulate(binomial_pmf))

    def reaches(self, overlap: Column, union_size: Column) -> Column:
        """Check whether `overlap / union_size` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap.cast("long") * threshold.denominator
            >= union_size.cast("long") * threshold.numerator
        )

    def could_match(self, left: Column, right: Column) -> Column:
        """Check whether sets of size `n_shingles` can match with overlap bounded by `can_share`."""
        max_overlap = F.least(left["can_share"], right["can_share"])
        return self.reaches(
            max_overlap, left["n_shingles"] + right["n_shingles"] - max_overlap
        )

    def looks_similar(self, left: Column, right: Column) -> Column:
        """Check whether two sketches may match, using their union's bottom-k values as a sample."""
        union_sketch = F.slice(
            F.sort_array(F.array_union(left, right)), 1, self.sketch_size
        )
        overlap = F.size(
            F.array_intersect(F.array_intersect(left, right), union_sketch)
        )
        return (overlap >= self.min_overlap) | self.reaches(
            overlap, F.size(union_sketch)
        )


DEFAULT_NEAR_DEDUP_CONFIG = NearDedupConfig()


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = DEFAULT_NEAR_DEDUP_CONFIG
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Every row is returned with `document`, `doc_id`, `n_shingles`, `component_id` (the smallest id
    in its cluster) and `kept` (whether the row has that id).

    Documents with identical shingle sets are first collapsed into one node. Nodes that share a
    sketch value become candidates through that value's posting list, are filtered by the
    union-sketch estimate, and are linked if their full sets match. Nodes that might co-occur only
    in long lists are matched exactly through their rarest shingles, so neither boilerplate nor a
    large near-duplicate cluster is expanded into all its pairs.

    Null texts and texts without words never match and are kept. `component_id` is null only if no
    cluster member has an id. Duplicate rows get the same result, and rows with the same id but
    different text are evaluated separately. Long texts are not truncated. Empty input returns no
    rows, and other columns are ignored.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        return materialize_result(
            _NearDuplicateSearch(docs, config, scratch).verdicts()
        )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = DEFAULT_NEAR_DEDUP_CONFIG
) -> DataFrame:
    """Return one copy of each row kept by `find_near_duplicates`, with all its columns."""
    retained = find_near_duplicates(docs, config).filter("kept")
    return select_documents(docs, retained.select("document").distinct())


class _NearDuplicateSearch:
    """The stages of a single near-duplicate search over materialized document sketches."""

    def __init__(
        self, docs: DataFrame, config: NearDedupConfig, scratch: ScratchDir
    ) -> None:
        self.docs = docs
        self.matching = config
        self.scratch = scratch
        self.shingler = Shingler(config.shingle_words, config.sketch_size)
        summary = self.shingler.summary(F.col("text")).alias("summary")
        summarised = docs.select(document_key().alias("document"), summary)
        self.sketched = scratch.store(summarised.select("document", "summary.*"))
        by_shingle_set = self.sketched.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles"
        )
        self.sets = scratch.store(
            by_shingle_set.agg(
                F.min("document").alias("document"),
                F.min("document.doc_id").alias("first_id"),
                F.first("sketch").alias("sketch"),
                F.count("*").alias("copies"),
            ).withColumn("node", F.monotonically_increasing_id())
        )

    def verdicts(self) -> DataFrame:
        store = self.scratch.store
        postings = self.sets.select(
            "node", "n_shingles", F.explode("sketch").alias("list_id")
        )
        shared_postings = store(drop_singleton_postings(postings, self.scratch))
        members = store(
            self._short_lists(shared_postings).unionByName(
                self._rare_shingle_lists(shared_postings)
            )
        )
        components = cluster_posting_lists(
            members, self.matching.could_match, self._confirm, self.scratch
        )

        nodes = self.sets.select("node", "digest", "copies", "first_id")
        with_min_id = with_component_min(
            components.join(nodes, "node"), "first_id", self.scratch
        )
        clusters = nodes.join(with_min_id.select("node", "least"), "node", "left")
        doc_digests = self.sketched.select(
            "document", "document.doc_id", "n_shingles", "digest"
        )
        labelled = salted_join(
            doc_digests,
            store(clusters),
            ["digest"],
            spread_by="document",
            size="copies",
        ).withColumn("component_id", F.coalesce("least", "first_id"))
        empty_docs = doc_digests.filter("n_shingles = 0").withColumn(
            "component_id", F.col("doc_id")
        )
        all_docs = empty_docs.unionByName(labelled.select(*empty_docs.columns)).drop(
            "digest"
        )
        return all_docs.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    def _short_lists(self, shared_postings: DataFrame) -> DataFrame:
        """Return the members of short posting lists, deduplicating lists with identical members."""
        short_lists = shared_postings.filter(
            F.col("size") <= self.matching.long_list
        ).groupBy("list_id")
        members = F.sort_array(F.collect_list(F.struct("node", "n_shingles"))).alias(
            "members"
        )
        distinct_lists = (
            short_lists.agg(members)
            .groupBy("members")
            .agg(F.min("list_id").alias("list_id"))
        )
        exploded = distinct_lists.select("list_id", F.inline("members"))
        return _to_list_members(exploded.withColumn("can_share", F.col("n_shingles")))

    def _rare_shingle_lists(self, shared_postings: DataFrame) -> DataFrame:
        """Build exact posting lists for nodes that may overlap with a match only in long lists.

        Uses prefix filtering (Xiao et al., "Efficient Similarity Joins", 2008). With shingles
        ordered from rare to common, two sets can overlap only from their first shared shingle
        onward. A node is therefore indexed only under shingles followed by enough others to meet
        the threshold.
        """
        config, store = self.matching, self.scratch.store
        set_size = F.col("n_shingles")
        max_overlap = F.col("can_share")
        long_list_counts = (
            shared_postings.filter(F.col("size") > config.long_list)
            .groupBy("node")
            .count()
        )
        long_list_nodes = long_list_counts.join(
            self.sets.select("node", "document", "n_shingles"), "node"
        ).filter(
            (F.col("count") >= config.min_overlap)
            | config.reaches(F.col("count"), set_size)
        )
        postings = self._with_full_sets(long_list_nodes).select(
            "node", "n_shingles", F.explode("shingles").alias("list_id")
        )
        frequency_window = Window.partitionBy("node").orderBy(F.desc("size"), "list_id")
        with_list_size = drop_singleton_postings(postings, self.scratch)
        ranked = with_list_size.withColumn(
            "can_share", F.row_number().over(frequency_window).cast("long")
        )
        prefixes = store(
            ranked.filter(config.reaches(max_overlap, set_size)).drop("size")
        )

        # The smaller set in a matching pair must also pass the bound against a set of its own size.
        can_be_smaller = config.reaches(max_overlap, 2 * set_size - max_overlap)
        list_stats = prefixes.groupBy("list_id").agg(
            F.min(F.when(can_be_smaller, set_size)).alias("smallest"),
            F.count("*").alias("size"),
        )
        candidate_lists = store(list_stats.filter("size > 1 AND smallest IS NOT NULL"))
        candidates = salted_join(
            prefixes, candidate_lists, ["list_id"], spread_by="node"
        )
        can_match = config.reaches(
            max_overlap, set_size + F.col("smallest") - max_overlap
        )
        return _to_list_members(candidates.filter(can_match))

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        store = self.scratch.store
        sketches = store(
            node_degrees(pairs).join(self.sets.select("node", "sketch"), "node")
        )
        passes_sketch_filter = self.matching.looks_similar(
            F.col("low_sketch"), F.col("high_sketch")
        )
        prefiltered = at_both_ends(pairs, sketches, "sketch").filter(
            passes_sketch_filter
        )
        candidate_pairs = store(prefiltered.select("low", "high"))

        candidate_nodes = node_degrees(candidate_pairs).join(
            self.sets.select("node", "document"), "node"
        )
        with_shingles = at_both_ends(
            candidate_pairs, self._with_full_sets(candidate_nodes), "shingles"
        )
        overlap = F.size(F.array_intersect("low_shingles", "high_shingles"))
        union_size = F.size("low_shingles") + F.size("high_shingles") - overlap
        return with_shingles.filter(self.matching.reaches(overlap, union_size)).select(
            "low", "high"
        )

    def _with_full_sets(self, nodes: DataFrame) -> DataFrame:
        """Add full shingle sets, recomputed on demand because they are larger than the text."""
        node_texts = with_texts(self.scratch.store(nodes), self.docs)
        shingles = self.shingler.full_set(F.col("text"))
        return self.scratch.store(
            node_texts.withColumn("shingles", shingles).drop("text")
        )


def _to_list_members(postings: DataFrame) -> DataFrame:
    """Build list members, ranking the likely original (fewest rare shingles) first in each list."""
    rank = (F.col("n_shingles") - F.col("can_share")).alias("rank")
    traits = F.struct("n_shingles", "can_share").alias("traits")
    return postings.select("list_id", "node", rank, traits)
