"""Clustering of duplicate candidates from posting lists, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import to_edges, connected_components
from salesmart.llm.scratch import ScratchDir
from salesmart.llm.skew import salted_join
from salesmart.llm.text import document_key
from salesmart.operators.joins import bloom_prefilter

MEMBERS_PER_TILE = 256
# Per-pass growth of the sample compared with a long list's outliers. Does not affect results.
SAMPLE_GROWTH_FACTOR = 8
SAMPLING_BUCKETS = 1 << 30

CandidatePredicate = Callable[[Column, Column], Column]
PairVerifier = Callable[[DataFrame], DataFrame]


def drop_singleton_postings(postings: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return postings (`list_id`, `node`) from lists with multiple members, with the list `size`.

    Most postings are singletons, so a fixed-size Bloom filter drops them before the join's shuffle.
    """
    list_sizes = postings.groupBy("list_id").agg(F.count("*").alias("size"))
    shared_lists = scratch.store(list_sizes.filter("size > 1"))
    prefiltered = bloom_prefilter(postings, shared_lists, ["list_id"])
    return salted_join(prefiltered, shared_lists, ["list_id"], spread_by="node")


def with_texts(selection: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a materialized table that references a few documents by `document` key."""
    doc_ids = selection.select("document.doc_id")
    prefiltered = bloom_prefilter(docs.select("doc_id", "text"), doc_ids, ["doc_id"])
    texts = prefiltered.select(document_key().alias("document"), "text").dropDuplicates(
        ["document"]
    )
    return selection.join(texts, "document")


def pairs_within_lists(
    members: DataFrame, could_match: CandidatePredicate
) -> DataFrame:
    """Generate all candidate pairs within each posting list. Only suitable for short lists."""
    member = F.struct("node", "traits")
    left, right = (
        members.select("list_id", member.alias(side)) for side in ("one", "other")
    )
    pairs = left.join(right, "list_id").filter("one.node < other.node")
    candidates = pairs.filter(could_match(F.col("one.traits"), F.col("other.traits")))
    return to_edges(candidates, F.col("one.node"), F.col("other.node"))


def cluster_posting_lists(
    members: DataFrame,
    could_match: CandidatePredicate,
    verify_pairs: PairVerifier,
    scratch: ScratchDir,
    extra_pairs: DataFrame | None = None,
) -> DataFrame:
    """Compute the connected components formed by matching pairs within each posting list.

    `members` is a materialized table of `list_id`, `node`, `rank` and `traits`. `could_match` is a
    symmetric predicate on two members' traits with no false negatives. `verify_pairs` takes a
    materialized table of pairs and returns those that match. `extra_pairs` are verified whether or
    not they share a list. The result contains the `node` and `component` of each linked node.

    Each member is first compared with its list's pivot, the member with the lowest rank. This
    clusters a list of near-duplicates with one comparison per member. After that, only outliers
    (members outside their list's largest component) are compared with members of other components.
    Long lists use progressively larger samples before a final exhaustive pass, so an outlier with
    many matches is linked early and skips the remaining comparisons. Every skipped pair is already
    connected, so the components are identical to those of an all-pairs comparison.
    """
    pivot_pairs = _pairs_with_pivots(members, could_match, scratch)
    checked_pairs = scratch.store(
        pivot_pairs
        if extra_pairs is None
        else pivot_pairs.unionByName(extra_pairs).distinct()
    )
    components = connected_components(verify_pairs(checked_pairs), scratch)
    undecided = _find_unresolved_lists(members, components, scratch)
    sample_size = SAMPLE_GROWTH_FACTOR
    while not (
        long_lists := undecided.filter(
            F.col("size") > sample_size * SAMPLE_GROWTH_FACTOR
        )
    ).isEmpty():
        sampled_pairs = _sample_candidate_pairs(long_lists, sample_size, could_match)
        new_pairs = scratch.store(
            sampled_pairs.join(checked_pairs, ["low", "high"], "left_anti")
        )
        if (
            not new_pairs.isEmpty()
            and not (new_edges := scratch.store(verify_pairs(new_pairs))).isEmpty()
        ):
            components = _merge_components(components, new_edges, scratch)
            undecided = _find_unresolved_lists(undecided, components, scratch)
        checked_pairs = checked_pairs.unionByName(new_pairs)
        sample_size = sample_size * SAMPLE_GROWTH_FACTOR
    remaining_pairs = _pairs_across_components(undecided, could_match)
    new_pairs = scratch.store(
        remaining_pairs.join(checked_pairs, ["low", "high"], "left_anti")
    )
    return (
        components
        if new_pairs.isEmpty()
        else _merge_components(components, verify_pairs(new_pairs), scratch)
    )


def _merge_components(
    components: DataFrame, new_edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    all_edges = components.selectExpr("component AS low", "node AS high").unionByName(
        new_edges
    )
    return connected_components(
        to_edges(all_edges, F.col("low"), F.col("high")), scratch
    )


def _pairs_with_pivots(
    members: DataFrame, could_match: CandidatePredicate, scratch: ScratchDir
) -> DataFrame:
    pivots = members.groupBy("list_id").agg(
        F.min(F.struct("rank", "node", "traits")).alias("pivot"),
        F.count("*").alias("size"),
    )
    with_pivot = salted_join(
        members, scratch.store(pivots), ["list_id"], spread_by="node"
    )
    candidates = with_pivot.filter(could_match(F.col("traits"), F.col("pivot.traits")))
    return to_edges(candidates, F.col("node"), F.col("pivot.node"))


def _find_unresolved_lists(
    members: DataFrame, components: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return members of multi-component lists, with the list `size` and outlier flag `strays`."""
    joined = members.select("list_id", "node", "traits").join(
        components, "node", "left"
    )
    labelled = scratch.store(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    list_stats = (
        labelled.groupBy("list_id", "component")
        .count()
        .groupBy("list_id")
        .agg(
            F.max(F.struct("count", "component")).alias("main"),
            F.sum("count").alias("size"),
        )
    )
    multi_component_lists = scratch.store(list_stats.filter("main.count < size"))
    undecided = salted_join(
        labelled, multi_component_lists, ["list_id"], spread_by="node"
    )
    is_outlier = F.col("component") != F.col("main.component")
    return scratch.store(undecided.withColumn("strays", is_outlier).drop("main"))


def _sample_candidate_pairs(
    undecided: DataFrame, sample_size: int, could_match: CandidatePredicate
) -> DataFrame:
    """Pair each outlier with about `sample_size` members. Identical lists get the same sample."""
    sampled = undecided.filter(
        F.pmod(F.hash("node"), SAMPLING_BUCKETS) / SAMPLING_BUCKETS
        < sample_size / F.col("size")
    )
    candidates = _join_within_tiles(undecided.filter("strays"), sampled, could_match)
    cross_component = candidates.filter("visitor.component != component")
    return to_edges(cross_component, F.col("visitor.node"), F.col("node"))


def _pairs_across_components(
    undecided: DataFrame, could_match: CandidatePredicate
) -> DataFrame:
    """Pair each outlier with all candidates from other components in its list."""
    candidates = _join_within_tiles(undecided, undecided.filter("strays"), could_match)
    cross_component = candidates.filter("NOT strays OR visitor.component < component")
    return to_edges(cross_component, F.col("visitor.node"), F.col("node"))


def _join_within_tiles(
    members: DataFrame, probes: DataFrame, could_match: CandidatePredicate
) -> DataFrame:
    """Split long lists into tiles and replicate `probes` to each, spreading the join over tasks."""
    n_tiles = F.ceil(F.col("size") / MEMBERS_PER_TILE)
    tiled = members.withColumn("tile", F.pmod(F.xxhash64("node"), n_tiles))
    replicated = probes.select(
        "list_id",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        F.struct("node", "component", "traits").alias("visitor"),
    )
    joined = tiled.join(replicated, ["list_id", "tile"])
    return joined.filter(could_match(F.col("visitor.traits"), F.col("traits")))
