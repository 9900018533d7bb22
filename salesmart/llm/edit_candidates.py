"""Candidate generation: any two lines within a word edit distance share a posting list."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.bundles import PostingPacker
from salesmart.llm.scratch import (
    HIGH_CARDINALITY_AGG_CONF,
    SMALL_ROW_GROUP_CONF,
    ScratchDir,
    configured,
)
from salesmart.llm.skew import salted_join
from salesmart.llm.text import evaluate_once
from salesmart.operators.frames import union_by_name
from salesmart.operators.joins import bloom_prefilter
from salesmart.session import shuffle_partitions, estimate_task_count

# Longer n-grams are shared less often by chance, but lower the overlap that a match requires.
# The length only affects performance, not results.
MAX_GRAM_WORDS = 4
# N-grams take more space than their source text, so they are counted in sequential parts.
GRAM_PARTS = 2
# Lines in larger posting lists are reindexed with shorter n-grams. Does not affect results.
MAX_SHORT_LIST_SIZE = 8
# Sample one in this many lines to detect skewed n-grams. All lines are still searched.
LINES_PER_PROBE = 256
FREQUENT_GRAMS_PER_PARTITION = 4
# The low bits of a list id are a hash. The high bits encode the n-gram's frequency.
HASH_BITS = 56
SIGN_BIT = -1 << 63


@dataclass(frozen=True)
class EditMatchConfig:
    """Lines match if their edit distance is at most `share` times the longer line's word count.

    An n-gram spans up to `gram_words` words, half of which may be padding past an end of the line.
    One edit changes at most n n-grams, so a matching pair shares all other n-grams of the longer
    line (Gravano et al., "Approximate String Joins in a Database (Almost) for Free", 2001).
    """

    share: Fraction

    @property
    def gram_words(self) -> int:
        """An n-gram length at which the allowed edits always leave some n-grams unchanged."""
        return max(n for n in range(1, MAX_GRAM_WORDS + 1) if n * self.share < 1)

    def allowed_edits(self, left_length: Column, right_length: Column) -> Column:
        """Return the maximum edit distance at which lines with these word counts match."""
        scaled = (
            F.greatest(left_length, right_length).cast("long") * self.share.numerator
        )
        return F.call_function("div", scaled, F.lit(self.share.denominator)).cast("int")

    def could_match(self, left: Column, right: Column) -> Column:
        """Check a pair against the length filter (`n_words`) and count filter (`can_share`)."""
        lengths = (left["n_words"], right["n_words"])
        gram_words = F.greatest(left["gram_words"], right["gram_words"])
        max_edits = self.allowed_edits(*lengths)
        min_overlap = (
            F.greatest(*lengths)
            + _extra_gram_count(gram_words)
            - gram_words * max_edits
        )
        is_similar_length = F.abs(lengths[0] - lengths[1]) <= max_edits
        return is_similar_length & (
            F.least(left["can_share"], right["can_share"]) >= min_overlap
        )

    def could_match_any(
        self, n_words: Column, max_overlap: Column, gram_words: int
    ) -> Column:
        """Check whether `max_overlap` n-grams could be enough to match a line of any length."""
        min_ratio = 1 - gram_words * self.share
        adjusted_overlap = max_overlap.cast("long") - _extra_gram_count(gram_words)
        return (
            adjusted_overlap * min_ratio.denominator
            >= n_words.cast("long") * min_ratio.numerator
        )


def _extra_gram_count(gram_words: Column | int) -> Column | int:
    """Return a line's n-gram count minus its word count."""
    return 1 - gram_words % 2


def build_rare_gram_lists(
    lines: DataFrame, config: EditMatchConfig, scratch: ScratchDir
) -> DataFrame:
    """Build the postings for `cluster_posting_lists`, each with the `size` of its list.

    `lines` must be materialized, with columns `node`, `n_words` and a single-spaced `line`.

    This uses prefix filtering: with n-grams ordered by ascending frequency, two lines can only
    overlap from their first shared n-gram onwards. A line is therefore indexed only under n-grams
    followed by enough others, including duplicates. This prunes most lines and common phrases
    without losing any match.

    A match may share only a small fraction of its long n-grams, so all lines that quote the same
    passage end up in the same lists. Lines in oversized lists are therefore reindexed separately
    with n-grams of half the length, which require a larger overlap. Each pass finds every match
    among its lines, and the final pass also keeps its oversized lists.
    """
    short_lists, gram_words = [], config.gram_words
    while True:
        postings = scratch.store(
            _build_posting_lists(lines, config, gram_words, scratch)
        )
        nodes_to_reindex = postings.filter(F.col("size") > MAX_SHORT_LIST_SIZE).select(
            "node"
        )
        if gram_words == 1 or nodes_to_reindex.isEmpty():
            return union_by_name([*short_lists, postings])
        short_lists.append(postings.filter(F.col("size") <= MAX_SHORT_LIST_SIZE))
        with configured(lines.sparkSession, SMALL_ROW_GROUP_CONF):
            lines = scratch.store(
                select_candidate_lines(lines, nodes_to_reindex, scratch)
            )
        gram_words //= 2


def select_candidate_lines(
    lines: DataFrame, candidates: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Semi-join `lines` to `candidates`, deduplicating nodes to keep the Bloom filter small."""
    nodes = scratch.store(candidates.select("node").distinct())
    return bloom_prefilter(lines, nodes, ["node"]).join(nodes, "node", "left_semi")


def _build_posting_lists(
    lines: DataFrame, config: EditMatchConfig, gram_words: int, scratch: ScratchDir
) -> DataFrame:
    """Return the postings for one n-gram length, each with the `size` of its list."""
    spark = lines.sparkSession
    packer = PostingPacker.of(lines, F.col("n_words") / GRAM_PARTS)
    frequent = scratch.store(_find_frequent_grams(lines, gram_words, packer.buckets))
    parts = (
        _build_postings(lines, gram_words, part, GRAM_PARTS)
        for part in range(GRAM_PARTS)
    )
    with configured(spark, packer.settings):
        shared = union_by_name(
            [
                scratch.store(_find_shared_grams(part, frequent, packer))
                for part in parts
            ]
        )
    with configured(spark, HIGH_CARDINALITY_AGG_CONF):
        prefixes = scratch.store(
            _apply_prefix_filter(shared, lines, config, gram_words)
        )
    unique_lists = scratch.store(_deduplicate_lists(prefixes))
    postings = salted_join(prefixes, unique_lists, ["list_id"], spread_by="node")
    filter_stats = F.struct(
        "n_words", "can_share", F.lit(gram_words).alias("gram_words")
    ).alias("traits")
    # Lists in the same cluster tend to share their minimum node, so few distinct pairs are compared.
    return postings.select(
        "list_id", "node", F.lit(0).alias("rank"), filter_stats, "size"
    )


def _build_postings(
    lines: DataFrame, gram_words: int, part: int = 0, num_parts: int = 1
) -> DataFrame:
    """Return the (`gram` hash, `node`) rows of one part. Hash collisions only add candidates."""
    tokenized = lines.select("node", evaluate_once(F.split("line", " ")).alias("words"))
    last_index = F.size("words") + (_extra_gram_count(gram_words) - 1)
    exploded = tokenized.withColumn("at", F.explode(F.sequence(F.lit(0), last_index)))
    offsets = range(-(gram_words // 2), gram_words - gram_words // 2)
    words = [
        F.coalesce(F.get("words", F.col("at") + offset), F.lit(""))
        for offset in offsets
    ]
    # Assign n-grams to parts by byte length, so each is hashed only in its own part.
    in_part = exploded.filter(sum(map(F.octet_length, words)) % num_parts == part)
    return in_part.select(F.xxhash64(*words).alias("gram"), "node")


def _find_frequent_grams(
    lines: DataFrame, gram_words: int, num_buckets: int
) -> DataFrame:
    """Find n-grams that could skew a partition or bucket, with an `estimate` of their count."""
    sample = lines.filter(F.pmod(F.xxhash64("node"), LINES_PER_PROBE) == 0)
    counts = (
        _build_postings(sample, gram_words).groupBy("gram").count().filter("count > 1")
    )
    top_k = shuffle_partitions(lines.sparkSession) * FREQUENT_GRAMS_PER_PARTITION
    frequent = counts.orderBy(F.desc("count"), "gram").limit(
        max(top_k, GRAM_PARTS * num_buckets)
    )
    return frequent.select("gram", (F.col("count") * LINES_PER_PROBE).alias("estimate"))


def _find_shared_grams(
    postings: DataFrame, frequent: DataFrame, packer: PostingPacker = PostingPacker()
) -> DataFrame:
    """Return the postings of repeated n-grams, with a `list_id` that sorts by ascending frequency.

    Postings are packed, shuffled once and counted within each partition. N-grams that occur in
    exactly the same lines share an id, so near duplicates produce one list instead of one per word.
    The `frequent` n-grams are spread across all tasks and use their estimated count instead, which
    is safe because the ordering only has to be consistent across lines.
    """
    gram = F.col("gram")
    tag = F.col("tag")
    is_infrequent = F.isnull("own_tag")
    # Tag frequent n-grams with their list id. The sign bit distinguishes it from n-gram hashes.
    frequent_tag = (
        _list_id(F.col("estimate"), gram).bitwiseOR(SIGN_BIT).alias("own_tag")
    )
    tagged = postings.join(
        F.broadcast(frequent.select("gram", frequent_tag)), "gram", "left"
    ).select(
        F.pmod(
            F.when(is_infrequent, gram).otherwise(F.xxhash64("node")), packer.buckets
        ),
        F.coalesce("own_tag", F.shiftrightunsigned(gram, 1)),
        "node",
    )
    shared = packer.gather(tagged.toDF("bucket", "tag", "node")).filter(
        "recurs OR tag < 0"
    )
    gram_window = Window.partitionBy("bucket", "tag")
    node_hash_sum = F.sum(F.xxhash64("node").cast("double")).over(gram_window)
    infrequent_id = _list_id(F.count("*").over(gram_window), F.xxhash64(node_hash_sum))
    list_id = F.when(tag < 0, tag.bitwiseXOR(SIGN_BIT)).otherwise(infrequent_id)
    return shared.select(list_id.alias("list_id"), "node")


def _list_id(size: Column, digest: Column) -> Column:
    frequency_bin = F.least(F.floor(4 * F.log2(size)), F.lit(2 ** (63 - HASH_BITS) - 1))
    return F.shiftleft(frequency_bin, HASH_BITS).bitwiseOR(
        digest.bitwiseAND(2**HASH_BITS - 1)
    )


def _apply_prefix_filter(
    shared: DataFrame, lines: DataFrame, config: EditMatchConfig, gram_words: int
) -> DataFrame:
    """Keep each line's rarest shared n-grams. `can_share` is the maximum overlap from each onwards."""

    def has_enough_overlap(max_overlap: Column) -> Column:
        return config.could_match_any(F.col("n_words"), max_overlap, gram_words)

    # A line's n-grams are spread across all tasks, so map-side aggregation would not help.
    repartitioned = shared.repartition(estimate_task_count(shared, weight=2), "node")
    by_line = repartitioned.groupBy("node").agg(F.collect_list("list_id").alias("ids"))
    candidates = by_line.join(lines.select("node", "n_words"), "node").filter(
        has_enough_overlap(F.size("ids"))
    )
    ordered = candidates.withColumn("ids", evaluate_once(F.sort_array("ids")))
    exploded = ordered.select("*", F.posexplode("ids").alias("at", "list_id"))
    is_duplicate = F.get("ids", F.col("at") - 1).eqNullSafe(F.col("list_id"))
    max_overlap = F.size("ids") - F.col("at")
    prefixes = exploded.filter(has_enough_overlap(max_overlap) & ~is_duplicate)
    return prefixes.select("node", "n_words", "list_id", max_overlap.alias("can_share"))


def _deduplicate_lists(prefixes: DataFrame) -> DataFrame:
    """Return the `list_id` and `size` of each distinct posting list with more than one line.

    Among lists with identical members, the one for the rarest n-gram is kept.
    """
    list_stats = prefixes.groupBy("list_id").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("digest_1"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("digest_2"),
        F.max("can_share").alias("can_share"),
    )
    by_members = list_stats.filter("size > 1").groupBy("size", "digest_1", "digest_2")
    unique_lists = by_members.agg(F.max_by("list_id", "can_share").alias("list_id"))
    return unique_lists.select("list_id", "size")
