"""SimHash fingerprints of word sequences, and blocking keys for finding near-duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16
# A word's vote has weight 1, plus 1 for each of these byte-length thresholds that it exceeds.
LENGTH_STEPS = (3, 6)
# Each 64-bit sum packs eight one-byte vote counters. Runs are short enough to avoid overflow.
BYTE_LOW_BITS_MASK = 0x0101010101010101
WORDS_PER_RUN = 127 // (len(LENGTH_STEPS) + 1)
# Per-run counts are then accumulated in 32-bit counters, packed two per sum.
FIRST_AND_FIFTH_BYTE_MASK = 0x000000FF000000FF
HALF_LOW_BITS_MASK = 0x0000000100000001
# A bias (`head_start`) is added to both counters so that only a majority vote sets this bit.
MAJORITY_BIT = 30


@dataclass(frozen=True)
class SimHash:
    """Computes fingerprints made of `max_distance + blocks_per_key` 16-bit blocks.

    By the pigeonhole principle, two fingerprints within Hamming distance `max_distance` match on
    at least `blocks_per_key` blocks. Many more distant pairs do too. Each combination of that many
    blocks forms a blocking key. The key space should be at least as large as the number of
    distinct lines: two blocks are enough for billions of lines, and three for any corpus.
    """

    max_distance: int = 4
    blocks_per_key: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= 16 or not 1 <= self.blocks_per_key <= 3:
            raise ValueError(
                "max_distance must be from 0 to 16, and blocks_per_key from 1 to 3."
            )

    @property
    def blocks(self) -> list[str]:
        """The field names of the fingerprint struct."""
        return [f"block_{i}" for i in range(self.max_distance + self.blocks_per_key)]

    def fingerprints(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return `id_cols`, `n_words` and `simhash` for rows with a non-empty `words` array.

        Each distinct word counts once; otherwise stop words or repeated phrases would dominate and
        make unrelated lines collide. Longer words are rarer, so they get a higher weight. No
        shuffle is needed if `df` is already partitioned by a subset of `id_cols`.
        """
        distinct_words = F.posexplode(F.array_distinct("words")).alias("at", "word")
        words = df.withColumn("n_words", F.size("words")).select(
            *id_cols, "n_words", distinct_words
        )
        extra_weights = (
            (F.octet_length("word") > length).cast("int") for length in LENGTH_STEPS
        )
        features = words.select(
            *id_cols,
            "n_words",
            F.expr(f"at - at % {WORDS_PER_RUN} AS run"),
            sum(extra_weights, F.lit(1)).alias("weight"),
            F.xxhash64("word").alias("feature"),
        )
        lanes = range(len(self.blocks) * BLOCK_BITS // 8)
        hash_cols = {
            f"bits_{n}": F.xxhash64(F.col("feature").bitwiseXOR(n)) for n in lanes[::8]
        }
        votes = features.withColumns(hash_cols)
        n_words = F.max("n_words").alias("n_words")
        run_totals = votes.groupBy(*id_cols, "run").agg(
            n_words, F.sum("weight").alias("weight"), *map(_count_lane, lanes)
        )
        vote_totals = run_totals.groupBy(*id_cols).agg(
            n_words,
            F.expr(
                f"({2**MAJORITY_BIT - 1} - sum(weight) DIV 2) * {HALF_LOW_BITS_MASK} AS head_start"
            ),
            *map(_sum_bit_votes, range(len(self.blocks))),
        )
        blocks = (_majority_bits(i).alias(name) for i, name in enumerate(self.blocks))
        return vote_totals.select(
            *id_cols, "n_words", F.struct(*blocks).alias("simhash")
        )

    def keys(self, simhash: Column) -> Column:
        """Return an array of blocking keys, one per combination of `blocks_per_key` blocks."""
        keys = []
        for i, block_names in enumerate(combinations(self.blocks, self.blocks_per_key)):
            key = F.lit(i).cast("long")
            for name in block_names:
                key = F.shiftleft(key, BLOCK_BITS).bitwiseOR(simhash[name])
            keys.append(key)
        return F.array(*keys)

    def are_close(self, left: Column, right: Column) -> Column:
        """Return whether at most a quarter of the bits differ. Chance collisions rarely pass."""
        distance = sum(
            F.bit_count(left[name].bitwiseXOR(right[name])) for name in self.blocks
        )
        return distance <= len(self.blocks) * BLOCK_BITS // 4


def _count_lane(lane: int) -> Column:
    """Sum the weights of the words that set each of a lane's eight fingerprint bits."""
    set_bits = F.shiftright(f"bits_{lane - lane % 8}", lane % 8).bitwiseAND(
        BYTE_LOW_BITS_MASK
    )
    return F.sum(set_bits * F.col("weight")).alias(f"lane_{lane}")


def _sum_bit_votes(block: int) -> Column:
    counter_pairs = (
        F.shiftright(f"lane_{lane}", 8 * byte).bitwiseAND(FIRST_AND_FIFTH_BYTE_MASK)
        for lane in (2 * block, 2 * block + 1)
        for byte in range(4)
    )
    return F.array(*map(F.sum, counter_pairs)).alias(f"tallies_{block}")


def _majority_bits(block: int) -> Column:
    def append_majority_bits(acc: Column, pair: Column) -> Column:
        bits = F.shiftright(pair + F.col("head_start"), MAJORITY_BIT).bitwiseAND(
            HALF_LOW_BITS_MASK
        )
        return F.shiftleft(acc, 1).bitwiseOR(bits)

    def merge_halves(acc: Column) -> Column:
        return (
            acc.bitwiseOR(F.shiftright(acc, 24))
            .bitwiseAND(2**BLOCK_BITS - 1)
            .cast("int")
        )

    return F.aggregate(
        f"tallies_{block}", F.lit(0).cast("long"), append_majority_bits, merge_halves
    )
