"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from salesmart.llm.line_dedup import (
    dedup_lines,
    encode_words_as_chars,
    within_edit_distance,
)
from salesmart.llm.simhash import SimHash
from tests.llm.support import (
    documents,
    apply_random_edits,
    reference_connected_components,
    edge_case_rows,
    random_text,
)


def tokenize_line(line):
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_word != right_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def similar_groups(lines, min_similarity_pct=80):
    def is_similar(left, right):
        max_edits = max(len(left), len(right)) * (100 - min_similarity_pct) // 100
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    return reference_connected_components(
        lines, (pair for pair in combinations(lines, 2) if is_similar(*pair))
    )


def kept_ids(spark, lines, **dedup_kwargs):
    deduped_df = dedup_lines(
        documents(spark, enumerate(map(" ".join, lines))), **dedup_kwargs
    )
    return {row.doc_id for row in deduped_df.filter("n_removed = 0").collect()}


def fingerprints(spark, lines):
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "number long, words array<string>"
    )
    rows = SimHash().fingerprints(lines_df, ["number"]).collect()
    assert all(row.n_words == len(lines[row.number]) for row in rows)
    return {lines[row.number]: tuple(row.simhash) for row in rows}


def make_corpus():
    rng = Random(2)
    boilerplate_lines = [
        apply_random_edits(random_text(1, 90), rng, 1) for _ in range(60)
    ]
    rows = [
        (n, f"{random_text(100 + n, 20)}\n{boilerplate_lines[n]}\n\nAll rights kept.")
        for n in range(60)
    ]
    long_words = [word for word in random_text(2).split() if len(word) > 3]
    return [
        *rows,
        (70, "ALL  RIGHTS, kept!\r\n---\n---\nown line\nOwn line"),
        (71, "\n".join(" ".join(["echo"] * count) for count in (10, 12, 15, 18, 40))),
        (72, f"{' '.join(long_words)}\n{' '.join(reversed(long_words))}"),
        (73, "all rights kept"),
        *edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def result(spark):
    return dedup_lines(documents(spark, make_corpus())).collect()


def test_dedup_lines_matches_brute_force_reference(spark, result):
    first_seen = {}
    for doc_id, text, *_ in sorted(
        make_corpus(), key=lambda row: (row[0] is not None, row[0])
    ):
        for line_number, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(
                tokenize_line(line), (len(first_seen), doc_id, line_number)
            )
    groups = similar_groups([line for line in first_seen if line])
    retained_keys = {min(map(first_seen.get, group))[1:] for group in groups.values()}
    expected = Counter()
    for doc_id, text, *_ in make_corpus():
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for n, line in enumerate(lines)
            if (doc_id, n) in retained_keys or not tokenize_line(line)
        ]
        expected[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    assert (
        Counter((r.doc_id, r.text, r.n_lines, r.n_removed) for r in result) == expected
    )


def test_removes_near_duplicates_but_keeps_separators_and_reordered_lines(result):
    by_id = {row.doc_id: row for row in result}
    assert sum(by_id[n].n_removed == 2 for n in range(60)) >= 55
    assert by_id[70].text == "---\n---\nown line"
    assert [line.count("echo") for line in by_id[71].text.split("\n")] == [10, 40]
    assert by_id[72].n_removed == 0
    assert by_id[73].text == ""


def test_removes_variants_at_edit_distance_threshold_but_not_beyond(spark):
    lines, expected = [], set()
    for seed, (word_count, case_index) in enumerate(
        product((5, 9, 10, 15, 24, 50, 200), range(4))
    ):
        original = random_text(seed, word_count).split()
        # Evenly spaced edits leave the fewest word n-grams intact.
        replaced = [
            f"new{i}" if i % 5 == 4 else word for i, word in enumerate(original)
        ]
        shortened = [word for i, word in enumerate(original) if i % 5 != 4]
        over_threshold = ["other", *replaced[1:]]
        expected |= {len(lines), len(lines) + (case_index == 3)}
        lines += [
            (original, replaced),
            (original, shortened),
            (shortened, original),
            (original, over_threshold),
        ][case_index]
    assert kept_ids(spark, lines) == expected


@pytest.mark.parametrize("percent", [45, 60, 80, 100])
def test_small_vocabulary_lines_are_grouped_by_edit_distance_only(spark, percent):
    rng, lines = Random(percent), []
    for i in range(240):
        vocabulary = [f"{letter}{i % 12}" for letter in "abc"]
        lines.append(tuple(rng.choices(vocabulary, [5, 2, 1], k=rng.randint(1, 16))))
    expected_ids = {
        min(map(lines.index, group))
        for group in similar_groups(lines, percent).values()
    }
    assert kept_ids(spark, lines, min_similarity=percent / 100) == expected_ids


def test_preserves_passthrough_columns(result):
    assert {(row["_document"], row["_kept"], row["_lines"]) for row in result} == {
        ("mine",) * 3
    }


def test_edit_distance_is_word_level(spark):
    rng = Random(4)
    lines = [
        rng.choices(["a", "b", "ab", "漢"], k=rng.randint(1, 7)) for _ in range(25)
    ]
    pairs = [(*pair, rng.randint(0, 4)) for pair in combinations(lines, 2)]
    pairs_df = spark.createDataFrame(
        pairs, "one array<string>, other array<string>, edits int"
    )
    match_expr = within_edit_distance(
        encode_words_as_chars(F.col("one")),
        encode_words_as_chars(F.col("other")),
        F.col("edits"),
    )
    rows = pairs_df.select("*", match_expr).collect()
    assert all(
        is_match == (edit_distance(a, b) <= max_edits)
        for a, b, max_edits, is_match in rows
    )


def test_simhash_bits_are_weighted_majority_of_distinct_words(spark):
    line = (*random_text(3, 3000).split(), *["echo"] * 30_000)
    weights = {word: 1 + (len(word) > 3) + (len(word) > 6) for word in line}
    simhashes = fingerprints(spark, [line, *((word,) for word in weights)])
    for block, bit in product(range(6), range(16)):
        set_bit_weight = sum(
            weight
            for word, weight in weights.items()
            if simhashes[word,][block] >> bit & 1
        )
        assert simhashes[line][block] >> bit & 1 == (
            2 * set_bit_weight > sum(weights.values())
        )


@pytest.mark.parametrize(
    "simhash", [SimHash(), SimHash(max_distance=2, blocks_per_key=3)]
)
def test_fingerprints_within_max_hamming_distance_share_a_blocking_key(spark, simhash):
    rng, rows = Random(6), []
    for _ in range(200):
        blocks = [rng.getrandbits(16) for _ in simhash.blocks]
        flipped_blocks = list(blocks)
        for block_index in rng.sample(range(len(blocks)), simhash.max_distance):
            flipped_blocks[block_index] ^= 1 << rng.randrange(16)
        rows.append((blocks, flipped_blocks))
    struct_type = f"struct<{', '.join(f'{name}: int' for name in simhash.blocks)}>"
    pairs_df = spark.createDataFrame(rows, f"one {struct_type}, other {struct_type}")
    keys = (simhash.keys(F.col(name)) for name in pairs_df.columns)
    assert pairs_df.filter(~F.arrays_overlap(*keys)).isEmpty()
