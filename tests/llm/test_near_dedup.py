"""Tests for near-duplicate detection against a brute-force comparison of shingle sets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from salesmart.llm.near_dedup import NearDedupConfig, find_near_duplicates
from salesmart.llm.shingles import Shingler
from tests.llm.support import (
    documents,
    apply_random_edits,
    reference_connected_components,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support.tables import collect_sorted_rows


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def make_edge_case_corpus():
    rng = Random(5)
    large_cluster = [
        apply_random_edits(random_text(1, 200), rng, rng.randint(0, 5))
        for _ in range(300)
    ]
    variants_without_original = [
        apply_random_edits(random_text(2, 300), rng, 2) for _ in range(40)
    ]
    boilerplate = [
        f"{random_text(3, 150)} {random_text(100 + n, 5 + n)}" for n in range(40)
    ]
    chain = [random_text(4, 120)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    at_threshold = [
        random_text(6, 104),
        random_text(6, 84),
        random_text(7, 104),
        random_text(7, 83),
    ]
    short_texts = [
        "Two words",
        "two\tWORDS\n",
        "two words more",
        "É",
        "é",
        random_text(8, 9),
        random_text(8, 8),
    ]
    texts = [
        *large_cluster,
        *variants_without_original,
        *boilerplate,
        *chain,
        *at_threshold,
        *short_texts,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (800, apply_random_edits(random_text(777, 20_000), rng, 50)),
        *edge_case_rows(),
    ]


def test_components_match_brute_force_comparison(spark):
    rows = make_edge_case_corpus()
    shingle_sets = [shingles(row[1]) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 5 * overlap >= 4 * (len(a) + len(b) - overlap)
    ]
    expected = Counter()
    for index, component in reference_connected_components(
        range(len(rows)), edges
    ).items():
        doc_id = rows[index][0]
        component_id = min(rows[member][0] for member in component)
        expected[
            doc_id, len(shingle_sets[index]), component_id, doc_id == component_id
        ] += 1
    result_df = find_near_duplicates(documents(spark, rows))
    assert (
        Counter(
            collect_sorted_rows(
                result_df, "doc_id", "n_shingles", "component_id", "kept"
            )
        )
        == expected
    )


def test_sketch_contains_smallest_shingle_hashes(spark):
    shingler = Shingler(words=5, sketch_size=16)
    text = F.col("text")
    docs_df = documents(spark, [(1, random_text(1, 10)), *edge_case_rows()])
    for summary, hashes in docs_df.select(
        shingler.summary(text), shingler.full_set(text)
    ).collect():
        assert (summary.n_shingles, summary.sketch) == (
            len(hashes),
            sorted(set(hashes))[:16],
        )


def test_similarity_estimate_accepts_only_similar_sketches(spark):
    candidates = F.explode(
        F.array(*(F.sequence(F.lit(n), F.lit(n + 63)) for n in (10, 50)))
    )
    pairs_df = spark.range(1).select(
        F.sequence(F.lit(0), F.lit(63)).alias("a"), candidates.alias("b")
    )
    result_df = pairs_df.select(
        F.col("b")[0], NearDedupConfig().looks_similar(F.col("a"), F.col("b"))
    )
    assert collect_sorted_rows(result_df) == [(10, True), (50, False)]


def test_rejects_sketch_size_too_small_for_miss_rate():
    with pytest.raises(ValueError, match="too small"):
        NearDedupConfig(threshold=0.5, sketch_size=16)
