"""Tests for source mixing: target sizes, the splitting tree and the mixed output."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm.mixing import MixConfig, plan_mix, cyclic_weights
from salesmart.llm.splitting_tree import SplittingTree, permute
from tests.llm.support import documents, edge_case_rows, random_text, split_words
from tests.support.tables import collect_sorted_rows

SOURCES = ("web", "web", "web", "Books", "web", "code", "été", "web")
ROWS = [
    *((n, random_text(n, 5 + n % 90), None, SOURCES[n % 8]) for n in range(400)),
    *edge_case_rows(),
]
RECIPE = MixConfig(cyclic_weights(5, 2, 1), scale=1.5, block_words=100, shard_blocks=60)


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), RECIPE)


def test_targets_redistribute_excess_from_capped_sources():
    sizes = {"a": 100, "b": 400, "c": 1500, "empty": 0}
    assert RECIPE.targets(sizes) == {"a": 200, "b": 800, "c": 2000, "empty": 0}
    assert MixConfig({"a": 1, "c": 3}, scale=0.2).targets(sizes) == {
        **sizes,
        "b": 0,
        "c": 300,
    }
    assert MixConfig({"a": 1}, scale=9).targets(sizes)["a"] == 200


def test_each_source_is_within_half_a_document_of_target(mix):
    accounts = mix.accounts().collect()
    assert Counter((r.doc_id, r.size) for r in accounts) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in ROWS
    )
    by_source = {source: [] for source in ("Books", "code", "web", "été", None)}
    for row in accounts:
        by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in RECIPE.targets(sizes).items():
        rows = by_source[source]
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], float(target))
        }
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )


def test_mix_matches_planned_word_counts_in_shuffled_gapless_shards(spark, mix):
    mixed_rows = mix.documents(documents(spark, ROWS)).collect()
    remaining_words = Counter()
    shards = defaultdict(list)
    for doc_id, word_count in collect_sorted_rows(mix.accounts(), "doc_id", "taken"):
        remaining_words[doc_id] += word_count
    for row in mixed_rows:
        remaining_words[row.doc_id] -= len(split_words(row.text))
        shards[row.shard].append(row)
    assert not any(remaining_words.values())
    for rows in shards.values():
        assert [row.slot for row in rows] == list(range(len(rows)))
        assert len({row.source for row in rows}) > 2
    assert {row.position for row in mixed_rows} == {"mine"}


def test_mix_is_independent_of_row_order_and_partitioning(cluster_like, mix):
    reordered_mix = plan_mix(documents(cluster_like, ROWS[::-1]).repartition(3), RECIPE)
    columns = ("shard", "slot", "document.doc_id", "epoch")
    assert collect_sorted_rows(reordered_mix.draws, *columns) == collect_sorted_rows(
        mix.draws, *columns
    )


def test_shards_are_balanced_and_each_block_is_assigned_once():
    tree = SplittingTree((1000, 0, 37, 1, 260), shards=13, seed=3)
    shards = [list(zip(*tree.blocks(shard), strict=True)) for shard in range(13)]
    assert {len(shard) for shard in shards} == {99, 100}
    all_blocks = [
        (source, block)
        for source, quota in enumerate(tree.quotas)
        for block in range(quota)
    ]
    assert sorted(block for shard in shards for block in shard) == all_blocks


def test_source_block_count_per_shard_is_hypergeometric():
    counts = [
        SplittingTree((300, 700), 5, seed).ranges(3)[1][0] for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(200 * 0.3, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_keyed_permutation_is_bijective(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
