"""Tests that lines sharing only a quoted passage are not compared pairwise. Text is synthetic."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from salesmart.llm import linking
from salesmart.llm.line_dedup import dedup_lines
from tests.llm.support import documents, apply_random_edits, random_text

ORIGINAL_COUNT = 200


def make_lines_with_quotes():
    """Return distinct lines with a shared suffix, plus one variant each of five and 20 of a sixth."""
    rng = Random(1)
    lines = [
        f"{random_text(seed, 50)} {random_text(1000, 40)}"
        for seed in range(ORIGINAL_COUNT)
    ]
    return [
        *lines,
        *(apply_random_edits(line, rng, 18) for line in [*lines[:5], *[lines[5]] * 20]),
    ]


@pytest.fixture
def pairs_tried(monkeypatch):
    pair_counts = []
    find_pairs = linking._pairs_across_components

    def find_and_count_pairs(*args):
        pairs_df = find_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(linking, "_pairs_across_components", find_and_count_pairs)
    return pair_counts


def test_finds_near_duplicates_among_lines_quoting_same_passage(spark, pairs_tried):
    deduped_df = dedup_lines(documents(spark, enumerate(make_lines_with_quotes())))
    unchanged_ids = {row.doc_id for row in deduped_df.filter("n_removed = 0").collect()}
    assert unchanged_ids == set(range(ORIGINAL_COUNT))
    assert pairs_tried[0] < 5 * ORIGINAL_COUNT


def test_pipeline_drops_near_duplicates_and_keeps_quoting_documents(spark, pairs_tried):
    lines = make_lines_with_quotes()
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, enumerate(lines)), ""
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == dict(
        enumerate(lines[:ORIGINAL_COUNT])
    )
    assert pairs_tried[0] < 5 * ORIGINAL_COUNT
