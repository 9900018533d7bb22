"""Tests that boilerplate deduplication avoids all-pairs comparison, using synthetic text."""

from __future__ import annotations

import corpus_pipeline
from salesmart.llm import line_dedup
from tests.llm.support import documents


def notice(number):
    """Build a boilerplate line in one of four word orders, each matching two of the other three."""
    words = [f"word{i}" for i in range(39)]
    if number & 1:
        words[:6] = reversed(words[:6])
    if number & 2:
        words[-6:] = reversed(words[-6:])
    return " ".join([*words[:20], f"own{number}", *words[20:]])


def test_pipeline_deduplicates_boilerplate_with_bounded_comparisons(spark, monkeypatch):
    pair_counts = []
    original_fn = line_dedup.at_both_ends

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_fn(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "at_both_ends", record_pair_count)
    docs_df = documents(spark, enumerate(map(notice, range(500))))
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, "")
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {0: notice(0)}
    assert sum(pair_counts) < 10 * 500
