"""Tests for exact deduplication against a pure-Python reference grouping."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.support import documents, edge_case_rows, split_words
from tests.support.tables import collect_sorted_rows

ROWS = [
    (1, "a b"),
    (2, "ab\t\x0b"),
    (3, "\na b"),
    (4, "a b"),
    (5, "A b"),
    *((n, "the same notice") for n in range(100, 700)),
    (None, "the same notice"),
    *edge_case_rows(),
]


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: F.length(text) % 2], ids=["strong", "weak"]
)
def test_groups_by_full_content_regardless_of_hash_collisions(cluster_like, digest):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    expected = Counter(
        (row[2], min(group)[2], len(group), row == min(group))
        for group in groups.values()
        for row in group
    )
    result_df = find_exact_duplicates(
        documents(cluster_like, ROWS), digest=digest, salts=3
    )
    assert (
        Counter(
            collect_sorted_rows(result_df, "doc_id", "keep_id", "group_size", "kept")
        )
        == expected
    )


def test_dedup_keeps_single_longest_copy_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(1, "a b"), (2, "a  b"), (2, "a  b"), (3, "a\n\nb"), (4, None)]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "document", "_copy") == [
        (n, "mine", "mine") for n in (2, 4)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
