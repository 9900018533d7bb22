"""Tests for byte-balanced sharding against a cumulative-sum reference."""

from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest

from salesmart.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support.tables import collect_sorted_rows

ROWS = [
    (n * 37 % 401 - 100, random_text(n, 1 + n * n % 150, "east")) for n in range(400)
]


def test_assigns_rows_to_shards_by_byte_midpoint(cluster_like):
    rows = sorted(
        [*ROWS, *edge_case_rows()], key=lambda row: (row[0] is not None, row[0])
    )
    contents = [(text or "").encode() for _, text, *_ in rows]
    total_bytes = sum(len(content) + 16 for content in contents)
    offset = 0
    expected = []
    for (doc_id, *_), content in zip(rows, contents, strict=True):
        size = len(content) + 16
        shard = (2 * offset + size) * 7 // (2 * total_bytes)
        slot = sum(prior_row[0] == shard for prior_row in expected)
        expected.append((shard, slot, doc_id, size, zlib.crc32(content)))
        offset += size
    sharded_df = assign_shards(documents(cluster_like, rows[::-1]), 7)
    assert (
        collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "size", "text_crc32")
        == expected
    )


def test_written_shards_are_contiguous_ordered_and_balanced(spark, tmp_path):
    write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 5)
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={n}").to_pylist() for n in range(5)
    ]
    assert [
        (row["doc_id"], row["text"]) for shard in shards for row in shard
    ] == sorted(ROWS)
    sizes = [[len(row["text"].encode()) + 16 for row in shard] for shard in shards]
    target_size = sum(map(sum, sizes)) / 5
    max_row_size = max(map(max, sizes))
    assert all(abs(sum(shard) - target_size) <= max_row_size for shard in sizes)


@pytest.mark.parametrize(
    ("rows", "places"), [([], []), ([(1, "a"), (2, "b")], [(2, 0), (7, 0)])]
)
def test_too_few_rows_leave_shards_empty(spark, rows, places):
    assert (
        collect_sorted_rows(assign_shards(documents(spark, rows), 10), "shard", "slot")
        == places
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(documents(spark, []), 0)
