"""Tests for the jobs on sample data against reference SQL, ground-truth labels or SentencePiece."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm import jobs, statements
from tests.llm.support import get_physical_plan
from tests.support.comparison import assert_same_table
from tests.support.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")


def get_fold_id(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def with_changed_fold(table, fold_id, num_folds, **overrides):
    rows = [
        r | overrides if get_fold_id(r["doc_id"], num_folds) == fold_id else r
        for r in table.to_pylist()
    ]
    return pa.Table.from_pylist(rows, table.schema)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS_SQL),
        (jobs.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_groups_match_reference_sql(
    spark, sample_dir, documents, job, statement
):
    with duckdb.connect() as conn:
        expected = pa.table(
            conn.register("documents", documents).sql(statement).arrow()
        )
    assert_same_table(job(spark, sample_dir).toArrow(), expected)


def test_sharding_populates_all_shards_without_python_udfs(
    spark, sample_dir, documents
):
    sharded_df = jobs.balanced_shards(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
    shard_stats = collect_sorted_rows(
        sharded_df.groupBy("shard").agg(F.count("*"), F.max("slot") + 1)
    )
    assert [
        shard for shard, num_rows, num_slots in shard_stats if num_rows == num_slots
    ] == list(range(jobs.NUM_SHARDS))
    assert sum(num_rows for _, num_rows, _ in shard_stats) == len(documents)


def test_source_mix_samples_150_percent_of_corpus_words(spark, sample_dir):
    total_words, sampled_words = (
        jobs.source_mix(spark, sample_dir).agg(F.sum("size"), F.sum("taken")).first()
    )
    assert sampled_words == pytest.approx(1.5 * total_words, rel=0.01)


def test_predicts_held_out_languages_without_label_leakage(spark, documents, tmp_path):
    pq.write_table(
        with_changed_fold(documents, 2, 4, lang="xx"), tmp_path / "documents.parquet"
    )
    true_labels = {row["doc_id"]: row["lang"] for row in documents.to_pylist()}
    predictions = jobs.document_languages(spark, str(tmp_path)).collect()
    assert all(row.held_out == (get_fold_id(row.doc_id, 4) == 2) for row in predictions)
    is_correct = [
        r.lang_pred == true_labels[r.doc_id] and not r.rejected
        for r in predictions
        if r.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_predicts_held_out_quality_without_label_leakage(
    spark, sample_dir, documents, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    pq.write_table(
        with_changed_fold(labels, 0, 5, quality=0), tmp_path / "labels.parquet"
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    predictions = {
        row.doc_id: row for row in jobs.quality_scores(spark, str(tmp_path)).collect()
    }
    held_out = [
        row for row in labels.to_pylist() if predictions[row["doc_id"]].held_out
    ]
    errors = [
        abs(predictions[row["doc_id"]].score - row["quality"]) for row in held_out
    ]
    assert len(predictions) == len(documents)
    assert sum(errors) < 0.05 * len(errors)


def test_token_digests_match_sentencepiece(spark, sample_dir, documents):
    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER_FILE}"
    )
    expected = []
    for row in documents.to_pylist():
        token_ids = tokenizer.encode(row["text"], add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(token_ids), *digests))
    result_df = jobs.token_round_trip(spark, sample_dir)
    assert get_physical_plan(result_df).count("compute_all") == 1
    assert collect_sorted_rows(result_df) == sorted(expected)
