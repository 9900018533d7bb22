"""Stage-by-stage tests for the corpus pipeline, using a corpus that exercises every stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from salesmart.llm.scratch import materialize_result
from tests.llm.support import documents, edge_case_rows, random_text, split_words

LANGUAGES = ("north", "south")
SOURCES = ("books", "forum", "web")
FOOTER = random_text(700, 8)
CLEAN_ROWS = [
    (n, random_text(n, 120, LANGUAGES[n % 2]), LANGUAGES[n % 2], SOURCES[n % 3])
    for n in range(90)
]
DIRTY_ROWS = [
    (100, random_text(100, 80, "east"), None, "web"),
    (101, f"{random_text(101)}\n{FOOTER}", "north", "web"),
    (102, f"{random_text(102)}\n{FOOTER}", "north", "web"),
    (103, CLEAN_ROWS[0][1], "north", "web"),
    (
        104,
        CLEAN_ROWS[2][1].replace(" ", "\n", 60).replace("\n", " ", 59),
        "north",
        "web",
    ),
]


@pytest.fixture(scope="module")
def stages(spark):
    docs_df = documents(spark, [*CLEAN_ROWS, *DIRTY_ROWS, *edge_case_rows()])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize_result(stage(spark, docs_df, ""))
    return results


def collect_text_counts(df):
    return Counter((row.doc_id, row.text) for row in df.collect())


def test_language_id_drops_unknown_languages_and_texts_without_letters(stages):
    retained_ids = {doc_id for doc_id, _ in collect_text_counts(stages["language_id"])}
    assert retained_ids == {*range(90), 101, 102, 103, 104, 9005, 9006, None}


def test_line_dedup_removes_repeated_lines_and_exact_duplicate_document(stages):
    before = collect_text_counts(stages["language_id"])
    after = collect_text_counts(stages["line_dedup"])
    assert {doc_id for doc_id, _ in before - after} == {102, 103}
    assert list(after - before) == [(102, random_text(102))]
    assert stages["line_dedup"].filter("n_chars != length(text)").isEmpty()


def test_near_dedup_removes_rewrapped_copy_and_duplicate_row(stages):
    before = collect_text_counts(stages["line_dedup"])
    after = collect_text_counts(stages["near_dedup"])
    assert sorted(doc_id for doc_id, _ in (before - after).elements()) == [104, 9006]
    assert not after - before


def test_near_duplicate_with_multiline_edits_is_removed_before_mixing(spark):
    lines = [random_text(800 + n, 30).split() for n in range(8)]
    # Synthetic near duplicate: every sixth word is replaced in five of the eight lines.
    edited_lines = [
        ["kar" if i % 6 == 3 else word for i, word in enumerate(line)] for line in lines
    ]
    original, duplicate = (
        "\n".join(map(" ".join, text)) for text in (lines, edited_lines[:5] + lines[5:])
    )
    docs_df = documents(
        spark,
        [
            *CLEAN_ROWS,
            (200, original, "north", "web"),
            (201, duplicate, "north", "web"),
        ],
    )
    docs_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs_df = materialize_result(stage(spark, docs_df, ""))
        docs_by_stage[name] = set(collect_text_counts(docs_df.filter("doc_id >= 200")))
    assert docs_by_stage["language_id"] == {(200, original), (201, duplicate)}
    assert docs_by_stage["near_dedup"] == {(200, original)}


def test_source_mix_samples_whole_documents_at_most_twice(stages):
    before = collect_text_counts(stages["near_dedup"])
    after = collect_text_counts(stages["source_mix"])
    assert after.keys() <= before.keys()
    assert set(after.values()) == {1, 2}
    assert all(
        after[doc_id, text] == 2
        for doc_id, text, _, source in CLEAN_ROWS
        if source == "books"
    )


def test_every_sampled_document_is_tokenized(stages):
    sampled = stages["source_mix"].collect()
    tokenized = stages["sentencepiece"].collect()
    word_counts = {row.doc_id: len(split_words(row.text)) for row in sampled}
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in sampled
    )
    for row in tokenized:
        assert (
            row.decodes_exactly
            and len(row.token_ids) == row.n_tokens > word_counts[row.doc_id]
        )


def test_all_stages_except_last_preserve_input_columns(spark, stages):
    for stage_df in list(stages.values())[:-1]:
        assert stage_df.dtypes == documents(spark, []).dtypes
        assert stage_df.select("n_removed", "shard", "row").distinct().collect() == [
            ("mine",) * 3
        ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
