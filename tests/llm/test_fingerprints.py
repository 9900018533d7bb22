"""Tests for I-Match fingerprints against a reference lexicon and signatures computed in Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import documents, edge_case_rows, get_physical_plan, random_text
from tests.support.tables import collect_sorted_rows

ORIGINAL = random_text(1, 400)
ROWS = [
    *((n, random_text(n, 400)) for n in range(1, 80)),
    (101, ", ".join(reversed(ORIGINAL.upper().split())) + " unheardof"),
    (102, f"{random_text(1, 360)} {random_text(500, 40)}"),
    *edge_case_rows(),
]


def extract_terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, ROWS), min_idf=1.0, max_idf=4.0)


@pytest.fixture(scope="module")
def prints(spark, lexicon):
    fingerprints_df = fingerprint_documents(documents(spark, ROWS), lexicon)
    return dict(collect_sorted_rows(fingerprints_df, "doc_id", "fingerprint"))


def test_first_signature_hashes_sorted_terms_in_idf_range(lexicon, prints):
    doc_freqs = Counter(term for _, text, *_ in ROWS for term in extract_terms(text))
    expected_lexicon = {
        term: n for term, n in doc_freqs.items() if 1 <= math.log(len(ROWS) / n) <= 4
    }
    assert dict(collect_sorted_rows(lexicon, "term", "documents")) == expected_lexicon
    assert set(prints) == {row[0] for row in ROWS}
    for doc_id, text, *_ in ROWS:
        if hash_input := " ".join(
            sorted(extract_terms(text) & expected_lexicon.keys())
        ):
            assert prints[doc_id].startswith(
                hashlib.sha1(hash_input.encode()).hexdigest()[:16]
            )


def test_similarity_decreases_from_duplicate_to_edited_to_unrelated(spark, prints):
    pairs = [(1, 101), (1, 102), (1, 2), (9000, 9001), (9001, 9003)]
    similarities = (
        fingerprint_similarity(F.lit(prints[left]), F.lit(prints[right]))
        for left, right in pairs
    )
    duplicate, edited, unrelated, null_and_empty, without_terms = (
        spark.range(1).select(*similarities).first()
    )
    assert duplicate == null_and_empty == 1
    assert 0.2 < edited < 1
    assert unrelated == without_terms == 0


def test_salted_join_fallback_matches_broadcast_fingerprints(spark, lexicon, prints):
    fingerprints_df = fingerprint_documents(
        documents(spark, ROWS), lexicon, broadcast_bytes=0
    )
    assert "_salt" in get_physical_plan(fingerprints_df)
    assert dict(collect_sorted_rows(fingerprints_df, "doc_id", "fingerprint")) == prints


def test_subsets_sample_expected_fraction_of_lexicon(spark):
    docs_df = documents(spark, [(n, f"term{n}") for n in range(1000)])
    rows = fingerprint_documents(
        docs_df, build_lexicon(docs_df), halvings=[1, 1, 3]
    ).collect()
    memberships = [tuple(map(bool, row.fingerprint.split("-")[1:])) for row in rows]
    assert list(map(sum, zip(*memberships, strict=True))) == pytest.approx(
        [500, 500, 125], abs=50
    )
    assert sum(
        in_first and in_second for in_first, in_second, _ in memberships
    ) == pytest.approx(250, abs=50)


def test_empty_input_returns_no_fingerprints(spark):
    docs_df = documents(spark, [])
    assert fingerprint_documents(docs_df, build_lexicon(docs_df)).collect() == []
