"""Tests for the quality classifier: FTRL updates, features and held-out accuracy."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.ftrl import Ftrl, SparseRows
from salesmart.llm.quality import (
    NgramHasher,
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support.tables import collect_sorted_rows

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join([max(text.split(), key=len)] * 40),
)


def example(number):
    text = random_text(number, 20 + number % 80)
    return (
        (number, text, 1)
        if number % 4
        else (number, TEXT_CORRUPTIONS[number % 3](text), 0)
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = list(map(example, range(400)))
    edge_case_labels = [
        (None, 1),
        (7777, 0),
        (9000, 1),
        (9003, None),
        (9004, 7),
        (9006, 1),
        (9006, 1),
    ]
    labels = [*((doc_id, label) for doc_id, _, label in examples), *edge_case_labels]
    docs_df = documents(spark, [*(row[:2] for row in examples), *edge_case_rows()])
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    return train_quality_model(
        docs_df, labels_df, how=TrainingConfig(max_examples=300, learner_examples=100)
    )


def test_ftrl_updates_match_published_algorithm():
    rng = Random(1)
    optimiser = Ftrl(alpha=0.5, beta=1.0, l1=0.2, l2=0.3)
    rows = [{f: rng.random() for f in rng.sample(range(6), 3)} for _ in range(50)]
    labels = [int(0 in row) for row in rows]
    z, n = [0.0] * 7, [0.0] * 7

    def compute_weight(f):
        thresholded_z = 0 if abs(z[f]) <= 0.2 else z[f] - math.copysign(0.2, z[f])
        return -thresholded_z / ((1 + math.sqrt(n[f])) / 0.5 + 0.3)

    for row, label in zip(rows, labels, strict=True):
        error = (
            1 / (1 + math.exp(-sum(compute_weight(f) * x for f, x in row.items())))
            - label
        )
        for f, x in row.items():
            sigma = (math.sqrt(n[f] + (error * x) ** 2) - math.sqrt(n[f])) / 0.5
            z[f], n[f] = (
                z[f] + error * x - sigma * compute_weight(f),
                n[f] + (error * x) ** 2,
            )

    entries = [
        (row_index, *entry)
        for row_index, row in enumerate(rows)
        for entry in row.items()
    ]
    state = np.zeros((2, 7))
    optimiser.learn(
        state, SparseRows(50, *map(np.array, zip(*entries, strict=True))), labels
    )
    assert optimiser.weights(state) == pytest.approx(
        list(map(compute_weight, range(7)))
    )


def test_features_are_independent_of_other_texts_in_batch():
    hasher = NgramHasher(longest=3)
    texts = ["a b", "b b c", "", "c", "c d e f"]
    weights = np.random.default_rng(1).normal(size=1 << hasher.bits)
    unbatched_scores = [
        hasher.vectors(pa.array([text])).dot(weights)[0] for text in texts
    ]
    assert list(hasher.vectors(pa.array(texts)).dot(weights)) == unbatched_scores


def test_classifies_held_out_texts(spark, model):
    examples = list(map(example, range(1000, 1200)))
    scored_df = score_quality(documents(spark, (row[:2] for row in examples)), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (n, label) for n, _, label in examples
    ]


def test_scoring_uses_full_text(spark, model):
    text_with_corrupt_tail = (
        f"{random_text(1, 200)} {TEXT_CORRUPTIONS[0](random_text(2, 20_000))}"
    )
    assert (
        score_quality(documents(spark, [(1, text_with_corrupt_tail)]), model)
        .first()
        .predicted
        == 0
    )


def test_edge_case_rows_get_valid_scores(spark, model):
    scores = collect_sorted_rows(
        score_quality(documents(spark, edge_case_rows()), model), "doc_id", "score"
    )
    assert len(scores) == len(edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({score for doc_id, score in scores if doc_id in (9000, 9001, 9002)}) == 1


def test_empty_training_set_yields_score_of_one_half(spark):
    empty_df = documents(spark, [])
    untrained_model = train_quality_model(
        empty_df, spark.sql("SELECT 1 AS doc_id, 1 AS quality")
    )
    assert score_quality(empty_df, untrained_model).collect() == []
    assert (
        score_quality(documents(spark, [(1, "a")]), untrained_model).first().score
        == 0.5
    )
