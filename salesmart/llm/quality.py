"""A quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import (
    WordBatch,
    iter_chunks,
    hash_strings,
    map_texts,
    mix64,
    split_words,
)
from salesmart.llm.ftrl import Ftrl, SparseRows, sigmoid
from salesmart.llm.scratch import ScratchDir

INTERCEPT_INDEX = 0
WORD_CORE_PATTERN = r"[\pL\pM\pN]+"


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that maps n-grams of up to `longest` words to `2**bits` features.

    Each n-gram is hashed twice: by its words and by its word shapes, which capture only case,
    punctuation and whether a word repeats the previous one. Shape features help detect low-quality
    text made of unseen words.
    """

    longest: int = 2
    bits: int = 18

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Vectorise texts as an intercept plus square roots of length-normalised feature counts."""
        words = split_words(texts)
        row_keys = words.text_of << self.bits
        keys = [np.arange(len(texts)) << self.bits | INTERCEPT_INDEX]
        for token_hashes in (
            hash_strings(words.vocabulary)[words.indices],
            _hash_word_shapes(words),
        ):
            ngram_hashes = token_hashes
            for offset in range(self.longest):
                features = (ngram_hashes >> np.uint64(64 - self.bits)).astype(np.int64)
                in_same_text = row_keys[: len(ngram_hashes)] == row_keys[offset:]
                keys.append(
                    (row_keys[offset:] | np.maximum(features, INTERCEPT_INDEX + 1))[
                        in_same_text
                    ]
                )
                ngram_hashes = mix64(ngram_hashes[:-1]) + token_hashes[offset + 1 :]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = unique_keys >> self.bits
        features = unique_keys & ((1 << self.bits) - 1)
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        return SparseRows(
            len(texts), rows, features, np.where(features == INTERCEPT_INDEX, 1, values)
        )


def _hash_word_shapes(words: WordBatch) -> np.ndarray:
    patterns = pc.replace_substring_regex(
        words.vocabulary, WORD_CORE_PATTERN, "w"
    ).dictionary_encode()
    shape_hashes = hash_strings(patterns.dictionary, seed=1)[
        patterns.indices.to_numpy()
    ]
    for predicate in (pc.utf8_is_upper, pc.utf8_is_lower, pc.utf8_is_numeric):
        shape_hashes = mix64(
            shape_hashes + predicate(words.vocabulary).to_numpy(zero_copy_only=False)
        )
    is_repeat = (np.diff(words.indices, prepend=-1) == 0) & (
        np.diff(words.text_of, prepend=-1) == 0
    )
    return mix64(shape_hashes[words.indices] + is_repeat)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature."""

    hasher: NgramHasher
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1. Null or wordless texts use only the intercept."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.hasher.vectors(texts).dot(self.weights)))

        return map_texts(text, lambda: predict_batch, "double")


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on up to `max_examples` labelled documents, sampled by id hash.

    Examples are partitioned across learners, with about `learner_examples` each. Training runs for
    `rounds` rounds. In each round, every learner starts from the shared state and makes `passes`
    passes over its examples in a separate task, and Spark averages the learners' updates.
    """

    hasher: NgramHasher = NgramHasher()
    optimiser: Ftrl = Ftrl()
    max_examples: int = 20_000
    learner_examples: int = 2000
    rounds: int = 2
    passes: int = 3


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    how: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> QualityModel:
    """Train a binary classifier on full texts, joined on `doc_id` to `label_col` in `labels`.

    Labels other than 0 or 1, null ids and labels without a matching document are ignored. Each id
    yields one example, using the mean label and the maximum text if it has several. With no
    examples, every score is 0.5. The model size is fixed by the hasher.
    """
    state = np.zeros((2, 1 << how.hasher.bits))
    with ScratchDir(docs.sparkSession) as scratch:
        valid_labels = labels.filter(F.col(label_col).cast("double").isin(0.0, 1.0))
        mean_labels = valid_labels.groupBy("doc_id").agg(
            F.avg(F.col(label_col).cast("double")).alias("label")
        )
        matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sampled_labels = (
            matched_labels.withColumn("lot", F.xxhash64("doc_id"))
            .orderBy("lot")
            .limit(how.max_examples)
        )
        training_labels = scratch.store(sampled_labels)
        n_learners = math.ceil(training_labels.count() / how.learner_examples)
        if n_learners:
            labelled_docs = docs.select("doc_id", "text").join(
                F.broadcast(training_labels), "doc_id"
            )
            examples = scratch.store(
                labelled_docs.groupBy("lot", "label").agg(F.max("text").alias("text"))
            )
            for _ in range(how.rounds):
                state = state + _compute_mean_update(examples, state, n_learners, how)
    return QualityModel(how.hasher, how.optimiser.weights(state))


def score_quality(
    docs: DataFrame, model: QualityModel, *, cutoff: float = 0.5
) -> DataFrame:
    """Add or overwrite `score` and `predicted` (1 if the score is at least `cutoff`, else 0).

    Scores depend only on the full text, so duplicate rows get the same score. Empty input returns
    no rows.
    """
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def _compute_mean_update(
    examples: DataFrame, state: np.ndarray, n_learners: int, how: TrainingConfig
) -> np.ndarray:
    def train_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("lot")
        batches = [
            how.hasher.vectors(chunk)
            for chunk in iter_chunks(partition["text"].combine_chunks())
        ]
        labels = np.split(
            partition["label"].to_numpy(),
            np.cumsum([batch.count for batch in batches])[:-1],
        )
        local_state = state.copy()
        for _ in range(how.passes):
            for batch, batch_labels in zip(batches, labels, strict=True):
                how.optimiser.learn(local_state, batch, batch_labels)
        features = np.flatnonzero((local_state != state).any(axis=0))
        linear_delta, squared_grad_delta = (local_state - state)[:, features]
        return pa.table(
            {"feature": features, "pull": linear_delta, "squares": squared_grad_delta}
        )

    with_learner_id = examples.withColumn(
        "learner", F.pmod("lot", n_learners).cast("int")
    )
    updates = (
        with_learner_id.repartitionById(n_learners, "learner")
        .groupBy("learner")
        .applyInArrow(train_partition, "feature long, pull double, squares double")
    )
    features, *sums = (
        updates.groupBy("feature").sum("pull", "squares").toArrow().columns
    )
    total_update = np.zeros_like(state)
    total_update[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return total_update / n_learners
