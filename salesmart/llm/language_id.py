"""Language identification using character language models, with rejection of unknown languages."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import iter_chunks, map_texts
from salesmart.llm.kneser_ney import CharacterModel, extract_char_ngrams
from salesmart.llm.scratch import ScratchDir

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
HOLDOUT_MODULUS = 5
# Each bit per character above a language's rejection threshold divides its odds by this factor.
ODDS_PER_BIT = 4.0
PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with a model and a cross-entropy rejection threshold (`limits`) per language."""

    order: int
    models: Mapping[str, CharacterModel]
    limits: Mapping[str, float] = field(default_factory=dict)

    def verdict(self, text: Column) -> Column:
        """Predict the language whose model has the lowest cross-entropy on the full text.

        Returns a struct of `lang_pred`, its `cross_entropy`, `rejected` (true above the language's
        threshold) and a `score` from 0 to 1. The score is the language's probability among the
        trained languages, scaled down as the text approaches the threshold, where it is halved.
        Ties go to the first language name.

        Text that is null or has no letters is `und` with score 0, and is rejected. If there are no
        trained languages, other texts are also `und`, but are not rejected.
        """
        return map_texts(text, lambda: self._verdicts, PREDICTION_SCHEMA)

    def cross_entropies(self, text: Column) -> Column:
        """Return a map from each language to the text's cross-entropy in bits per character."""

        def compute(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(self._measure(texts.to_pylist())[0]), pa.list_(pa.float64())
            )

        entropies = map_texts(text, lambda: compute, "array<double>")
        return F.map_from_arrays(F.lit(list(self.models)), entropies)

    def _measure(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        grams = extract_char_ngrams(texts, self.order)
        entropies = [model.cross_entropies(grams) for model in self.models.values()]
        return np.column_stack(entropies), grams.per_text

    def _verdicts(self, chunk: pa.Array) -> pa.Array:
        texts = chunk.to_pylist()
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        language = np.full(len(texts), UNDETERMINED, object)
        rejected = ~has_letters
        score = np.zeros(len(texts))
        entropy = np.full(len(texts), np.nan)
        if self.models:
            entropies, lengths = (
                values[has_letters] for values in self._measure(texts)
            )
            best_index = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            excess_bits = (
                min_entropy
                - np.array([self.limits.get(lang, math.inf) for lang in self.models])[
                    best_index
                ]
            )
            normaliser = np.exp2(
                (min_entropy[:, None] - entropies) * lengths[:, None]
            ).sum(axis=1)
            language[has_letters] = np.array(list(self.models), object)[best_index]
            score[has_letters] = 1 / normaliser / (1 + ODDS_PER_BIT**excess_bits)
            entropy[has_letters], rejected[has_letters] = min_entropy, excess_bits > 0
        fields = {
            "lang_pred": pa.array(language, pa.string()),
            "score": pa.array(score),
            "cross_entropy": pa.array(entropy, mask=np.isnan(entropy)),
            "rejected": pa.array(rejected),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def train_identifier(
    labelled: DataFrame,
    *,
    order: int = 4,
    texts_per_language: int = 2000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train a language identifier on the rows that have a `lang` and a `text` containing letters.

    About `texts_per_language` distinct texts per language are sampled by hash and used in full.
    The models keep every n-gram of those texts, so model size depends only on the sample.

    Rejection thresholds are calibrated on a 20% holdout of the sample, using models trained on the
    rest. Each threshold targets `false_rejection_rate` on the holdout, but is clamped to 50-90% of
    the way from the median cross-entropy of the texts to that of the same texts reversed. Reversed
    text has the language's letters but none of its words. A language with too few texts for a
    holdout gets no threshold.
    """
    if order < 2:
        raise ValueError("order must be at least 2.")
    with ScratchDir(labelled.sparkSession) as scratch:
        sample = scratch.store(_sample_per_language(labelled, texts_per_language))
        counts = _count_ngrams(sample, order)
        calibration_identifier = LanguageIdentifier(
            order, _build_models(counts, "trial_count", order)
        )
        thresholds = _calibrate_thresholds(
            calibration_identifier, sample.filter("held_back"), false_rejection_rate
        )
    return LanguageIdentifier(order, _build_models(counts, "count", order), thresholds)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the fields of `LanguageIdentifier.verdict` as columns, replacing any of the same name.

    Predictions depend only on the text, so duplicate rows get the same result. Empty input returns
    no rows.
    """
    prediction = identifier.verdict(F.col("text"))
    field_names = ("lang_pred", "score", "cross_entropy", "rejected")
    return docs.withColumns({name: prediction[name] for name in field_names})


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), "text", F.xxhash64("text").alias("lot"))
    counts = (
        valid_docs.groupBy("lang")
        .agg(F.count_distinct("lot"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    languages = F.lit([lang for lang, _ in counts]).cast("array<string>")
    count_by_lang = F.map_from_arrays(
        languages, F.lit([count for _, count in counts]).cast("array<long>")
    )
    sample = valid_docs.filter(
        F.pmod("lot", count_by_lang[F.col("lang")]) < texts_per_language
    )
    is_holdout = (F.pmod(F.hash("lot"), HOLDOUT_MODULUS) == 0).alias("held_back")
    return sample.dropDuplicates(["lot", "lang"]).select("lang", "text", is_holdout)


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    schema = "lang string, held_back boolean, gram string, count long"
    partial_counts = sample.mapInArrow(
        partial(_count_partition_ngrams, order=order), schema
    )
    totals = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"),
        F.expr("sum(IF(held_back, 0, count)) AS trial_count"),
    )
    return totals.toArrow()


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices_by_group = defaultdict(list)
        for index, row in enumerate(batch.select(["lang", "held_back"]).to_pylist()):
            indices_by_group[row["lang"], row["held_back"]].append(index)
        for (lang, is_holdout), indices in indices_by_group.items():
            for chunk in iter_chunks(batch["text"].take(indices)):
                grams = extract_char_ngrams(chunk.to_pylist(), order)
                gram_strings = (
                    np.ascontiguousarray(grams.distinct).view(f"U{order}").ravel()
                )
                columns = {
                    "lang": pa.repeat(lang, len(gram_strings)),
                    "held_back": pa.repeat(is_holdout, len(gram_strings)),
                    "gram": pa.array(gram_strings, pa.string()),
                    "count": np.bincount(grams.indices),
                }
                yield pa.record_batch(columns)


def _build_models(
    counts: pa.Table, count_column: str, order: int
) -> dict[str, CharacterModel]:
    nonzero_counts = counts.filter(pc.field(count_column) > 0)
    models = {}
    for lang in sorted(nonzero_counts["lang"].unique().to_pylist()):
        lang_counts = nonzero_counts.filter(pc.field("lang") == lang)
        grams = (
            np.array(lang_counts["gram"].to_pylist(), f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        models[lang] = CharacterModel(grams, lang_counts[count_column].to_numpy())
    return models


def _calibrate_thresholds(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    if not identifier.models:
        return {}
    with_reversed = holdout.filter(F.col("lang").isin(list(identifier.models))).select(
        "lang",
        F.posexplode(F.array("text", F.reverse("text"))).alias("backwards", "text"),
    )
    scored = with_reversed.withColumn(
        "bits", identifier.cross_entropies(F.col("text"))[F.col("lang")]
    )
    forward_bits, reversed_bits = (
        F.when(F.col("backwards") == direction, F.col("bits")) for direction in (0, 1)
    )
    entropy_stats = scored.groupBy("lang").agg(
        F.median(forward_bits),
        F.percentile(forward_bits, 1 - false_rejection_rate),
        F.median(reversed_bits),
    )
    return {
        lang: min(
            max(quantile, (median + reversed_median) / 2),
            median + 0.9 * (reversed_median - median),
        )
        for lang, median, quantile, reversed_median in entropy_stats.collect()
        if reversed_median > median
    }
