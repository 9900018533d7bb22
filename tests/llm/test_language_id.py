"""Tests for language identification: Kneser-Ney smoothing, held-out accuracy and rejection."""

from __future__ import annotations

from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from salesmart.llm.kneser_ney import (
    ALPHABET_SIZE,
    DISCOUNT,
    CharacterModel,
    extract_char_ngrams,
)
from salesmart.llm.language_id import identify_languages, train_identifier
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support.tables import collect_sorted_rows

TRAINED_LANGUAGES = ("north", "south")


def build_character_model(text, order):
    ngrams = extract_char_ngrams([text], order)
    return CharacterModel(ngrams.distinct, np.bincount(ngrams.indices))


def as_code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, random_text(n, 80, TRAINED_LANGUAGES[n % 2]), TRAINED_LANGUAGES[n % 2])
        for n in range(300)
    ]
    invalid_rows = [
        (500, None, "north"),
        (501, "123", "digits"),
        (502, random_text(1, 80, "east"), None),
    ]
    return train_identifier(
        documents(spark, [*rows, *invalid_rows]), texts_per_language=60
    )


def test_probabilities_match_interpolated_kneser_ney_and_sum_to_one():
    text = random_text(1, 50)
    padded = f"  {text} "
    counts = Counter(padded[i : i + 3] for i in range(len(padded) - 2))
    model = build_character_model(text, 3)
    query_ngrams = [*list(counts)[:30], "zzk", "kaz", "zar", "漢漢漢"]
    expected = [reference_probability(counts, ngram) for ngram in query_ngrams]
    assert model.probabilities(as_code_points(query_ngrams)) == pytest.approx(
        expected, rel=1e-9
    )

    *seen_probs, unseen_prob = model.probabilities(
        as_code_points(f"ka{char}" for char in [*set(text), "漢"])
    )
    assert sum(seen_probs) + unseen_prob * (
        ALPHABET_SIZE - len(seen_probs)
    ) == pytest.approx(1)


def test_cross_entropy_ignores_adjacent_texts_case_and_punctuation():
    model = build_character_model(random_text(1), 4)
    batch_entropies = model.cross_entropies(
        extract_char_ngrams(["abc", "", "KAR, vik!! 7", "?"], 4)
    )
    assert (
        batch_entropies[2]
        == model.cross_entropies(extract_char_ngrams(["kar vik"], 4))[0]
    )
    assert np.isinf(batch_entropies[[1, 3]]).all()


def test_unseen_texts_are_classified_correctly_and_accepted(spark, identifier):
    rows = [
        (
            n,
            random_text(n, 4 + n % 50, TRAINED_LANGUAGES[n % 2]),
            TRAINED_LANGUAGES[n % 2],
        )
        for n in range(1000, 1200)
    ]
    predictions_df = identify_languages(documents(spark, rows), identifier)
    assert tuple(identifier.models) == TRAINED_LANGUAGES
    correct_df = predictions_df.filter(
        "lang_pred = lang AND NOT rejected AND score BETWEEN 0.5 AND 1"
    )
    assert correct_df.count() == len(rows)


def test_unknown_languages_and_gibberish_are_rejected(spark, identifier):
    # Generate synthetic gibberish from random letters.
    gibberish = "".join(Random(1).choices(ascii_lowercase + "    ", k=400))
    mostly_unknown = f"{random_text(1, 20)} {random_text(2, 2000, 'east')}"
    rows = enumerate([random_text(1, 50, "east"), gibberish, mostly_unknown])
    for row in identify_languages(documents(spark, rows), identifier).collect():
        assert row.rejected and row.score < 0.5 and row.lang_pred in TRAINED_LANGUAGES


def test_large_alphabet_does_not_evict_low_resource_language_ngrams(spark):
    # Random ideographs simulate a language with over a million distinct n-grams.
    rng = Random(3)
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x5E00)]
    ideograph_rows = [
        (n, "".join(rng.choices(alphabet, k=11_000)), "large") for n in range(100)
    ]
    classifier = train_identifier(
        documents(spark, [*ideograph_rows, (100, random_text(1), "north")])
    )
    ngrams = extract_char_ngrams([random_text(1)], 4).distinct
    expected = build_character_model(random_text(1), 4).probabilities(ngrams)
    assert classifier.models["north"].probabilities(ngrams) == pytest.approx(expected)


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions_df = identify_languages(documents(spark, edge_case_rows()), identifier)
    undetermined_df = predictions_df.filter(
        "lang_pred = 'und' AND rejected AND score = 0"
    )
    assert collect_sorted_rows(undetermined_df, "doc_id") == [
        (9000,),
        (9001,),
        (9002,),
        (9003,),
    ]
    assert collect_sorted_rows(predictions_df.filter("NOT rejected"), "doc_id") == [
        (None,),
        (9005,),
        (9006,),
        (9006,),
    ]


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), ([(1, "kar", "north")], "north")]
)
def test_accepts_alphabetic_text_when_training_data_is_insufficient(
    spark, rows, language
):
    identifier = train_identifier(documents(spark, rows))
    predictions_df = identify_languages(documents(spark, [(2, "xyz")]), identifier)
    assert collect_sorted_rows(predictions_df, "lang_pred", "rejected") == [
        (language, False)
    ]
