"""Character n-gram models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from salesmart.llm.batches import mix64

SPACE = ord(" ")
DISCOUNT = 0.75
ALPHABET_SIZE = sys.maxunicode + 1
# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramBatch:
    """Dictionary-encoded n-grams of several texts: `indices` into `distinct`, `per_text` counts."""

    distinct: np.ndarray
    indices: np.ndarray
    per_text: np.ndarray


def extract_char_ngrams(texts: Sequence[str], order: int) -> NgramBatch:
    """Extract one n-gram per lowercased letter and per word end, skipping all other characters."""
    padding = " " * (order - 1)
    joined = "".join(f"{padding}{text} " for text in texts)
    symbols = _normalise_code_points(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )
    lengths = np.array([len(text) + order for text in texts])
    starts = np.cumsum(lengths) - lengths

    target_mask = symbols != SPACE
    target_mask[1:] |= symbols[:-1] != SPACE
    keep_mask = target_mask.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(symbols[keep_mask], (0, 1)), order
    )
    gram_starts = np.flatnonzero(target_mask[keep_mask]) - (order - 1)

    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes *= HASH_MULTIPLIER
        hashes += column
    encoded = pa.array(hashes[gram_starts]).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.intp)
    distinct_starts[indices] = gram_starts
    return NgramBatch(
        windows[distinct_starts],
        indices,
        np.add.reduceat(target_mask, starts, dtype=np.int64),
    )


def _normalise_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    lookup = np.full(len(counts), SPACE, np.uint32)
    for code in np.flatnonzero(counts):
        if unicodedata.category(chr(code))[0] in "LM":
            lookup[code] = ord(chr(code).lower()[0])
    return lookup[code_points]


def _suffix_hashes(grams: np.ndarray) -> list[np.ndarray]:
    """Hash the suffixes of every n-gram, returning one array per suffix length starting at 0."""
    hashes = [np.zeros(len(grams), np.uint64)]
    for column in grams.T[::-1]:
        hashes.append(mix64(hashes[-1] + column))
    return hashes


@dataclass(frozen=True)
class _HashArray:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class CharacterModel:
    """Model of one language, built from distinct n-grams (rows of code points) and their counts.

    For each order it stores the discounted probability of every n-gram and the backoff weight of
    every context. Lower orders use continuation counts: the number of distinct characters that
    precede the n-gram.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self._levels: list[tuple[_HashArray, _HashArray]] = []
        while grams.shape[1]:
            *_, lower_order_hashes, hashes = _suffix_hashes(grams)
            contexts, context_ids = np.unique(
                _suffix_hashes(grams[:, :-1])[-1], return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            sort_indices = np.argsort(hashes)
            probs = _HashArray(
                hashes[sort_indices],
                ((counts - DISCOUNT) / totals[context_ids])[sort_indices],
            )
            backoff_weights = _HashArray(
                contexts, DISCOUNT * np.bincount(context_ids) / totals
            )
            self._levels.insert(0, (probs, backoff_weights))
            _, first_indices, counts = np.unique(
                lower_order_hashes, return_index=True, return_counts=True
            )
            grams = grams[first_indices, 1:]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        result = np.full(len(grams), 1 / ALPHABET_SIZE)
        hashes = _suffix_hashes(grams)[1:], _suffix_hashes(grams[:, :-1])
        for (probs, backoff_weights), gram, context in zip(
            self._levels, *hashes, strict=True
        ):
            result = probs.get(gram, 0.0) + backoff_weights.get(context, 1.0) * result
        return result

    def cross_entropies(self, grams: NgramBatch) -> np.ndarray:
        """Return each text's cross-entropy in bits per character, or inf if it has no n-grams."""
        bits = -np.log2(self.probabilities(grams.distinct))
        has_grams = grams.per_text > 0
        starts = (np.cumsum(grams.per_text) - grams.per_text)[has_grams]
        entropies = np.full(len(has_grams), np.inf)
        entropies[has_grams] = (
            np.add.reduceat(bits[grams.indices], starts) / grams.per_text[has_grams]
        )
        return entropies
