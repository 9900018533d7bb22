"""Compute sets of 64-bit word shingle hashes and their bottom-k sketches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from salesmart.llm.batches import hash_strings, map_texts, mix64, split_words

SUMMARY_SCHEMA = "n_shingles long, digest binary, sketch array<long>"


@dataclass(frozen=True)
class Shingler:
    """Builds word shingles of length `words`, using ASCII lowercasing and whitespace splitting.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """

    words: int
    sketch_size: int

    def full_set(self, text: Column) -> Column:
        """Return the hashes of all distinct shingles in ascending order."""
        return map_texts(text, lambda: self._full_sets, "array<long>")

    def summary(self, text: Column) -> Column:
        """Return the shingle set's size (`n_shingles`), 128-bit `digest` and bottom-k `sketch`."""
        return map_texts(text, lambda: self._summaries, SUMMARY_SCHEMA)

    def _full_sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._sets(texts), pa.list_(pa.int64()))

    def _summaries(self, texts: pa.Array) -> pa.Array:
        hash_sets = self._sets(texts)
        fields = {
            "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary()),
            "sketch": pa.array(
                [s[: self.sketch_size] for s in hash_sets], pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        word_counts = np.bincount(words.text_of, minlength=len(texts))
        # Zero-pad each text so that shingles never span texts and short texts fill one shingle.
        padded = np.zeros(len(words.indices) + len(texts) * self.words, np.uint64)
        positions = np.arange(len(words.indices)) + words.text_of * self.words
        padded[positions] = hash_strings(words.vocabulary)[words.indices]
        hashes = np.zeros(len(padded) - self.words, np.uint64)
        for offset in range(self.words):
            hashes = mix64(hashes + padded[offset : offset + len(hashes)])
        starts = np.cumsum(word_counts + self.words) - word_counts - self.words
        ends = starts + np.maximum(
            word_counts - self.words + 1, np.minimum(word_counts, 1)
        )
        signed = hashes.view(np.int64)
        return [
            _distinct(signed[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
