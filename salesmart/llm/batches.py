"""Executor-side text processing on size-bounded Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def map_texts(
    text: Column, make_transform: Callable[[], ArrayFunction], return_type: str
) -> Column:
    """Apply an Arrow UDF to whole texts, treating nulls as empty strings.

    Each task calls `make_transform` once and applies the returned function to every chunk.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            yield from map(transform, iter_chunks(batch))
        # Python workers are reused across tasks and would otherwise retain their largest buffers.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(transform_batches, return_type)(
        F.make_valid_utf8(text.cast("string"))
    )


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of at most `CHUNK_BYTES` plus one text, treating nulls as empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // CHUNK_BYTES, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=False):
        yield texts[start:end].fill_null("")


@dataclass(frozen=True)
class WordBatch:
    """Flattened words from a batch of texts, dictionary-encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    indices: np.ndarray
    text_of: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = token_lists.value_parent_indices().filter(is_word)
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = (xxhash.xxh3_64_intdigest(value, seed) for value in as_bytes)
    return np.fromiter(hashes, np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
