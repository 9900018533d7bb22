"""Encode text to token ids and decode it back, matching the SentencePiece library's output."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.llm.backtracking import Segmenter, find_reachable_pieces
from salesmart.llm.batches import ArrayFunction, map_texts
from salesmart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    read_piece_model,
)

ID_BYTES = 4
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 40
# Sentinel bytes that never occur in UTF-8. The first represents a control token during decoding.
CONTROL_MARK, INVALID_BYTE = b"\xff", b"\xfe"
UNDECODED_BYTE_PATTERN = re.compile("[\udc80-\udcfe]")


class PieceTokenizer:
    """Column functions for a SentencePiece model, loaded on the driver and sent to the tasks.

    They run row by row without a shuffle, on whole texts of any length. Duplicate rows get the
    same result, and empty tables and extra columns need no special handling. Null text is encoded
    as an empty string. With `begin_and_end`, each sequence is wrapped in the BOS and EOS ids.
    """

    def __init__(self, model_path: str | Path, *, begin_and_end: bool = True) -> None:
        model = self._model = read_piece_model(model_path)
        entries = zip(model.pieces, model.scores, model.kinds, strict=True)
        self._scores = find_reachable_pieces(
            {
                _restore_spaces(piece): score
                for piece, score, kind in entries
                if kind == NORMAL
            }
        )
        self._begin_and_end = begin_and_end

    def encode(self, text: Column) -> Column:
        """Encode `text` as an array of token ids."""

        def make_batch_fn() -> ArrayFunction:
            encoder = self.encoder()
            return lambda texts: _unpack_ids(encoder.encode_all(texts))

        return map_texts(text, make_batch_fn, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids. A null array returns null, and null ids are skipped.

        Each invalid UTF-8 byte becomes U+FFFD. An id outside the vocabulary raises an error.
        """

        def decode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.decoder().decode_all, batches)

        return F.arrow_udf(decode_all, "string")(
            F.array_compact(ids.cast("array<int>"))
        )

    def round_trip(self, text: Column, *, packed: bool = False) -> Column:
        """Return token `ids` and their `decoded` text. `packed` ids are little-endian uint32s."""

        def make_batch_fn() -> ArrayFunction:
            encoder, decoder = self.encoder(), self.decoder()

            def round_trip_batch(texts: pa.Array) -> pa.Array:
                packed_ids = encoder.encode_all(texts)
                id_lists = _unpack_ids(packed_ids)
                fields = [
                    packed_ids if packed else id_lists,
                    decoder.decode_all(id_lists),
                ]
                return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

            return round_trip_batch

        id_type = "binary" if packed else "array<int>"
        return map_texts(text, make_batch_fn, f"ids {id_type}, decoded string")

    def encoder(self) -> Encoder:
        """Create an encoder for a single task."""
        return Encoder(self._model, Segmenter(self._scores), self._begin_and_end)

    def decoder(self) -> Decoder:
        """Create a decoder for a single task."""
        return Decoder(self._model)


class Encoder(dict[str, bytes]):
    """Encodes text using a bounded cache of packed ids per word, segmenting on a cache miss."""

    def __init__(
        self, model: PieceModel, segmenter: Segmenter, begin_and_end: bool
    ) -> None:
        super().__init__()
        packed_ids = [
            id_.to_bytes(ID_BYTES, "little") for id_ in range(len(model.pieces))
        ]
        entries = list(zip(model.pieces, model.kinds, packed_ids, strict=True))
        self._ids = {
            _restore_spaces(piece): id_
            for piece, kind, id_ in entries
            if kind == NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece): id_
            for piece, kind, id_ in entries
            if kind == BYTE
        }
        self._begin = packed_ids[model.begin_id] if begin_and_end else b""
        self._end = packed_ids[model.end_id] if begin_and_end else b""
        self._lead = " " if model.adds_leading_space else ""
        self._words = _build_word_pattern(self._ids)
        self._segmenter = segmenter

    def __missing__(self, word: str) -> bytes:
        pieces = self._segmenter.split(word)
        ids = b"".join(
            [self._ids.get(piece) or self._as_bytes(piece) for piece in pieces]
        )
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _as_bytes(self, char: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in char.encode())

    def encode(self, text: str) -> bytes:
        """Encode a single text as packed token ids."""
        words = self._words.findall(self._lead + _restore_spaces(text)) if text else ()
        return self._begin + b"".join(map(self.__getitem__, words)) + self._end

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text in a batch as packed token ids."""
        return pa.array([self.encode(text) for text in texts.to_pylist()], pa.binary())


class Decoder:
    """Decodes token ids using an id-to-bytes lookup table."""

    def __init__(self, model: PieceModel) -> None:
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([_parse_byte_piece(piece)]).replace(
                    CONTROL_MARK, INVALID_BYTE
                )
            special_tokens = {
                CONTROL: CONTROL_MARK,
                UNKNOWN: model.unknown_text.encode(),
            }
            return special_tokens.get(kind, _restore_spaces(piece).encode())

        self._model = model
        self._surfaces = pa.array(
            map(piece_to_bytes, model.pieces, model.kinds), pa.binary()
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids in a batch to text."""
        ids = id_lists.flatten().to_numpy()
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        token_bytes = pa.ListArray.from_arrays(offsets, self._surfaces.take(ids))
        joined = pc.binary_join(token_bytes, b"").to_pylist()
        spans = zip(joined, pairwise(offsets), strict=True)
        texts = [self._text(data, ids[start:end]) for data, (start, end) in spans]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def _text(self, data: bytes, ids: np.ndarray) -> str:
        kinds = (self._model.kinds[id_] for id_ in ids)
        first_kind = next((kind for kind in kinds if kind != CONTROL), CONTROL)
        data = data.strip(CONTROL_MARK)
        if first_kind == NORMAL and self._model.adds_leading_space:
            data = data.removeprefix(b" ")
        try:
            return data.decode()
        except UnicodeDecodeError:
            chunks = (
                chunk.decode(errors="surrogateescape")
                for chunk in data.split(CONTROL_MARK)
            )
            return UNDECODED_BYTE_PATTERN.sub("�", "".join(chunks))


def _build_word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Build a pre-tokenization regex that splits only at boundaries no piece can span.

    It splits before spaces and between character groups. Two characters share a group if pieces
    connect them, directly or transitively, as with letters or punctuation.
    """
    groups: list[set[str]] = []
    for chars in {
        frozenset(body) for piece in pieces if len(body := piece.lstrip(" ")) > 1
    }:
        if not any(chars <= group for group in groups):
            merged = set(chars).union(*(group for group in groups if group & chars))
            groups = [merged, *(group for group in groups if not group & chars)]
    sorted_groups = sorted(groups, key=len, reverse=True)
    patterns = (f"[{re.escape(''.join(sorted(group)))}]+" for group in sorted_groups)
    return re.compile(f" *(?:{'|'.join([*patterns, '[^ ]'])})| +")


def _restore_spaces(text: str) -> str:
    return text.replace(SPACE_MARK, " ")


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _unpack_ids(packed: pa.Array) -> pa.Array:
    lengths = pc.binary_length(packed).to_numpy() // ID_BYTES
    ids = np.frombuffer(b"".join(packed.to_pylist()), "<i4")
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]), ids)
