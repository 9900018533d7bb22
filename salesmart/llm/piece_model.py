"""Reader for the vocabulary in a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
MODEL_PIECE, MODEL_TRAINER, MODEL_NORMALISER, MODEL_DENORMALISER = 1, 2, 3, 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
ALGORITHM, SPACE_AS_SUFFIX, BYTE_FALLBACK, BEGIN_ID, END_ID, UNKNOWN_TEXT = (
    3,
    24,
    35,
    41,
    42,
    44,
)
CHARACTER_MAP, ADD_LEADING_SPACE, SQUEEZE_SPACES, MARK_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """The text, merge score and type of each token id, plus the settings needed for encoding."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int
    end_id: int
    adds_leading_space: bool
    unknown_text: str


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a SentencePiece BPE model with byte fallback and no input normalisation.

    Raises `ValueError` for any other model, because text would not be encoded as the model intends.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == MODEL_PIECE
    ]
    trainer, normaliser, denormaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (MODEL_TRAINER, MODEL_NORMALISER, MODEL_DENORMALISER)
    )
    model = PieceModel(
        pieces=tuple(entry[PIECE_TEXT].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ),
        kinds=tuple(entry.get(PIECE_KIND, NORMAL) for entry in entries),
        begin_id=trainer.get(BEGIN_ID, 1),
        end_id=trainer.get(END_ID, 2),
        adds_leading_space=bool(normaliser.get(ADD_LEADING_SPACE, True)),
        unknown_text=trainer.get(UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
    )
    unsupported_features = {
        "another algorithm than BPE": trainer.get(ALGORITHM) != BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(BYTE_FALLBACK),
        "no begin or end id": max(model.begin_id, model.end_id) >= len(entries),
        "a character map": normaliser.get(CHARACTER_MAP)
        or denormaliser.get(CHARACTER_MAP),
        "squeezed spaces": normaliser.get(SQUEEZE_SPACES, True),
        "unmarked spaces": not normaliser.get(MARK_SPACES, True),
        "spaces as suffixes": trainer.get(SPACE_AS_SUFFIX),
        "user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(model.kinds),
        "pieces of several words": any(
            SPACE_MARK in p.lstrip(SPACE_MARK) for p in model.pieces
        ),
    }
    if violations := [
        name for name, present in unsupported_features.items() if present
    ]:
        raise ValueError(f"{path} is not supported, as it has {', '.join(violations)}.")
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += length
            yield field_number, message[offset - length : offset]
