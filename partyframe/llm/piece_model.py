"""Parser for the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the public schema, sentencepiece_model.proto.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's ID is its index in `pieces`, and `character_map` may be empty."""

    pieces: list[Piece]
    is_byte_pair: bool
    has_byte_fallback: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: bytes


def read_piece_model(model_bytes: bytes) -> PieceModel:
    """Parse a serialised model, raising a ValueError that names any unsupported features it uses."""
    fields = list(_fields(model_bytes))

    def parse_submessage(field_number: int) -> dict:
        return dict(
            _fields(b"".join(value for field, value in fields if field == field_number))
        )

    entries = [dict(_fields(value)) for field, value in fields if field == _PIECES]
    pieces = [
        Piece(
            entry[_TEXT].decode(),
            *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
            entry.get(_KIND, PieceType.NORMAL),
        )
        for entry in entries
    ]
    trainer = parse_submessage(_TRAINER)
    normalizer = parse_submessage(_NORMALIZER)
    features = {
        "word or character pieces": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "rules for denormalising": parse_submessage(_DENORMALIZER).get(_CHARACTER_MAP),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if unsupported := [feature for feature, is_used in features.items() if is_used]:
        raise ValueError(
            f"SentencePiece models with {', '.join(unsupported)} are not supported"
        )
    return PieceModel(
        pieces,
        is_byte_pair=trainer.get(_MODEL_TYPE) == _BPE,
        has_byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        character_map=normalizer.get(_CHARACTER_MAP, b""),
        adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        ),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
