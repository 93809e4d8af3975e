"""Parse a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import islice

# Represents a space inside pieces.
WORD_BOUNDARY_MARKER = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. ``surface`` is its decoded bytes, with word boundary markers as spaces."""

    surface: bytes
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    is_bpe: bool
    adds_prefix: bool
    collapses_spaces: bool
    character_map: bytes

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE or unigram model with byte fallback, rejecting unsupported features."""
        fields = list(_fields(content))
        trainer_spec, normaliser_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        unk_surface = trainer_spec.get(_UNKNOWN_TEXT, " ⁇ ".encode())
        pieces = [
            _parse_piece(value, unk_surface)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        piece_types = {piece.kind for piece in pieces}
        unsupported_features = {
            "a type other than BPE or unigram": model_type not in (_UNIGRAM, _BPE),
            "no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
            "word marks after words": trainer_spec.get(_MARK_AS_SUFFIX),
            "no word marks": not normaliser_spec.get(_ESCAPE_SPACES, True),
            "user-defined or unused pieces": piece_types
            & {PieceType.USER_DEFINED, PieceType.UNUSED},
        }
        if errors := [
            name for name, is_present in unsupported_features.items() if is_present
        ]:
            raise ValueError(f"cannot compile a model with {' and '.join(errors)}")
        whitespace_flags = (
            bool(normaliser_spec.get(field, True))
            for field in (_ADD_PREFIX, _COLLAPSE_SPACES)
        )
        return cls(
            pieces,
            model_type == _BPE,
            *whitespace_flags,
            normaliser_spec.get(_CHARACTER_MAP, b""),
        )


def _parse_piece(message: bytes, unk_surface: bytes) -> Piece:
    fields = dict(_fields(message))
    piece_type = PieceType(fields.get(_KIND, PieceType.NORMAL))
    text = fields[_TEXT].decode()
    if piece_type == PieceType.BYTE:
        surface = bytes([int(text.strip("<>"), 16)])
    else:
        special_surfaces = {PieceType.UNKNOWN: unk_surface, PieceType.CONTROL: b""}
        surface = special_surfaces.get(
            piece_type, text.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )
    return Piece(
        surface, struct.unpack("<f", fields.get(_SCORE, bytes(4)))[0], piece_type
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = iter(message)

    def read_varint() -> int:
        value = 0
        for index, byte in enumerate(stream):
            value |= (byte & 0x7F) << 7 * index
            if byte < 0x80:
                break
        return value

    while tag := read_varint():
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, bytes(islice(stream, size))
