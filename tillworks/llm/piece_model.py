"""Parse the vocabulary and settings of a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

# Field numbers and values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _BLANK_AS_SUFFIX = 3, 24
_ADDS_BLANK, _TRIMS_BLANKS = 3, 4
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_SURFACE = " ⁇ "


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. In ``text``, `SPACE_MARK` is replaced with a plain space."""

    text: str
    score: float
    kind: PieceType

    @property
    def surface(self) -> bytes:
        """The bytes this piece decodes to. Byte pieces have text of the form ``<0x0A>``."""
        if self.kind == PieceType.BYTE:
            return bytes([int(self.text[1:-1], 16)])
        return (
            {PieceType.UNKNOWN: _UNKNOWN_SURFACE, PieceType.CONTROL: ""}
            .get(self.kind, self.text)
            .encode()
        )


@dataclass(frozen=True)
class PieceModel:
    """A model's pieces, ordered by id, and the settings that affect encoding."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    drops_first_blank: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model, raising `ValueError` if the encoder does not support it."""
        model = _parse_protobuf_fields(content)
        trainer, normaliser = (
            _parse_protobuf_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALISER)
        )
        pieces = tuple(
            _parse_piece(_parse_protobuf_fields(piece)) for piece in model[_PIECES]
        )
        algorithm = _last(trainer, _ALGORITHM, _UNIGRAM)
        if algorithm not in (_UNIGRAM, _BPE) or _last(trainer, _BLANK_AS_SUFFIX, 0):
            raise ValueError(
                "Only unigram and BPE models with leading blanks are supported."
            )
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        vocabulary = {piece.text for piece in pieces if piece.kind == PieceType.NORMAL}
        if algorithm == _BPE and not vocabulary.issuperset("".join(vocabulary)):
            raise ValueError(
                "Each character within the pieces of a BPE model must be a piece."
            )
        strips_leading_space = _last(normaliser, _ADDS_BLANK, 1) or _last(
            normaliser, _TRIMS_BLANKS, 1
        )
        return cls(pieces, algorithm == _BPE, bool(strips_leading_space))

    def ids(self, kind: PieceType) -> dict[str, int]:
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == kind
        }


def _parse_piece(fields: dict[int, list]) -> Piece:
    text = _last(fields, _TEXT, b"").decode().replace(SPACE_MARK, " ")
    (score,) = struct.unpack("<f", _last(fields, _SCORE, bytes(4)))
    return Piece(text, score, PieceType(_last(fields, _KIND, PieceType.NORMAL)))


def _last(
    fields: dict[int, list], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Return a protobuf message's values by field number: varints as ints, the rest as raw bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
