"""Parses a SentencePiece model file: its vocabulary, merge scores and normalization settings."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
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
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece BPE model.

    ``texts`` holds the text that each piece matches (empty for special and byte pieces), and ``surfaces``
    holds the bytes it decodes to. Both are indexed by piece id.
    """

    texts: list[str]
    surfaces: list[bytes]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    adds_space: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE model with byte fallback and no normalization. Raise ``ValueError`` for unsupported models."""
        fields = list(_iter_protobuf_fields(content))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        piece_types = [piece.get(_TYPE, _NORMAL) for piece in pieces]
        tokens = [piece[_TEXT].decode() for piece in pieces]
        texts = [
            token.replace(SPACE_MARK, " ") if piece_type == _NORMAL else ""
            for token, piece_type in zip(tokens, piece_types)
        ]
        if trainer.get(_MODEL_TYPE) != _BPE or not trainer.get(_BYTE_FALLBACK):
            raise ValueError("Only byte-pair models with byte fallback are supported")
        if (
            normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, 1)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError("Only models that leave text unnormalized are supported")
        if set(piece_types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE} or any(
            " " in text.lstrip(" ") for text in texts
        ):
            raise ValueError(
                "User-defined pieces, and pieces that span words, are not supported"
            )

        surfaces = [text.encode() for text in texts]
        byte_ids = [0] * 256
        for piece_id, piece_type in enumerate(piece_types):
            if piece_type == _BYTE:
                byte = int(tokens[piece_id][1:-1], 16)
                surfaces[piece_id], byte_ids[byte] = bytes([byte]), piece_id
        surfaces[piece_types.index(_UNKNOWN)] = UNKNOWN_SURFACE.encode()
        scores = {
            text: struct.unpack("<f", piece[_SCORE])[0]
            for text, piece in zip(texts, pieces)
            if text
        }
        return cls(
            texts,
            surfaces,
            scores,
            byte_ids,
            piece_types.index(_UNKNOWN),
            bool(normalizer.get(_DUMMY_PREFIX, 1)),
        )
