"""A SentencePiece model file, read from its protobuf and rebuilt with the tokenizers library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

METASPACE = "▁"
UNIGRAM, BPE = 1, 2

# Field numbers of the ModelProto message and its three nested messages.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE, SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE = 3
WHITESPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNK_SURFACE = 44
CHARSMAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5

# Protobuf wire types, and the byte sizes of the fixed-width types.
VARINT, LENGTH_DELIMITED = 0, 2
FIXED_SIZES = {1: 8, 5: 4}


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
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding settings of a unigram or BPE model. A piece's id is its index."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        fields = list(_fields(serialized))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        algorithm = trainer.get(MODEL_TYPE, UNIGRAM)
        if algorithm not in (UNIGRAM, BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if trainer.get(WHITESPACE_AS_SUFFIX) or not normalizer.get(
            ESCAPE_WHITESPACES, True
        ):
            raise ValueError("Only models that mark the start of a word are supported")
        return cls(
            pieces=tuple(
                _parse_piece(value)
                for field_number, value in fields
                if field_number == PIECES
            ),
            algorithm=algorithm,
            byte_fallback=bool(trainer.get(BYTE_FALLBACK)),
            unknown_surface=trainer.get(UNK_SURFACE, " ⁇ ".encode()).decode(),
            charsmap=normalizer.get(CHARSMAP, b""),
            add_dummy_prefix=bool(normalizer.get(ADD_DUMMY_PREFIX, True)),
            remove_extra_whitespaces=bool(
                normalizer.get(REMOVE_EXTRA_WHITESPACES, True)
            ),
        )

    @property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def normalizer(self) -> normalizers.Normalizer | None:
        """Return the normalizer applied to the full text before spaces are escaped, if any."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.remove_extra_whitespaces:
            steps.append(normalizers.Replace(Regex(" +"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {METASPACE}]+\z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for already normalised text, with space escaping and a decoder."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Replace(" ", METASPACE)
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Literal text such as "<0x41>" must not match the corresponding byte piece.
            byte_piece_start = Regex("<(?=0x[0-9A-F]{2}>)")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                byte_piece_start, "merged_with_previous"
            )
        tokenizer.add_tokens(
            [
                AddedToken(piece.text)
                for piece in self.pieces
                if piece.kind == PieceType.USER_DEFINED
            ]
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(
                    self._spellings()[self.unknown_id], self.unknown_surface
                ),
                decoders.Replace(Regex(r"\A \d+\z"), ""),
                decoders.Replace(METASPACE, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
            ]
        )
        return tokenizer

    def _unigram(self) -> models.Unigram:
        vocabulary = list(
            zip(self._spellings(), [piece.score for piece in self.pieces])
        )
        return models.Unigram(vocabulary, self.unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model that merges any two pieces forming a third, ranked by its score.

        SentencePiece breaks ties in favour of the leftmost pair, so longer left pieces rank first.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score in scores.items()
            for split_index in range(1, len(text))
            if text[:split_index] in scores and text[split_index:] in scores
        )
        tokens = self._spellings()
        return models.BPE(
            {text: piece_id for piece_id, text in enumerate(tokens)},
            [merge[2:] for merge in merges],
            cache_capacity=0,
            unk_token=tokens[self.unknown_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _spellings(self) -> list[str]:
        """Return the token string of each piece.

        Pieces that must never match input get a placeholder containing a space, which cannot occur
        in escaped text.
        """
        reserved_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        return [
            f" {piece_id}" if piece.kind in reserved_types else piece.text
            for piece_id, piece in enumerate(self.pieces)
        ]


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(SCORE, bytes(4)))
    return Piece(
        fields[PIECE].decode(),
        score,
        PieceType(fields.get(PIECE_TYPE, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, position = _read_varint(message, position)
        else:
            if wire_type == LENGTH_DELIMITED:
                size, position = _read_varint(message, position)
            elif (size := FIXED_SIZES.get(wire_type)) is None:
                raise ValueError("Not a SentencePiece model")
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("Not a SentencePiece model")
