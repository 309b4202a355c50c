"""Parse SentencePiece model files."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECE_FIELD, TRAINER_FIELD, NORMALIZER_FIELD = 1, 2, 3
PIECE_KIND_FIELD, ALGORITHM_FIELD, DUMMY_PREFIX_FIELD = 3, 3, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs."""
    fields, position = [], 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields.append((field_number, read_varint()))
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields.append((field_number, message[position : position + size]))
            position += size
    return fields


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's pieces, scores and types, indexed by id, with ``SPACE_MARK`` replaced by a space."""

    file_bytes: bytes
    algorithm: int
    dummy_prefix: bool
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a unigram or BPE model. User-defined and unused pieces are unsupported and raise ``ValueError``."""
        file_bytes = Path(path).read_bytes()
        fields = _parse_protobuf_fields(file_bytes)
        processor = sentencepiece.SentencePieceProcessor(model_proto=file_bytes)
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(n, b"")))
            for n in (TRAINER_FIELD, NORMALIZER_FIELD)
        )
        kinds = [
            dict(_parse_protobuf_fields(piece)).get(PIECE_KIND_FIELD, NORMAL)
            for n, piece in fields
            if n == PIECE_FIELD
        ]
        algorithm = trainer.get(ALGORITHM_FIELD, UNIGRAM)
        ids = list(range(len(kinds)))
        if algorithm not in (UNIGRAM, BPE) or not set(kinds) <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                f"{path} is not a unigram or BPE model of normal, control and byte pieces"
            )
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        dummy_prefix = bool(normalizer.get(DUMMY_PREFIX_FIELD, True))
        return cls(
            file_bytes,
            algorithm,
            dummy_prefix,
            pieces,
            np.array(processor.get_score(ids)),
            np.array(kinds),
        )

    def normal_pieces(self) -> dict[str, int]:
        """Return a piece-to-id mapping of the pieces that can match input text."""
        return {
            self.pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(self.kinds == NORMAL).tolist()
        }
