"""Load a SentencePiece model file into the arrays needed for batched lattice search."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

SPACE = "▁"
HASH_BASE = 0x9E3779B97F4A7C15

# Field numbers, piece types and model types from the model file's public Protocol Buffers schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 3, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class MergeTable:
    """BPE merges by piece ID: the ``left`` and ``right`` inputs and the merge ``rank``; -1 for single characters."""

    left: np.ndarray
    right: np.ndarray
    rank: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Array representation of a SentencePiece model.

    ``keys`` holds the sorted piece hashes and ``ids`` the corresponding piece IDs. ``bigrams`` holds the sorted
    hashes of all character bigrams that occur within a piece. The other arrays are indexed by ID.
    """

    serialized: bytes
    keys: np.ndarray
    ids: np.ndarray
    bigrams: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    merges: MergeTable | None
    unknown_id: int
    byte_ids: np.ndarray
    surfaces: list[bytes]
    drops_first_space: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a unigram or BPE model. Raise ``ValueError`` for user-defined pieces or pieces that span words."""
        serialized = Path(path).read_bytes()
        model_fields = list(_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in model_fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECES
        ]
        texts = [piece[_TEXT].decode() for piece in pieces]
        types = np.array([piece.get(_TYPE, _NORMAL) for piece in pieces])
        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        normal_ids = np.flatnonzero(types == _NORMAL)
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or not set(types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(f"{path} is not a unigram or BPE model of ordinary pieces")
        if any(SPACE in texts[piece_id].lstrip(SPACE) for piece_id in normal_ids):
            raise ValueError(f"{path} has pieces that span words")

        hashes = np.array([_hash_piece(text) for text in texts], np.uint64)
        ids = normal_ids[np.argsort(hashes[normal_ids])]
        bigrams = {
            left + right
            for piece_id in normal_ids.tolist()
            for left, right in pairwise(texts[piece_id])
        }
        scores[types == _UNKNOWN] = scores[normal_ids].min() - _UNKNOWN_PENALTY
        strip_prefix = bool(
            normalizer_spec.get(_ADD_DUMMY_PREFIX, 1)
            or normalizer_spec.get(_REMOVE_EXTRA_SPACES, 1)
        )
        return cls(
            serialized=serialized,
            keys=hashes[ids],
            ids=ids.astype(np.int32),
            bigrams=np.array(sorted(map(_hash_piece, bigrams)), np.uint64),
            hashes=hashes,
            lengths=np.where(types == _NORMAL, [len(text) for text in texts], 1),
            scores=scores,
            merges=(
                _build_merge_table({texts[i]: i for i in normal_ids.tolist()}, scores)
                if model_type == _BPE
                else None
            ),
            unknown_id=int(np.argmax(types == _UNKNOWN)),
            byte_ids=np.array(
                sorted(np.flatnonzero(types == _BYTE), key=texts.__getitem__), np.int32
            ),
            surfaces=[
                _decode_piece(text, piece_type)
                for text, piece_type in zip(texts, types)
            ],
            drops_first_space=np.array(
                [strip_prefix and text.startswith(SPACE) for text in texts]
            ),
        )


def _hash_piece(text: str) -> int:
    value = 0
    for char in text:
        value = (value + ord(char) + 1) * HASH_BASE % 2**64
    return value


def _decode_piece(text: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes.fromhex(text[3:5])
    return (
        {_CONTROL: "", _UNKNOWN: _UNKNOWN_SURFACE}
        .get(piece_type, text.replace(SPACE, " "))
        .encode()
    )


def _build_merge_table(vocab: dict[str, int], scores: np.ndarray) -> MergeTable:
    """Run BPE on each piece, highest score first, and record its final merge. Equal scores share a rank."""
    ranks = np.unique(-scores, return_inverse=True)[1]
    rank_by_text = {text: int(ranks[piece_id]) for text, piece_id in vocab.items()}
    left, right = np.full((2, len(scores)), -1, np.int32)
    is_merged = np.zeros(len(scores), bool)
    for text, piece_id in vocab.items():
        parts, max_rank = list(text), -1
        is_merged[piece_id] = len(parts) > 1
        while candidates := [
            (rank_by_text[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in rank_by_text
        ]:
            best_rank, i = min(candidates)
            if len(parts) == 2:
                if best_rank < max_rank:
                    raise ValueError(f"the piece {text!r} outranks its own parts")
                left[piece_id], right[piece_id] = vocab[parts[0]], vocab[parts[1]]
            parts[i : i + 2], max_rank = [parts[i] + parts[i + 1]], max(
                best_rank, max_rank
            )
    return MergeTable(left, right, np.where(is_merged, ranks, -1).astype(np.int32))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a Protocol Buffers message."""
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
            length = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            offset += length
            yield field_number, message[offset - length : offset]
