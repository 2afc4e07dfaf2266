"""SentencePiece encoding and decoding, with the same results as the ``sentencepiece`` library.

A task gathers the words of a slice of texts that it has not met yet, and splits them all at once with
``viterbi``. Nothing is shuffled, and executors need no file.
"""

import re
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wingledger.llm.batches import to_list_array, slice_batches
from wingledger.llm.piece_model import SPACE, PieceModel
from wingledger.llm.viterbi import Segmenter

_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_MAX_CACHED_CHARS = 4_000_000


def encode(text: Column | str, model: PieceModel) -> Column:
    """The piece IDs of a whole text, without begin or end piece. A null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(model).encode, slice_batches(batches))

    # So marked, a function is not run again for each use of its result.
    return encode_pieces.asNondeterministic()(text)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """The text that piece IDs stand for; empty for a null or empty array.

    Control pieces give nothing, a null or foreign ID gives what the unknown piece does, and a byte that is no
    part of a UTF-8 character gives U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(model).decode, slice_batches(batches))

    return decode_pieces(ids)


def tokenize(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens``, and in ``round_trip`` whether decoding them gives the text back.

    It does not where the model normalises the text, or where the text has the model's own sign for a space,
    U+2581. There is one row per row of ``docs``, repeated or without ID as it may be. A null text is an empty
    one, no text or word is too long, and other columns are ignored. Of equally good splits, the one with the
    longest last piece is taken.
    """

    @F.arrow_udf("token_ids array<int>, round_trip boolean")
    def encode_and_check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(model)
        for texts in slice_batches(batches):
            ids = codec.encode(texts)
            unchanged = pc.equal(codec.decode(ids), texts.fill_null(""))
            yield pa.StructArray.from_arrays(
                [ids, unchanged], ["token_ids", "round_trip"]
            )

    encoded = docs.select("doc_id", encode_and_check("text").alias("coded"))
    n_tokens = F.size("coded.token_ids").cast("long")
    return encoded.select(
        "doc_id", "coded.token_ids", n_tokens.alias("n_tokens"), "coded.round_trip"
    )


class _Codec:
    """Encodes and decodes Arrow arrays. It remembers the pieces of the words that it has met, up to a bound."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = Segmenter(model)
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._known: dict[str, bytes] = {}
        self._room = _MAX_CACHED_CHARS

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._room < 0:
            self._known, self._room = {}, _MAX_CACHED_CHARS
        rows = [
            _WORD.findall(self._normalize(text)) if text else []
            for text in texts.to_pylist()
        ]
        new = set(filterfalse(self._known.__contains__, chain.from_iterable(rows)))
        self._known.update(self._segmenter.encode(new))
        self._room -= sum(map(len, new))
        packed = [b"".join(map(self._known.__getitem__, words)) for words in rows]
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32), [len(row) // 4 for row in packed]
        )

    def decode(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(self._model.unknown_id).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        _, offsets, data = self._surfaces.take(ids).buffers()
        offsets, data = (
            np.frombuffer(offsets, np.int64, len(ids) + 1),
            data.to_pybytes(),
        )
        edges = offsets[
            np.concatenate(
                [[0], np.cumsum(rows.value_lengths().fill_null(0).to_numpy())]
            )
        ]
        first_written = offsets.searchsorted(edges[:-1], side="right") - 1
        padded = np.append(self._model.drops_first_space[ids], False)[first_written]
        spans = zip((edges[:-1] + padded).tolist(), edges[1:].tolist())
        return pa.array(
            [_decode_utf8(data[start:end]) for start, end in spans], pa.string()
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
