"""Vectorized Viterbi segmentation of words into subword pieces.

Words of equal length are batched as matrix rows and processed one character at a time. At each position, the
hashes of the substrings ending there are looked up in the model's sorted keys, and a row-wise argmax selects the
last piece of the best segmentation so far as the backpointer. Long words, such as a page in a script without
spaces, batch poorly. They are first split at boundaries no piece can span, which does not change the result.

For unigram models, the best segmentation maximizes the total score. BPE scores only encode merge order, so
maximizing their sum would not reproduce the model's tokenization. However, a segmentation is the BPE encoding if
and only if each adjacent pair stays unmerged when encoded in isolation (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). For BPE, all other transitions are masked, so the same search yields the exact encoding.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np

from wingledger.llm.piece_model import HASH_BASE, PieceModel

_MAX_BATCH_CELLS = 1 << 17
_EXACT_LENGTHS = 16
_LONG_WORD = 64
_PART_CHARS = 8
_PREFIX_BITS = 18
_PAIR_CACHE_SIZE = 1_048_573


class Segmenter:
    """Segments normalized words into a model's subword pieces."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._longest = int(model.lengths.max())
        self._shifts = np.array(
            [pow(HASH_BASE, n, 2**64) for n in range(self._longest + 1)], np.uint64
        )[model.lengths]
        # Append a maximum-value sentinel key so that searches never go out of bounds.
        self._keys = np.append(model.keys, np.uint64(2**64 - 1))
        self._ids = np.append(model.ids, np.int32(-1))
        prefixes = np.arange(1 << _PREFIX_BITS, dtype=np.uint64) << np.uint64(
            64 - _PREFIX_BITS
        )
        self._first_key = self._keys.searchsorted(prefixes).astype(np.int32)
        self._bigrams = np.append(model.bigrams, np.uint64(2**64 - 1))
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its piece IDs, packed as 32-bit integers."""
        words = list(words)
        yield from self._encode_by_length(
            word for word in words if len(word) <= _LONG_WORD
        )
        parts_by_word = {
            word: self._parts(word) for word in words if len(word) > _LONG_WORD
        }
        encoded_parts = dict(
            self._encode_by_length(set(chain.from_iterable(parts_by_word.values())))
        )
        yield from (
            (word, b"".join(map(encoded_parts.__getitem__, parts)))
            for word, parts in parts_by_word.items()
        )

    def _parts(self, word: str) -> list[str]:
        """Split a word at bigrams that occur in no piece, without breaking a run that maps to one unknown piece."""
        chars = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(
            np.uint64
        ) + np.uint64(1)
        char_hashes = chars * np.uint64(HASH_BASE)
        bigrams = (char_hashes[:-1] + chars[1:]) * np.uint64(HASH_BASE)
        can_split = self._bigrams[self._bigrams.searchsorted(bigrams)] != bigrams
        if not len(self._model.byte_ids):
            can_split &= self._probe(char_hashes[1:]) >= 0
        boundaries = np.flatnonzero(can_split) + 1
        split_points = boundaries[np.diff(boundaries // _PART_CHARS, prepend=0) > 0]
        return [
            word[start:end]
            for start, end in pairwise([0, *split_points.tolist(), len(word)])
        ]

    def _encode_by_length(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Encode words in batches bucketed by length. Longer words share power-of-two buckets and are padded."""
        buckets = defaultdict(list)
        for word in words:
            buckets[
                (
                    len(word)
                    if len(word) <= _EXACT_LENGTHS
                    else 1 << (len(word) - 1).bit_length()
                )
            ].append(word)
        for width, bucket in buckets.items():
            batch_size = max(1, _MAX_BATCH_CELLS // width)
            for start in range(0, len(bucket), batch_size):
                yield from self._encode_together(bucket[start : start + batch_size])

    def _encode_together(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        lengths = np.array([len(word) for word in words])
        width = int(lengths.max())
        padded = "".join(word.ljust(width, "\0") for word in words).encode("utf-32-le")
        chars = np.frombuffer(padded, "<u4").reshape(len(words), width)
        backpointers = self._forward(chars.astype(np.uint64) + np.uint64(1))
        rows, ends = np.nonzero(self._backtrack(backpointers, lengths))
        ids, rows = self._spell_unknown(
            backpointers[rows, ends], rows, chars[rows, ends - 1]
        )
        packed = ids.astype(np.int32).tobytes()
        offsets = 4 * np.searchsorted(rows, np.arange(len(words) + 1))
        return zip(
            words, (packed[start:stop] for start, stop in pairwise(offsets.tolist()))
        )

    def _forward(self, chars: np.ndarray) -> np.ndarray:
        """Run the forward pass, returning the last piece of the best segmentation of every prefix of each word."""
        model, (num_words, width) = self._model, chars.shape
        rows = np.arange(num_words)
        best_scores = np.zeros((num_words, width + 1))
        backpointers = np.full((num_words, width + 1), model.unknown_id, np.int32)
        # Column k is the hash of the last k characters.
        suffix_hashes = np.zeros((num_words, min(width, self._longest) + 1), np.uint64)
        for end in range(1, width + 1):
            lookback = min(end, self._longest)
            suffix_hashes[:, 1 : lookback + 1] = (
                suffix_hashes[:, :lookback] + chars[:, end - 1, None]
            ) * np.uint64(HASH_BASE)
            pieces = self._probe(suffix_hashes[:, lookback:0:-1])
            pieces[pieces[:, -1] < 0, -1] = model.unknown_id
            allowed = pieces >= 0
            if model.merges:
                allowed[allowed] = self._may_follow(
                    backpointers[:, end - lookback : end][allowed], pieces[allowed]
                )
            path_scores = np.where(
                allowed,
                best_scores[:, end - lookback : end] + model.scores[pieces],
                -np.inf,
            )
            best_index = path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[rows, best_index],
                pieces[rows, best_index],
            )
        return backpointers

    def _backtrack(self, backpointers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the piece end positions in each word's best segmentation."""
        on_path = np.zeros(backpointers.shape, bool)
        rows = np.arange(len(ends))
        while len(rows):
            on_path[rows, ends] = True
            ends = ends - self._model.lengths[backpointers[rows, ends]]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return on_path

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece ID for each hash, or -1 if absent. A prefix index lets most lookups skip the binary search."""
        positions = self._first_key[
            (hashes >> np.uint64(64 - _PREFIX_BITS)).view(np.int64)
        ]
        needs_search = self._keys[positions] < hashes
        positions[needs_search] = self._keys.searchsorted(hashes[needs_search])
        return np.where(self._keys[positions] == hashes, self._ids[positions], -1)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize ``_stay_apart`` in a fixed-size cache. Each entry holds a pair key with the result in its lowest bit."""
        pair_keys = left.astype(np.int64) * len(self._shifts) + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = self._verdicts[slots[misses]] = pair_keys[
                misses
            ] << 1 | self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of adjacent pieces unchanged.

        Undoes their merges in reverse order. A pair is invalid if, at any step, the two parts at the boundary form
        a piece that would have been merged earlier. Rank ties go to the leftmost merge.
        """
        model, merges = self._model, self._model.merges
        is_valid = (merges.left[right] >= 0) | (merges.rank[right] < 0)
        pair_indices = np.flatnonzero(
            is_valid & (left != model.unknown_id) & (right != model.unknown_id)
        )
        left = left[pair_indices]
        right = right[pair_indices]
        rank_limit = np.iinfo(np.int32).max
        while len(pair_indices):
            merged_ids = self._probe(
                model.hashes[left] * self._shifts[right] + model.hashes[right]
            )
            would_merge = (merged_ids >= 0) & (merges.rank[merged_ids] < rank_limit)
            is_valid[pair_indices[would_merge]] = False
            left_rank = merges.rank[left]
            right_rank = merges.rank[right]
            undo_left = left_rank > right_rank
            active = ~would_merge & (np.maximum(left_rank, right_rank) >= 0)
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, merges.right[left], left)[active]
            right = np.where(undo_left, right, merges.left[right])[active]
            pair_indices = pair_indices[active]
        return is_valid

    def _spell_unknown(
        self, ids: np.ndarray, rows: np.ndarray, chars: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply UTF-8 byte fallback to unknown characters. Without byte pieces, collapse each run to one unknown piece."""
        is_unknown = ids == self._model.unknown_id
        if not len(self._model.byte_ids):
            keep_mask = np.concatenate(
                [[True], ~(is_unknown[1:] & is_unknown[:-1] & (rows[1:] == rows[:-1]))]
            )
            return ids[keep_mask], rows[keep_mask]
        utf8_bytes = np.frombuffer(
            chars[is_unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        repeats = np.where(
            is_unknown,
            np.searchsorted([0, 0x80, 0x800, 0x10000], chars, side="right"),
            1,
        )
        ids = np.repeat(ids, repeats)
        ids[np.repeat(is_unknown, repeats)] = self._model.byte_ids[utf8_bytes]
        return ids, np.repeat(rows, repeats)
