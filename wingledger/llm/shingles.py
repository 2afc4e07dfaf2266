"""Words, shingles and their minimum hashes, as arrays of 64-bit numbers inside a task."""

import math
from array import array

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each run of characters between ASCII blanks, with A to Z in lower case."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_hashes_by_line(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``word_hashes`` of all the texts in a row, and the edges of their lines and of the texts among those."""
    hashes, line_edges, text_edges = [], [0], [0]
    for text in texts:
        for line in text.lower().split(b"\n"):
            hashes += map(xxh3_64_intdigest, line.split())
            line_edges.append(len(hashes))
        text_edges.append(len(hashes))
    return (
        np.frombuffer(array("Q", hashes), np.uint64),
        np.array(line_edges),
        np.array(text_edges),
    )


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, in order. Two shorter windows make one up to twice as long."""
    if len(words) < width:
        return words[:0]
    hashes, covered = words, 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        covered += step
    return hashes


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles, sorted. Fewer words than ``width`` are one shingle, and no words are none."""
    return distinct(window_hashes(words, min(width, len(words))))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Each of the hashes once, sorted."""
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def digest(hashes: np.ndarray) -> bytes:
    """128 bits that stand for a whole array."""
    return xxh3_128_digest(hashes.tobytes())


def permutation_multipliers(number: int) -> np.ndarray:
    """A column of odd multipliers, each of which puts the 32-bit numbers in another order. The same in every run."""
    return np.array(
        [[xxh3_64_intdigest(b"permutation", seed) >> 32 | 1] for seed in range(number)],
        np.uint32,
    )


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The least value that any of the shingles has under each permutation; the greatest number if there are none."""
    keys = _to_odd_uint32(shingles)
    least = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
        np.minimum(
            least,
            (multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
            out=least,
        )
    return least


def minhash_span_signatures(
    shingles: np.ndarray, spans: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """A row of ``minimum_hashes`` per start and end in ``spans``, none of them empty, in one pass per permutation."""
    keys = np.append(_to_odd_uint32(shingles), np.uint32(0))
    edges = spans.ravel()
    return np.column_stack(
        [
            np.minimum.reduceat(keys * multiplier, edges)[::2]
            for multiplier in multipliers
        ]
    )


def _to_odd_uint32(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def bands_needed(similarity: float, band_rows: int, miss_rate: float) -> int:
    """How many bands it takes for two sets of this similarity to share none with at most ``miss_rate``."""
    if not (0 < similarity <= 1 and 0 < miss_rate < 1):
        raise ValueError("the similarity must be in (0, 1] and the miss rate in (0, 1)")
    return (
        1
        if similarity == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_rows)))
    )
