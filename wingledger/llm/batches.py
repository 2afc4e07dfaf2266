"""Helpers for splitting Arrow batches into size-bounded slices and converting ragged arrays to and from Arrow."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_SIZE = 2 << 20


def slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split string or list batches at row boundaries into slices of about two million bytes or elements."""
    for batch in batches:
        lengths = (
            pc.list_value_length(batch)
            if pa.types.is_list(batch.type)
            else pc.binary_length(batch)
        )
        yield from (
            batch[row_slice]
            for row_slice in chunk_by_size(lengths.fill_null(0).to_numpy())
        )


def chunk_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Return consecutive row ranges whose ``sizes`` each sum to about ``_SLICE_SIZE``."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // _SLICE_SIZE
    return starmap(
        slice, pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string. Nulls become empty bytes."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def find_with_prefilter(
    texts: pa.Array, prefilter_regex: str, find_matches: Callable[[str], list]
) -> list[list]:
    """Apply ``find_matches`` to each string that matches ``prefilter_regex``.

    Other rows get an empty list and are never converted from Arrow to Python.
    """
    matches = [[] for _ in range(len(texts))]
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_regex)
    ).to_pylist():
        matches[row_index] = find_matches(texts[row_index].as_py())
    return matches


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def iter_tuple_lists(list_array: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each list of numeric structs as a list of tuples, empty for null. Much faster than ``to_pylist``."""
    structs = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in list_array.flatten().flatten()
        )
    )
    return (
        list(islice(structs, length))
        for length in list_array.value_lengths().fill_null(0).to_numpy().tolist()
    )


def hashes_to_arrow(hash_arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays of 64-bit hashes to an Arrow column of ``array<bigint>``."""
    values = np.concatenate([np.empty(0, np.uint64), *hash_arrays])
    return to_list_array(values.view(np.int64), [len(hashes) for hashes in hash_arrays])


def hashes_from_arrow(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert an Arrow column to NumPy arrays of 64-bit hashes. The inverse of ``hashes_to_arrow``."""
    values = list_array.values.to_numpy().view(np.uint64)
    return [
        values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
    ]
