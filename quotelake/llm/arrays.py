"""Helpers for tasks that convert Arrow batches of text to NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the column holds at most ``slice_size`` bytes or elements, plus one row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[col_name].type)
            else pc.binary_length
        )
        for start, end in pairwise(
            get_slice_bounds(
                length_fn(batch[col_name]).fill_null(0).to_numpy(), slice_size
            )
        ):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, so release memory to keep idle ones from staying at peak usage.
    pa.default_memory_pool().release_unused()


def get_slice_bounds(sizes: np.ndarray, slice_size: int) -> list[int]:
    """Return slice bounds that group items whose start offsets fall in the same ``slice_size`` bucket."""
    return [*find_run_starts(offsets(sizes)[:-1] // slice_size).tolist(), len(sizes)]


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_run_start(values))


def chain_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the 64-bit hashes of a sequence's two parts into a hash of the whole sequence."""
    mixed = first * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    return mixed


def tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split texts on ASCII whitespace.

    Returns the word count of each text, all words in order as vocabulary indices, and the
    vocabulary as 64-bit hashes.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    encoded = tokens.filter(is_word).dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return (
        np.bincount(text_indices, minlength=len(texts)),
        encoded.indices.to_numpy(),
        vocabulary,
    )
