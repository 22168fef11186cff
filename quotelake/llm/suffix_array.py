"""Find repeated windows in a few megabytes of text using suffix arrays.

The text is split into shards that fit in the CPU cache. Each shard's suffixes are sorted with the
Larsson-Sadakane algorithm, and Kasai's longest common prefix (LCP) array identifies those that start with
the same window. The sorted distinct windows of all shards are then merged using binary search.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotelake.llm.arrays import (
    get_slice_bounds,
    offsets,
    find_run_starts,
    is_run_start,
)
from quotelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1

_LANE_LENGTH = 64
_KEY_BATCH_SIZE = 4096


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes that share their first ``depth`` bytes form a group, ranked by its position in the array.
    Each pass sorts every group by the ranks of the suffixes starting ``depth`` bytes later, which
    doubles the depth. Singleton groups are already sorted and are skipped in later passes.
    """
    n = len(text)
    if n > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    bits = n.bit_length()
    keys, depth = _pack_prefixes(text, 63 - bits)
    suffix_array = np.empty(n, np.int64)
    ranks = np.zeros(n + 1, np.int32)
    positions = suffixes = np.arange(n)
    while len(positions):
        sorted_keys = np.sort(keys << bits | suffixes)
        suffixes = sorted_keys & (1 << bits) - 1
        is_group_start = is_run_start(sorted_keys >> bits)
        new_ranks = np.maximum.accumulate(positions * is_group_start) + 1
        suffix_array[positions], ranks[suffixes] = suffixes, new_ranks
        is_unsorted = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_unsorted]
        suffixes = suffixes[is_unsorted]
        keys = new_ranks[is_unsorted] << bits | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    Uses Kasai's algorithm: a suffix's LCP is at most one less than that of the suffix starting one byte
    earlier, so the comparison resumes from there. The scan is vectorized across segments (lanes) of the text.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    uint64_view = np.ndarray(n + 1, "<u8", padded, strides=1)
    prefixes = sliding_window_view(padded, limit)
    predecessors = np.full(n, n)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.empty(n, np.int64)
    min_length = np.zeros(n, np.int64)
    for step in range(min(_LANE_LENGTH, n)):
        current = np.arange(step, n, _LANE_LENGTH)
        previous = predecessors[step::_LANE_LENGTH]
        length = min_length[: len(current)]
        max_length = np.minimum(n - np.maximum(current, previous), limit)
        diff_bits = uint64_view[current + length] ^ uint64_view[previous + length]
        length = length + np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        long_matches = np.flatnonzero((diff_bits == 0) & (length < max_length))
        mismatches = prefixes[current[long_matches]] != prefixes[previous[long_matches]]
        length[long_matches] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), limit
        )
        lcp[step::_LANE_LENGTH] = length = np.minimum(length, max_length)
        min_length = np.maximum(length - 1, 0)
    return lcp[suffix_array]


def merge_runs(
    windows: np.ndarray, runs: list[np.ndarray], is_repeated: np.ndarray
) -> np.ndarray:
    """Merge sorted runs of distinct windows, setting ``is_repeated`` for windows found in multiple runs."""
    if len(runs) == 1:
        return runs[0]
    left = merge_runs(windows, runs[: len(runs) // 2], is_repeated)
    right = merge_runs(windows, runs[len(runs) // 2 :], is_repeated)
    positions = np.full(len(right), len(left))
    is_found = np.zeros(len(right), bool)
    right_offset = 0
    for left_offset in range(0, len(left), _KEY_BATCH_SIZE):
        keys = windows[left[left_offset : left_offset + _KEY_BATCH_SIZE]]
        end = bisect_right(right, keys[-1], right_offset, key=windows.__getitem__)
        for start in range(right_offset, end, _KEY_BATCH_SIZE):
            batch = slice(start, min(start + _KEY_BATCH_SIZE, end))
            probes = windows[right[batch]]
            key_indices = keys.searchsorted(probes)
            positions[batch], is_found[batch] = (
                left_offset + key_indices,
                keys[key_indices] == probes,
            )
        right_offset = end
    is_repeated[left[positions[is_found]]] = is_repeated[right[is_found]] = True
    return np.insert(left, positions[~is_found], right[~is_found])


def find_repeated_windows(
    text: np.ndarray,
    sizes: np.ndarray,
    copies: np.ndarray,
    families: np.ndarray,
    window_bytes: int,
    shard_bytes: int,
) -> np.ndarray:
    """Return a boolean mask of the offsets where a repeated window starts in ``text``, a concatenation of chunks.

    Each chunk has a size of at least one window, a copy count and a family. Windows never cross chunk
    boundaries. A family's chunks are contiguous and identical windows belong to the same family, so
    only the families at either end of a shard need to be merged with other shards.
    """
    bounds = offsets(sizes)
    splits = get_slice_bounds(sizes, shard_bytes)
    in_split_family = np.isin(
        families, [families[i] for i in splits[1:-1] if families[i] == families[i - 1]]
    )
    is_repeated = np.zeros(len(text), bool)
    representatives = np.arange(len(text), dtype=np.int32)
    runs = []
    for first, end in pairwise(splits):
        shard = text[bounds[first] : bounds[end]]
        suffix_array = build_suffix_array(shard)
        group_ids = np.cumsum(
            build_lcp_array(shard, suffix_array, window_bytes) < window_bytes
        )
        chunk_ids = np.repeat(np.arange(first, end), sizes[first:end])[suffix_array]
        starts = suffix_array + bounds[first]
        in_bounds = starts + window_bytes <= bounds[chunk_ids + 1]
        chunk_ids = chunk_ids[in_bounds]
        starts = starts[in_bounds]
        group_starts = find_run_starts(group_ids[in_bounds])
        representatives[starts] = np.repeat(
            starts[group_starts], np.diff(group_starts, append=len(starts))
        )
        is_repeated[starts[group_starts]] = (
            np.add.reduceat(copies[chunk_ids], group_starts) > 1
        )
        runs.append(
            starts[group_starts][in_split_family[chunk_ids[group_starts]]].astype(
                np.int32
            )
        )
    merge_runs(
        np.ndarray(len(text) - window_bytes + 1, f"S{window_bytes}", text, strides=1),
        runs,
        is_repeated,
    )
    return is_repeated[representatives]


def _pack_prefixes(text: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit in ``bits``, encoded by rank in the text's alphabet."""
    alphabet = np.cumsum(np.bincount(text, minlength=256) > 0)
    bits_per_symbol = max(int(alphabet[-1]).bit_length(), 1)
    depth = bits // bits_per_symbol
    symbols = np.concatenate([alphabet[text], np.zeros(depth, np.int64)])
    keys = np.zeros(len(text), np.int64)
    for shift in range(depth):
        keys <<= bits_per_symbol
        keys |= symbols[shift : shift + len(text)]
    return keys, depth
