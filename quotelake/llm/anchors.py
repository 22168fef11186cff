"""Split texts into passages so that identical windows always fall into passages with the same anchor.

A window's anchor is its minimizer: the minimum hash over its substrings of a fixed, shorter length. It
depends only on the window's bytes. A passage is a run of consecutive windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import chain_hash, slice_batches, offsets, is_run_start
from quotelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PASSAGES_SCHEMA = "key binary, first long, end long, anchor long, copies long"
CHUNKS_SCHEMA = "key binary, offset long, family long, copies long, data binary"

# Maximum number of windows in a chunk.
WINDOWS_PER_CHUNK = 4096

_SLICE_BYTES = 4 << 20
_WINDOW_BATCH_SIZE = 1 << 15


def compute_window_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a flag for whether it starts the window and also anchors the next.

    A passage that contains two identical windows always has at least one flagged window.
    """
    width = 8 if anchor_bytes >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    hashes = _widen_windows(hashes, width, anchor_bytes, chain_hash).view(np.int64)
    anchors = _widen_windows(hashes, 1, window - anchor_bytes + 1, np.minimum)
    return anchors, (anchors == hashes[: len(anchors)]) & np.append(
        anchors[1:] == anchors[:-1], False
    )


def passage_batches(
    window: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts (key, data, copies) into ``PASSAGES_SCHEMA`` rows covering window offsets ``[first, end)``.

    ``copies`` is doubled for passages that may contain internal duplicates.
    """
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        data, sizes = concat_bytes(batch["data"])
        text_offsets = offsets(sizes)
        boundaries = np.sort(np.concatenate([text_offsets, text_offsets - window + 1]))
        batch_starts = range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE)
        if not batch_starts:
            continue
        runs = (
            _find_anchor_runs(data, start, boundaries, window, anchor_bytes)
            for start in batch_starts
        )
        run_starts, anchors, may_repeat = map(np.concatenate, zip(*runs))
        row_indices = text_offsets.searchsorted(run_starts, "right") - 1
        passages = {
            "key": batch["key"].take(row_indices),
            "first": run_starts - text_offsets[row_indices],
            "end": np.append(run_starts[1:], batch_starts.stop)
            - text_offsets[row_indices],
            "anchor": anchors,
            "copies": batch["copies"].to_numpy()[row_indices] * (1 + may_repeat),
        }
        yield pa.record_batch(passages).filter(
            run_starts + window <= text_offsets[row_indices + 1]
        )


def piece_batches(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts (key, data, copies) with sorted ``passages`` (first, end, family) into ``CHUNKS_SCHEMA`` rows."""
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        chunks = [
            (
                key,
                start,
                family,
                copies,
                data[start : min(start + WINDOWS_PER_CHUNK, end) + window - 1],
            )
            for key, data, copies, passages in zip(*batch.to_pydict().values())
            for first, end, family in _joined(passages)
            for start in range(first, end, WINDOWS_PER_CHUNK)
        ]
        yield pa.record_batch(
            dict(zip(("key", "offset", "family", "copies", "data"), zip(*chunks)))
        )


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated byte strings and their individual lengths."""
    strings = values.to_pylist()
    return np.frombuffer(b"".join(strings), np.uint8), np.fromiter(
        map(len, strings), np.int64
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values


def _find_anchor_runs(
    data: np.ndarray, start: int, boundaries: np.ndarray, window: int, anchor_bytes: int
):
    """Find runs of equal anchors in the batch of windows at ``start``, also splitting at ``boundaries``."""
    anchors, may_repeat = compute_window_anchors(
        data[start : start + _WINDOW_BATCH_SIZE + window - 1], window, anchor_bytes
    )
    start_mask = is_run_start(anchors)
    start_mask[
        boundaries[slice(*boundaries.searchsorted([start, start + len(anchors)]))]
        - start
    ] = True
    run_starts = np.flatnonzero(start_mask)
    return (
        start + run_starts,
        anchors[run_starts],
        np.logical_or.reduceat(may_repeat, run_starts),
    )


def _joined(passages: list[dict]) -> list[list[int]]:
    """Merge adjacent or overlapping passages of the same family."""
    merged = []
    for first, end, family in map(dict.values, passages):
        if merged and first <= merged[-1][1] and family == merged[-1][2]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([first, end, family])
    return merged
