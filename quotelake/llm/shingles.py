"""Word shingle sets and their signatures. Any two similar sets are guaranteed to share several signatures.

If two sets have a Jaccard similarity of at least t, their symmetric difference is at most ``(1 - t) / t``
times the size of either. When the shingles are hash-partitioned into more buckets than that, some buckets
must be identical in both sets. A signature is the hash of one bucket. It covers several shingles from
across the text, so a common line or passage rarely causes two texts to share a signature.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    chain_hash,
    slice_batches,
    tokenize_words,
    offsets,
    is_run_start,
)
from quotelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCHES_SCHEMA = (
    "doc_id long, row_hash long, n_shingles long, set_key binary, "
    "bands array<struct<size_class: int, n_shared: int, signatures: array<long>>>"
)
SETS_SCHEMA = "set_key binary, shingles array<long>"

_BAND_TYPE = pa.struct(
    {
        "size_class": pa.int32(),
        "n_shared": pa.int32(),
        "signatures": pa.list_(pa.int64()),
    }
)
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words, and the minimum Jaccard similarity for two texts to count as similar."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def smallest_partner(self, size):
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size):
        return size * self.threshold.denominator // self.threshold.numerator

    def required_overlap(self, size, other_size):
        """Return the minimum intersection size for sets of these sizes to be similar, using exact arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` yields a single padded shingle.
    """
    word_counts, indices, vocabulary = tokenize_words(texts)
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    word_hashes = np.insert(
        vocabulary[indices], np.repeat(offsets(word_counts)[1:], padding), 0
    )
    hashes = word_hashes
    for shift in range(1, shingle_words):
        hashes = chain_hash(hashes[:-1], word_hashes[shift:])
    bounds = pairwise(offsets(word_counts + padding).tolist())
    sorted_hashes = (
        np.sort(hashes[start : max(start, end - shingle_words + 1)])
        for start, end in bounds
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def compute_signature_bands(
    shingles: np.ndarray, similarity: SimilarityConfig
) -> list[tuple[int, int, np.ndarray]]:
    """Return a band (size_class, n_shared, signatures) for each size class a smaller similar set could be in.

    A size class is the bit length of a set's size. Two similar sets share at least ``n_shared`` signatures
    in the smaller set's band. This holds even though only the largest buckets are emitted, because all
    sets rank their buckets by the same ordering.
    """
    size, bands = len(shingles), []
    for size_class in range(
        max(similarity.smallest_partner(size).bit_length(), 1), size.bit_length() + 1
    ):
        class_max_size = 2**size_class - 1
        class_max_diff = similarity.largest_partner(class_max_size) - class_max_size
        n_shared = 2 + class_max_diff // 12
        n_buckets = class_max_diff + n_shared + 8
        bucket_ids = (shingles % np.uint64(n_buckets)).astype(np.intp)
        signatures = np.arange(n_buckets, dtype=np.uint64) + np.uint64(size_class << 48)
        np.add.at(signatures, bucket_ids, shingles)
        buckets_by_size = np.argsort(
            -np.bincount(bucket_ids, minlength=n_buckets), kind="stable"
        )
        max_diff = min(similarity.largest_partner(size) - size, class_max_diff)
        bands.append(
            (
                size_class,
                n_shared,
                signatures[buckets_by_size[: max_diff + n_shared]].view(np.int64),
            )
        )
    return bands


def sketch_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert batches of (doc_id, row_hash, text) to sketches matching ``SKETCHES_SCHEMA``."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_hash": batch["row_hash"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_key": _set_keys(shingle_sets),
                "bands": pa.array(
                    [
                        compute_signature_bands(hashes, similarity)
                        for hashes in shingle_sets
                    ],
                    pa.list_(_BAND_TYPE),
                ),
            }
        )


def set_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert batches of texts to shingle sets matching ``SETS_SCHEMA``."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        shingles = pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {"set_key": _set_keys(shingle_sets), "shingles": shingles}
        )


def _set_keys(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets], pa.binary()
    )
