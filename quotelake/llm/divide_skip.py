"""T-occurrence search over the inverted index of one block of sets.

DivideSkip (Li, Lu and Lu, ICDE 2008) splits a query's posting lists into long and short ones. It merges
the short lists with a heap, skipping ids that cannot reach the occurrence threshold, and probes the
long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from quotelake.llm.arrays import offsets
from quotelake.llm.shingles import SimilarityConfig
from quotelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Coefficient in the paper's formula for the number of long lists: T / (mu * log M + 1).
_MU = 0.0085


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    min_count: int,
    next_candidate: Callable[[int], float],
) -> Iterator[tuple[int, int]]:
    """Yield (id, count) for each candidate id found in at least ``min_count`` of the ascending posting lists.

    ``next_candidate(id)`` returns the smallest candidate id >= ``id``, or infinity if there is none.
    """
    heap = [(ids[0], list_index, 0) for list_index, ids in enumerate(posting_lists)]
    heapify(heap)
    while len(heap) >= min_count:
        min_id = heap[0][0]
        target = next_candidate(min_id)
        if target == math.inf:
            return
        popped = []
        while heap and heap[0][0] < max(target, min_id + 1):
            popped.append(heappop(heap))
        if target == min_id and len(popped) >= min_count:
            yield min_id, len(popped)
            target += 1
        elif len(popped) < min_count:
            # An id smaller than the heads of all but min_count - 1 lists cannot reach the threshold.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = max(target, heap[0][0])
        for _, list_index, position in popped:
            ids = posting_lists[list_index]
            position = bisect_left(ids, target, position)
            if position < len(ids):
                heappush(heap, (ids[position], list_index, position))


class InvertedIndex:
    """Maps each token from 0 to ``n_tokens`` - 1 to the ascending ids of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, ids: np.ndarray, n_tokens: int):
        self.entries = np.sort(tokens << 32 | ids)
        self.ids = memoryview(self.entries.astype(np.int32))
        self.lengths = np.bincount(tokens, minlength=n_tokens)
        self.starts = offsets(self.lengths)

    def divide_skip(
        self,
        tokens: np.ndarray,
        min_overlap: int,
        next_candidate: Callable[[int], float],
    ) -> Iterator[tuple[int, int]]:
        """Yield (id, overlap) for each candidate set that contains at least ``min_overlap`` of the tokens."""
        tokens = tokens[self.lengths[tokens] > 0]
        if len(tokens) < min_overlap:
            return
        tokens = tokens[np.argsort(-self.lengths[tokens])]
        n_long = min(
            int(min_overlap / (_MU * math.log2(self.lengths[tokens[0]]) + 1)),
            min_overlap - 1,
        )
        long_list_keys = np.sort(tokens[:n_long]) << 32
        short_list_tokens = tokens[n_long:]
        bounds = zip(
            self.starts[short_list_tokens].tolist(),
            self.starts[short_list_tokens + 1].tolist(),
        )
        short_lists = [self.ids[start:end] for start, end in bounds]
        for candidate, count in merge_skip(
            short_lists, min_overlap - n_long, next_candidate
        ):
            probes = long_list_keys | candidate
            found = self.entries.take(self.entries.searchsorted(probes), mode="clip")
            overlap = count + np.count_nonzero(found == probes)
            if overlap >= min_overlap:
                yield candidate, overlap


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    is_query: np.ndarray,
    is_indexed: np.ndarray,
    groups: np.ndarray,
    similarity: SimilarityConfig,
    every_link: bool,
) -> Iterator[tuple[int, int]]:
    """Yield (query, indexed set) pairs of similar sets from different groups, as indices into ``sets``.

    Unless ``every_link`` is set, each match merges its two groups and later searches skip sets that are
    already connected. The pairs then form a spanning forest, and near-duplicates cost about one probe each.
    """
    groups = groups.copy()
    sizes = np.array([len(token_set) for token_set in sets])
    bounds = offsets(sizes)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, tokens, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # A set's overlap with any other set is bounded by the number of tokens it shares with all others combined.
    max_overlap = np.bincount(set_ids[token_counts[tokens] > 1], minlength=len(sets))
    can_match = max_overlap >= similarity.smallest_partner(sizes)
    is_candidate = is_indexed & can_match
    index = InvertedIndex(
        tokens[is_candidate[set_ids]], set_ids[is_candidate[set_ids]], len(token_counts)
    )

    def next_candidate(min_id: int) -> float:
        position = candidates.searchsorted(min_id)
        return int(candidates[position]) if position < len(candidates) else math.inf

    for query in np.flatnonzero(is_query & can_match).tolist():
        is_candidate[query] = False
        min_overlap = similarity.required_overlap(sizes[query], sizes)
        can_meet_threshold = min_overlap <= np.minimum(max_overlap, max_overlap[query])
        candidates = np.flatnonzero(
            is_candidate & can_meet_threshold & (groups != groups[query])
        )
        if not len(candidates):
            continue
        query_tokens = tokens[bounds[query] : bounds[query + 1]]
        for candidate, overlap in index.divide_skip(
            query_tokens, int(min_overlap[candidates].min()), next_candidate
        ):
            if overlap >= min_overlap[candidate]:
                yield query, candidate
                if not every_link:
                    groups[groups == groups[candidate]] = groups[query]
                    candidates = candidates[groups[candidates] != groups[query]]
