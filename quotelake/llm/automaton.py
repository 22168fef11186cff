"""Weighted backoff automaton for an n-gram model, limited to the states reachable from one block of texts.

Each state is a context seen in training; state 0 is the empty context. An arc consumes a token
observed after that context. For any other token, a failure arc backs off to the context without its
oldest word. The empty context has an arc for every token.

Smoothing uses Jelinek-Mercer interpolation. A context seen c times assigns the backoff weight
``prior / (prior + sqrt(c))`` to the next shorter context and the remainder to its own relative
frequencies. Its failure arc carries that backoff weight. Unigrams use add-0.5 smoothing, with a
single class for all out-of-vocabulary words. Each state's probabilities sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from quotelake.llm.arrays import chain_hash
from quotelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# End-of-text token. As a context, it also marks the start of the next text.
END = 0

_LANE_LENGTH = 128


def ngram_keys(
    tokens: np.ndarray, vocabulary: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield the end positions and 63-bit keys of the n-grams within each text.

    ``tokens`` are indices into the hashes in ``vocabulary``, and every text ends with ``END``.
    """
    hashes = token_hashes = vocabulary[tokens]
    is_within_text = np.ones(len(tokens), bool)
    yield np.flatnonzero(is_within_text), hashes >> np.uint64(1)
    while True:
        hashes = chain_hash(np.roll(hashes, 1), token_hashes)
        yield np.flatnonzero(is_within_text), hashes[is_within_text] >> np.uint64(1)
        is_within_text = np.roll(is_within_text & (tokens != END), 1)


@dataclass
class NgramAutomaton:
    """Backoff automaton with arcs keyed by ``state << 32 | token`` and log10 probabilities as weights."""

    order: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def build(
        cls,
        tokens: np.ndarray,
        vocabulary: np.ndarray,
        counts: Sequence[np.ndarray],
        unigram_total: float,
        prior: float,
    ) -> NgramAutomaton:
        """Build the automaton for ``tokens`` from training counts.

        ``counts[n - 1]`` holds the training count of each distinct n-gram in ``tokens``, in key order.
        ``unigram_total`` is the sum of all smoothed unigram counts.
        """
        arcs = []
        failure_arcs = [(np.zeros(1), np.zeros(1, np.int64))]
        # State, count and probability of the longest n-gram processed so far that ends at each position.
        state_at = np.zeros(len(tokens), np.int64)
        count_at = np.zeros(len(tokens))
        probability_at = np.zeros(len(tokens))
        for n, (count, (end_positions, keys)) in enumerate(
            zip(counts, ngram_keys(tokens, vocabulary)), 1
        ):
            ngram_ids = np.unique(keys, return_inverse=True)[1]
            ngram_end = np.empty(len(count), np.int64)
            ngram_end[ngram_ids] = end_positions
            if n == 1:
                probability = (count + 0.5) / unigram_total
                has_arc = np.ones(len(count), bool)
            else:
                context_count = np.maximum(count_at[ngram_end - 1], 1)
                backoff = _backoff_weight(context_count, prior)
                probability = (
                    1 - backoff
                ) * count / context_count + backoff * probability_at[ngram_end]
                has_arc = count > 0
            is_state = (
                (count > 0)
                & (n < len(counts))
                & ((tokens[ngram_end] != END) | (n == 1))
            )
            target = state_at[ngram_end]
            n_states = sum(len(weights) for weights, _ in failure_arcs)
            failure_arcs.append(
                (np.log10(_backoff_weight(count[is_state], prior)), target[is_state])
            )
            target[is_state] = n_states + np.arange(np.count_nonzero(is_state))
            arc_key = state_at[ngram_end - 1] << 32 | tokens[ngram_end]
            arcs.append(
                (arc_key[has_arc], np.log10(probability[has_arc]), target[has_arc])
            )
            if n < len(counts):
                state_at[end_positions], count_at[end_positions] = (
                    target[ngram_ids],
                    count[ngram_ids],
                )
                probability_at[end_positions] = probability[ngram_ids]
        arc_keys, weights, targets = map(np.concatenate, zip(*arcs))
        return cls(
            len(counts),
            pd.Index(arc_keys),
            weights,
            targets,
            *map(np.concatenate, zip(*failure_arcs)),
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, following failure arcs as needed; return the new states and weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_ids = self.arcs.get_indexer(states[pending] << 32 | tokens[pending])
            matched = pending[arc_ids >= 0]
            matched_arcs = arc_ids[arc_ids >= 0]
            pending = pending[arc_ids < 0]
            weights[matched] += self.arc_weights[matched_arcs]
            states[matched] = self.arc_targets[matched_arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability from a single left-to-right traversal.

        The traversal is vectorized across lanes of consecutive tokens. Each lane warms up on the
        preceding ``order`` - 1 tokens, so it starts in exactly the state where the previous lane ends.
        """
        starts = np.arange(0, len(tokens), _LANE_LENGTH)
        states = np.zeros(len(starts), np.int64)
        weights = np.empty((_LANE_LENGTH, len(starts)))
        for offset in range(1 - self.order, _LANE_LENGTH):
            states, weights[max(offset, 0)] = self.step(
                states, tokens.take(starts + offset, mode="wrap")
            )
        return weights.T.ravel()[: len(tokens)]


def _backoff_weight(count: np.ndarray, prior: float) -> np.ndarray:
    return prior / (prior + np.sqrt(count))
