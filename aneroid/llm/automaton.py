"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Each state represents a history seen in training, and `ROOT` is the empty history. An arc consumes a token, is weighted
by its smoothed log-probability, and leads to the longest matching history. If a state has no arc for the token, its
failure arc applies the backoff weight and leads to the history that is one token shorter.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from aneroid.llm.arrays import find, concat_ranges

ROOT = 0

_LANE_TOKENS = 128


class Ngrams(NamedTuple):
    """The distinct n-grams of one order. `histories` and `suffixes` are indices into the (n-1)-grams.

    An n-gram is its history followed by its last token; its suffix drops the first token. `counts` may be 0. `trust`
    is the interpolation weight of the relative frequencies after an n-gram, versus the lower-order probabilities.
    """

    last_tokens: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    counts: np.ndarray
    trust: np.ndarray


class BackoffAutomaton:
    """Automaton for an interpolated n-gram model. Tokens are indices into the unigrams, which come first in `orders`.

    A unigram has probability `(count + 1) / denominator`. Each higher-order n-gram interpolates its relative frequency
    given its history with the probability of its suffix, so the probabilities from each state sum to 1.
    """

    def __init__(self, orders: Sequence[Ngrams], denominator: int) -> None:
        self._tokens = len(orders[0].counts)
        self._memory = len(orders) - 1
        self._unknown = -np.log10(denominator)
        arcs, failure_arcs = [], [([ROOT], [0.0])]
        lower_order = None
        states = np.array([ROOT])
        state_count = 1
        for ngrams in orders:
            seen = ngrams.counts > 0
            if lower_order is None:
                probs = (ngrams.counts + 1) / denominator
            else:
                lambdas = lower_order.trust[ngrams.histories]
                totals = np.maximum(lower_order.counts[ngrams.histories], 1)
                probs = (
                    lambdas * ngrams.counts / totals
                    + (1 - lambdas) * probs[ngrams.suffixes]
                )
            sources = states[ngrams.histories]
            states = states[ngrams.suffixes]
            if ngrams is not orders[-1]:
                failure_arcs.append((states[seen], np.log10(1 - ngrams.trust[seen])))
                states = state_count + np.cumsum(seen) - 1
                state_count += np.count_nonzero(seen)
            arcs.append(
                (
                    (sources * self._tokens + ngrams.last_tokens)[seen],
                    np.log10(probs[seen]),
                    states[seen],
                )
            )
            lower_order = ngrams

        labels, weights, targets = map(np.concatenate, zip(*arcs))
        order = np.argsort(labels)
        self._labels = labels[order]
        self._weights = weights[order]
        self._targets = targets[order]
        self._fallbacks, self._backoffs = map(np.concatenate, zip(*failure_arcs))

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, and return the next states and the log10 probabilities."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            labels = states[pending] * self._tokens + tokens[pending]
            # Sort the labels for CPU cache locality: consecutive binary searches then follow similar paths.
            order = np.argsort(labels)
            pending = pending[order]
            arcs = find(self._labels, labels[order])
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self._weights[matched_arcs]
            states[matched] = self._targets[matched_arcs]

            at_root = states[pending] == ROOT
            weights[pending[at_root]] += self._unknown
            pending = pending[~at_root]
            weights[pending] += self._backoffs[states[pending]]
            states[pending] = self._fallbacks[states[pending]]
        return states, weights

    def score(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence, excluding its first token, which only initializes the state.

        Scoring runs left to right, vectorized across sequences. Long sequences are split into parallel lanes to avoid
        stragglers. A state depends only on the last few tokens, so each lane first reads that context unscored.
        """
        lane_counts = -(-(np.diff(offsets) - 1) // _LANE_TOKENS)
        seq_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)
        seq_starts = offsets[seq_ids]
        seq_ends = offsets[seq_ids + 1]
        lane_starts = seq_starts + 1 + _LANE_TOKENS * concat_ranges(0, lane_counts)
        states = np.full(len(lane_starts), ROOT)
        lane_scores = np.zeros(len(lane_starts))
        for position in range(-self._memory, _LANE_TOKENS):
            lanes = np.flatnonzero(
                (seq_starts <= lane_starts + position)
                & (lane_starts + position < seq_ends)
            )
            states[lanes], weights = self.step(
                states[lanes], tokens[lane_starts[lanes] + position]
            )
            if position >= 0:
                lane_scores[lanes] += weights
        return np.bincount(seq_ids, lane_scores, len(lane_counts))
