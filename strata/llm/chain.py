"""A linear-chain conditional random field with two states over hashed features.

Sequences lie one after another in flat arrays.  All of them advance together: step t handles
the t-th item of every sequence that is long enough, as one vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Layout:
    """Item numbers by position in their sequence, for sequences of the given lengths."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, dtype=np.int64)
        self.size = int(lengths.sum())
        first = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        first, lengths = first[order], lengths[order]
        longest = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(longest), side="left")
        self.steps = [first[:n] + t for t, n in enumerate(active)]


@dataclass
class Chain:
    """weights: score of state 1 for each feature slot (slot 0 stays 0); moves: log potentials."""

    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Scores of state 1 over state 0 for items (rows) with feature slots (columns)."""
        total = np.zeros(len(features))
        for column in features.T:
            total += self.weights[column]
        return np.clip(total, -30, 30)

    def marginals(self, emissions: np.ndarray, layout: Layout,
                  moves_out: np.ndarray | None = None) -> np.ndarray:
        """Probability of state 1 for each item, by the forward-backward recursions.

        moves_out, if given, receives the expected number of moves between the states.
        """
        odds, move = np.exp(emissions), np.exp(self.moves)
        ahead = np.empty(layout.size)  # probability of state 1 given the items so far
        last = None
        for items in layout.steps:
            if last is None:
                one, zero = odds[items], 1.0
            else:
                p = ahead[last[:len(items)]]
                one = (p * move[1, 1] + (1 - p) * move[0, 1]) * odds[items]
                zero = p * move[1, 0] + (1 - p) * move[0, 0]
            ahead[items] = one / (one + zero)
            last = items
        out = ahead.copy()
        later = None
        for t in range(len(layout.steps) - 1, -1, -1):
            items = layout.steps[t]
            back = np.full(len(items), 0.5)  # share of state 1 in the backward message
            if later is not None:
                n, one = len(later_items), odds[later_items] * later
                zero = 1 - later
                b1, b0 = move[1, 1] * one + move[1, 0] * zero, move[0, 1] * one + move[0, 0] * zero
                if moves_out is not None:
                    p = ahead[items[:n]]
                    joint = np.array([[(1 - p) * move[0, 0] * zero, (1 - p) * move[0, 1] * one],
                                      [p * move[1, 0] * zero, p * move[1, 1] * one]])
                    moves_out += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
                back[:n] = b1 / (b1 + b0)
            p = ahead[items]
            out[items] = p * back / (p * back + (1 - p) * (1 - back))
            later, later_items = back, items
        return out

    def best_path(self, emissions: np.ndarray, layout: Layout) -> np.ndarray:
        """The most probable state of each item's sequence, by the Viterbi recursion."""
        came = np.zeros((layout.size, 2), dtype=np.int8)
        scores = np.zeros((layout.size, 2))
        last = None
        for items in layout.steps:
            if last is not None:
                before = scores[last[:len(items)]]
                for state in (0, 1):
                    options = before + self.moves[:, state]
                    came[items, state] = options.argmax(axis=1)
                    scores[items, state] = options.max(axis=1)
            scores[items, 1] += emissions[items]
            last = items
        states = np.zeros(layout.size, dtype=np.int8)
        for t in range(len(layout.steps) - 1, -1, -1):
            items = layout.steps[t]
            states[items] = scores[items].argmax(axis=1)
            if t + 1 < len(layout.steps):
                following = layout.steps[t + 1]
                states[items[:len(following)]] = came[following, states[following]]
        return states


def fit(features: np.ndarray, kinds: np.ndarray, states: np.ndarray, lengths: np.ndarray,
        slots: int, rounds: int = 60, rate: float = 0.5, decay: float = 0.1) -> Chain:
    """Train on labelled sequences by adaptive gradient ascent of the likelihood.

    features: one row of slots for each kind of item; kinds: the kind of each item; states: its
    label, 0 or 1.  Slot 0 is padding.  `decay` pulls weights towards 0 as strongly as so many
    items would, so that rare features count however many items there are.
    """
    layout = Layout(lengths)
    chain = Chain(np.zeros(slots), np.zeros((2, 2)))
    seen = np.zeros((2, 2))
    for before, items in zip(layout.steps, layout.steps[1:]):
        np.add.at(seen, (states[before[:len(items)]], states[items]), 1)
    squares, move_squares = np.full(slots, 1e-8), np.full((2, 2), 1e-8)
    total = max(len(kinds), 1)
    for _ in range(rounds):
        expected = np.zeros((2, 2))
        error = states - chain.marginals(chain.emissions(features)[kinds], layout, expected)
        by_kind = np.bincount(kinds, weights=error, minlength=len(features))
        gradient = (np.bincount(features.ravel(), weights=np.repeat(by_kind, features.shape[1]),
                                minlength=slots) - decay * chain.weights) / total
        gradient[0] = 0
        squares += gradient**2
        chain.weights += rate * gradient / np.sqrt(squares)
        move_gradient = (seen - expected - decay * chain.moves) / total
        move_squares += move_gradient**2
        chain.moves += rate * move_gradient / np.sqrt(move_squares)
    return chain
