"""Acyclic weighted automata that count phrases of word ids.

A phrase is a way from the start: one arc for each word, and a weight on the last one.  States
are kept level by level in arrays, so that building, adding up and looking up are a few
array operations for all phrases at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different values, and the place of each value among them."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(values)]
    place = np.empty(len(values), np.uint64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


class PhraseCounts:
    """Counts of phrases that all have as many words as there are levels.

    ``labels[d]`` are the words of the arcs at depth ``d``, ordered by the state they leave
    and then by word; ``fans[d]`` is the number of arcs that leave each state.
    """

    def __init__(self, labels: list[np.ndarray], fans: list[np.ndarray], weights: np.ndarray):
        self.labels, self.fans, self.weights = labels, fans, weights

    @classmethod
    def build(cls, words: Sequence[np.ndarray], weights: np.ndarray) -> PhraseCounts:
        """Count phrases given as one array for each place; equal phrases add up."""
        labels, fans = [], []
        state, states = np.zeros(len(weights), np.uint64), 1
        for column in words:
            known, word = _distinct(column)
            arcs, state_after = _distinct(state << np.uint64(32) | word)
            labels.append(known[arcs & np.uint64(0xFFFFFFFF)])
            fans.append(np.bincount((arcs >> np.uint64(32)).astype(np.int64), minlength=states).astype(np.int32))
            state, states = state_after, len(arcs)
        # Counts stay below 2**53, where doubles are exact.
        total = np.bincount(state.astype(np.int64), weights, minlength=states).astype(np.int64) if len(weights) else weights
        return cls(labels, fans, total)

    @classmethod
    def union(cls, parts: Sequence[PhraseCounts]) -> PhraseCounts:
        """Add up the counts of several automata of the same depth."""
        columns = [np.concatenate(c) for c in zip(*(p.phrases() for p in parts))]
        return cls.build(columns, np.concatenate([p.weights for p in parts]))

    def phrases(self) -> list[np.ndarray]:
        """All phrases in order, as one array of words for each place."""
        columns: list[np.ndarray] = []
        for label, fan in zip(self.labels, self.fans):
            columns = [np.repeat(c, fan) for c in columns] if columns else []
            columns.append(label)
        return columns

    def weigh(self, words: Sequence[np.ndarray]) -> np.ndarray:
        """Follow the given phrases through the automaton; one that it lacks counts 0."""
        state, alive = np.zeros(len(words[0]), np.int64), np.ones(len(words[0]), bool)
        for column, label, fan in zip(words, self.labels, self.fans):
            if not len(label):
                return np.zeros(len(column), np.int64)
            known, rank = _distinct(label)
            arcs = np.repeat(np.arange(len(fan), dtype=np.uint64), fan) << np.uint64(32) | rank
            word = np.minimum(np.searchsorted(known, column), len(known) - 1)
            alive &= known[word] == column
            wanted = state.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64)
            state = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
            alive &= arcs[state] == wanted
        return np.where(alive, self.weights[state], 0)
