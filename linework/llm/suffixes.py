"""Suffix order of many short strings, built one column at a time.

Each round puts one more symbol in front of every string's latest suffix and inserts the
new suffixes into the Burrows-Wheeler transform of the collection.  A stable sort of the
transform by symbol gives their places; the common prefixes with their new neighbours
follow from a range minimum over the round before.  The arrays are read and written in
order only, so a collection could also lie in files.
"""

from __future__ import annotations

import numpy as np


def common_prefixes(strings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all suffixes of integer strings in order as ``(string, length, common)``.

    ``common`` is the length of the prefix that a suffix shares with the one before it.
    Strings end in marks of their own, so a match never runs past an end.
    """
    m = len(strings)
    sizes = np.array([len(s) for s in strings], np.int64)
    ends = np.cumsum(sizes)
    # Ranks from 1 on; 0 stands before the first symbol of a string.
    kinds, symbols = np.unique(np.concatenate(strings), return_inverse=True)
    symbols = (symbols + 1).astype(np.min_scalar_type(len(kinds) + 1))

    def before(who: np.ndarray, length: int) -> np.ndarray:
        left = sizes[who] > length
        out = np.zeros(len(who), symbols.dtype)
        out[left] = symbols[ends[who[left]] - length - 1]
        return out

    who, length = np.arange(m, dtype=np.int32), np.zeros(m, np.int32)
    common, transform = np.zeros(m, np.int32), before(np.arange(m), 0)
    active, place = np.flatnonzero(sizes > 0), np.flatnonzero(sizes > 0)
    step = 0
    while len(active):
        step += 1
        order = np.argsort(transform, kind="stable")
        order = order[np.count_nonzero(transform == 0) :]
        rank = np.empty(len(transform), np.int64)
        rank[order] = np.arange(len(order))
        fresh = rank[place]

        # Common prefixes of the new suffixes and of those right behind them.
        touched = np.unique(np.append(fresh, fresh + 1))
        touched = touched[(touched > 0) & (touched < len(order))]
        touched = touched[transform[order[touched]] == transform[order[touched - 1]]]
        low, high = order[touched - 1] + 1, order[touched] + 1
        by_low = np.argsort(low, kind="stable")
        ranges = np.column_stack([low[by_low], high[by_low]]).ravel()
        least = np.minimum.reduceat(np.append(common, 0), ranges)[::2] if len(ranges) else np.empty(0, np.int32)

        old = np.ones(len(order) + m, bool)
        old[fresh + m] = False
        total = len(old)

        def merged(array: np.ndarray, new: np.ndarray | int) -> np.ndarray:
            out = np.empty(total, array.dtype)
            out[old] = array
            out[fresh + m] = new
            return out

        values = merged(common, 0)
        edge = np.append(fresh, fresh + 1)
        values[edge[edge < len(order)] + m] = 0
        values[touched[by_low] + m] = least + 1
        who, length, common = merged(who, active.astype(np.int32)), merged(length, step), values
        transform = merged(transform, before(active, step))
        go_on = sizes[active] > step
        active, place = active[go_on], fresh[go_on] + m
    return who, length, common
