"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from linework.llm.buffers import Words, as_buffers, slices


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, offsets)`` for block after block of texts.

    ``hashes[offsets[i]:offsets[i + 1]]`` are the distinct shingles of ``size`` words
    of text ``i``, ascending, with A-Z in lower case.  A text with fewer words has its
    whole word sequence as one shingle; a text without words, or a null, has none.
    """
    data, offsets = as_buffers(texts)
    for first, last in slices(offsets):
        begin = offsets[first]
        words = Words(data[begin : offsets[last]], offsets[first : last + 1] - begin, lower=True)
        hashes = words.hashes()
        at, shingle = words.runs(hashes, size)
        text = np.searchsorted(words.first, at, side="right") - 1
        for short in range(1, size):
            at, run = words.runs(hashes, short)
            owner = np.searchsorted(words.first, at, side="right") - 1
            whole = words.count[owner] == short
            text, shingle = np.append(text, owner[whole]), np.append(shingle, run[whole])
        order = np.argsort(text, kind="stable")
        text, shingle = text[order], shingle[order]
        border = np.searchsorted(text, np.arange(last - first + 1))
        for a, b in zip(border[:-1].tolist(), border[1:].tolist()):
            shingle[a:b].sort()
        fresh = np.ones(len(shingle), bool)
        fresh[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
        yield shingle[fresh], np.append(0, np.cumsum(fresh))[border]
