"""Whole groups from Arrow batches that are sorted by a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Yield the rows of each key in turn; the first ``keys`` columns are the key."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        change = np.zeros(len(batch), bool)
        for k in range(keys):
            values = batch.column(k).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        table = pa.Table.from_batches([batch])
        borders = [0, *np.flatnonzero(change).tolist(), len(batch)]
        for a, b in zip(borders[:-1], borders[1:]):
            key = tuple(batch.column(k)[a].as_py() for k in range(keys)) if a == 0 else None
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = key
        last = tuple(batch.column(k)[len(batch) - 1].as_py() for k in range(keys))
    if held:
        yield pa.concat_tables(held)
