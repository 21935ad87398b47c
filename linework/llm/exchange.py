"""Asking, for many hashes of many texts at once, where else they occur.

Each task sends its hashes in packed arrays, one per target partition, instead of one row
per hash.  The partition that owns a hash sees all its occurrences and answers with the
hashes that matter, again packed, to the text that sent them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SENT = "part int, owners binary, ranks binary, sizes binary, keys binary"
PACKED = "part int, owners binary, sizes binary, items binary"


def partitions(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def owner_key() -> Column:
    """Identify a row by its id and text; identical rows share their answers."""
    return F.xxhash64("doc_id", "text").alias("owner")


def send(owners: np.ndarray, ranks: np.ndarray, text: np.ndarray, keys: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Pack ``keys`` of texts for their partitions.

    ``text`` gives the index of each key's text, ascending; ``owners`` and ``ranks`` hold
    the row key and the document id of each text.
    """
    part = part_of(keys, parts)
    order = np.argsort(part, kind="stable")
    cut = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p in np.flatnonzero(np.diff(cut)).tolist():
        own = order[cut[p] : cut[p + 1]]
        used, sizes = np.unique(text[own], return_counts=True)
        rows.append((p, owners[used].tobytes(), ranks[used].tobytes(), sizes.astype(np.int32).tobytes(), keys[own].tobytes()))
    if rows:
        kinds = [pa.int32()] + [pa.binary()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["part", "owners", "ranks", "sizes", "keys"])


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Deal 64-bit hashes to partitions, in ascending order."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def pack(owner: np.ndarray, items: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pack eight-byte ``items`` for the texts named by ``owner``, one row per target partition."""
    order = np.argsort(owner.view(np.uint64), kind="stable")
    owner, items = owner[order], items[order]
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.empty(0, int)
    ends, owner = np.append(starts, len(items)), owner[starts]
    cut, rows = np.searchsorted(part_of(owner.view(np.uint64), parts), np.arange(parts + 1)), []
    for p in np.flatnonzero(np.diff(cut)).tolist():
        a, b = cut[p], cut[p + 1]
        rows.append((p, owner[a:b].tobytes(), np.diff(ends[a : b + 1]).astype(np.int32).tobytes(), items[ends[a] : ends[b]].tobytes()))
    kinds = [pa.int32()] + [pa.binary()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, kinds)], names=["part", "owners", "sizes", "items"])


def gathered(packed: DataFrame, parts: int) -> DataFrame:
    """Return ``owner, found``: all items packed for a text, in one row."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[], [], []]
        for batch in batches:
            for k, kind in enumerate((np.int64, np.int32, np.int64)):
                columns[k] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(k + 1)]
        if not columns[0]:
            return
        owner, sizes, items = (np.concatenate(c) for c in columns)
        owner = np.repeat(owner, sizes)
        order = np.argsort(owner, kind="stable")
        owner, items = owner[order], items[order]
        cut = np.append(np.flatnonzero(np.append(True, owner[1:] != owner[:-1])), len(owner))
        for at in range(0, len(cut) - 1, 10_000):
            edge = cut[at : at + 10_001]
            found = [items[a:b].tobytes() for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(owner[edge[:-1]]), pa.array(found, pa.binary())], names=["owner", "found"])

    return packed.repartitionById(parts, F.col("part")).mapInArrow(unpack, "owner long, found binary")


def answer(
    sent: DataFrame, parts: int, matters: Callable[[np.ndarray, np.ndarray], np.ndarray],
    mark: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return, packed for each text, its hashes for which ``matters`` holds.

    ``matters(group, rank)`` sees all occurrences sorted by hash: the number of the group of
    equal hashes and the document id of each, and returns a flag for each.  ``mark(group)``
    gives bits to set in each answered hash.
    """

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for batch in batches:
            for k, kind in enumerate((np.int64, np.int64, np.int32, np.uint64)):
                columns[k] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(k + 1)]
        if not columns[0]:
            return
        owners, ranks, sizes, keys = (np.concatenate(c) for c in columns)
        columns.clear()
        order = np.argsort(keys, kind="stable")
        row = np.repeat(np.arange(len(owners), dtype=np.int32), sizes)[order]
        keys = keys[order]
        group = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        flag = matters(group, ranks[row])
        if mark:
            keys |= mark(group)
        yield pack(owners[row[flag]], keys[flag], parts)

    return sent.repartitionById(parts, F.col("part")).mapInArrow(reply, PACKED)


def found_keys(cell: pa.Scalar) -> np.ndarray:
    """The sorted hashes of one gathered answer."""
    return np.unique(np.frombuffer(cell.as_py() or b"", np.uint64))


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(known, keys)
    at[at == len(known)] = 0
    return known[at] == keys
