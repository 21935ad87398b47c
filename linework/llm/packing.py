"""Packing tokenised documents into training sequences with few open windows.

Every task keeps a fixed number of open windows.  A document's full windows leave
at once; its remainder goes to the open window with the least room that holds it.
If none does and all windows are taken, the fullest leaves.  The windows still open
when the tasks end are few per task, and their pieces are packed again together.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.encoding import encode_texts
from linework.session import work_dir

#: Tasks whose left-over windows are packed again together.
MERGED_TASKS = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """At most ``limit`` windows of ``size`` tokens, filled by best fit."""

    def __init__(self, size: int, limit: int | None):
        self._size, self._limit = size, limit
        self._rooms: list[tuple[int, int]] = []
        self._held: dict[int, list] = {}
        self._next = 0

    def add(self, piece: object, length: int) -> tuple[int, list] | None:
        """Place a piece; returns a window ``(number, [(piece, offset)])`` that is done."""
        at = bisect_left(self._rooms, (length, -1))
        done = None
        if at == len(self._rooms):
            if self._limit is not None and len(self._rooms) >= self._limit:
                done = self._close(0)
            room, number = self._size, self._next
            self._next += 1
            self._held[number] = []
        else:
            room, number = self._rooms.pop(at)
        self._held[number].append((piece, self._size - room))
        insort(self._rooms, (room - length, number))
        return self._close(0) if self._rooms[0][0] == 0 else done

    def _close(self, at: int) -> tuple[int, list]:
        number = self._rooms.pop(at)[1]
        return number, self._held.pop(number)

    def rest(self) -> Iterator[tuple[int, list]]:
        while self._rooms:
            yield self._close(0)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, size: int = 2048, open_windows: int = 64) -> DataFrame:
    """Return where each piece of each document lies in sequences of ``size`` tokens.

    Each row of ``docs`` (``doc_id``, ``text``; a null text is empty) is encoded with
    ``end_id`` appended.  A piece has its ``start`` in the document, ``length``, the
    CRC-32 of its ids as little-endian 32-bit integers, its ``sequence_id`` and the
    ``offset`` there.  Documents are cut only into full windows and one remainder.
    Repeated ``doc_id`` are separate documents; an empty table gives no pieces.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "task", "left_over"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        windows, rows, full = OpenWindows(size, open_windows), [], 0

        def emit(window: tuple[int, list], left_over: bool = False) -> None:
            number, pieces = window
            rows.extend((*piece, (task << 32) + 2 * number + 1, offset, task, left_over) for piece, offset in pieces)

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[] for _ in names]
            kinds = [pa.int64()] * 7 + [pa.int32(), pa.bool_()]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1), vocabulary, end_id)):
                for start in range(0, len(ids), size):
                    part = ids[start : start + size]
                    piece = (doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids))
                    if len(part) == size:
                        rows.append((*piece, (task << 32) + 2 * full, 0, task, False))
                        full += 1
                    elif done := windows.add(piece, len(part)):
                        emit(done)
            yield flush()
        for window in windows.rest():
            emit(window, left_over=True)
        yield flush()

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        windows, number, offset = OpenWindows(size, None), [0] * len(pieces), [0] * len(pieces)
        closed = [w for i, n in enumerate(pieces["length"].tolist()) if (w := windows.add(i, n))]
        for window, held in [*closed, *windows.rest()]:
            for i, at in held:
                number[i], offset[i] = -1 - (key[0] << 32) - window, at
        return pieces.assign(sequence_id=number, offset=offset)[names[:7]]

    path = work_dir(docs.sparkSession, "packed")
    docs.select("doc_id", "text").mapInArrow(pack, f"{PIECES}, task int, left_over boolean").write.parquet(path)
    placed = docs.sparkSession.read.parquet(path)
    group = F.floor(F.col("task") / MERGED_TASKS).alias("group")
    merged = placed.where("left_over").groupBy(group).applyInPandas(merge, PIECES)
    return placed.where("not left_over").select(*names[:7]).unionByName(merged)
