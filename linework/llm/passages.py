"""Removing word passages that an earlier document already has.

A passage is a window of 13 words.  Positions 0, 1 and 3 modulo 7 form a difference cover:
for any two places there is a shift below 7 that brings both onto cover positions.  Hashing
the seven-word windows at cover positions alone therefore gives any two equal passages a
shared anchor at the same place inside.  Only around anchors that several documents share
are whole passages hashed and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.buffers import Words, as_buffers, slices
from linework.llm.exchange import SENT, among, answer, found_keys, gathered, owner_key, partitions, send
from linework.session import work_dir

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int, Words, np.ndarray]]:
    data, offsets = as_buffers(texts)
    for first, last in slices(offsets):
        begin = offsets[first]
        words = Words(data[begin : offsets[last]], offsets[first : last + 1] - begin)
        yield first, last, words, words.hashes()


def _anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of each window at a cover position."""
    at, keys = words.runs(hashes, ANCHOR)
    text = np.searchsorted(words.first, at, side="right") - 1
    chosen = np.isin((at - words.first[text]) % PERIOD, COVER)
    return text[chosen], at[chosen], keys[chosen]


def _several(group: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Hashes that occur in documents with different ids."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    return (np.minimum.reduceat(rank, starts) != np.maximum.reduceat(rank, starts))[group]


def _earlier(group: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Occurrences whose hash is also in a document with a smaller id."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    return rank > np.minimum.reduceat(rank, starts)[group]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text`` and ``kept_sha256`` for each row of ``docs``.

    Removed is each word of a 13-word window that also starts in a document with a smaller
    ``doc_id``, judged on the input.  ``text`` has the other words joined by one blank.  Texts
    with fewer words, empty texts and nulls keep all they have.  Rows with the same id do not
    remove each other's words; a row without id counts as the first document.
    """
    spark = docs.sparkSession
    path, parts = work_dir(spark, "passages"), partitions(spark)
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("rank")
    rows = docs.select("doc_id", "text", owner_key(), rank)

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, ranks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, last, words, hashes in _blocks(batch.column(2)):
                text, _, keys = _anchors(words, hashes)
                yield from send(owners[first:last], ranks[first:last], text, keys, parts)

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, ranks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, last, words, hashes in _blocks(batch.column(2)):
                text, at, keys = _anchors(words, hashes)
                near = np.zeros(len(hashes) + 1, np.int32)
                cut = np.searchsorted(text, np.arange(last - first + 1))
                for i in range(last - first):
                    own = slice(cut[i], cut[i + 1])
                    hit = at[own][among(keys[own], found_keys(batch.column(3)[first + i]))]
                    np.add.at(near, np.maximum(hit - PERIOD + 1, words.first[i]), 1)
                    np.add.at(near, hit + 1, -1)
                start, windows = words.runs(hashes, WINDOW)
                close = np.cumsum(near)[start] > 0
                start, windows = start[close], windows[close]
                yield from send(owners[first:last], ranks[first:last], np.searchsorted(words.first, start, side="right") - 1, windows, parts)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, hashes in _blocks(batch.column(1)):
                start, windows = words.runs(hashes, WINDOW)
                cut = np.searchsorted(start, words.first)
                raw, removed, texts = words.data.tobytes(), [], []
                for i in range(last - first):
                    own = slice(cut[i], cut[i + 1])
                    hit = start[own][among(windows[own], found_keys(batch.column(2)[first + i]))] - words.first[i]
                    gone = np.zeros(words.count[i] + 1, np.int32)
                    gone[hit] += 1
                    np.add.at(gone, hit + WINDOW, -1)
                    keep = np.flatnonzero(np.cumsum(gone)[:-1] == 0) + words.first[i]
                    removed.append(int(words.count[i]) - len(keep))
                    texts.append(b" ".join([raw[a:b] for a, b in zip(words.start[keep].tolist(), words.end[keep].tolist())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first), pa.array(words.count, pa.int64()), pa.array(removed, pa.int64()),
                        pa.array(texts, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "text", "kept_sha256"],
                )

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    anchors = stored(answer(rows.select("owner", "rank", "text").mapInArrow(ask_anchors, SENT), parts, _several), "anchors")
    near = rows.join(gathered(anchors, parts), "owner").select("owner", "rank", "text", "found")
    windows = stored(answer(near.mapInArrow(ask_windows, SENT), parts, _earlier), "windows")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(gathered(windows, parts), "owner", "left").select("doc_id", "text", "found").mapInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, text string, kept_sha256 string"
    )
