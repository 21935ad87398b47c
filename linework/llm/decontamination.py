"""Finding benchmark items inside documents.

An item of n words is compared with every window of n words of every document by their
weighted five-word shingles.  A window as similar as asked holds at least that share of the
item's shingles.  So the places where any item's shingles occur are looked up first, and
only windows around enough of them are compared.  No similar window is missed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.buffers import Words, as_buffers, slices
from linework.llm.exchange import among

SHINGLE = 5
#: Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000


class _Items:
    """Benchmark items with an index of their shingles."""

    def __init__(self, items: list[tuple[int, str]]):
        data, offsets = as_buffers(pa.array([t for _, t in items], pa.string()))
        words = Words(data, offsets, lower=True)
        hashes = words.hashes()
        at, keys = words.runs(hashes, SHINGLE)
        item = np.searchsorted(words.first, at, side="right") - 1
        self.names = [name for name, _ in items]
        self.weights = {i: shingle_weights(hashes[words.first[i] : words.first[i + 1]]) for i in np.unique(item).tolist()}
        self.holders = defaultdict(set)
        for key, i in zip(keys.tolist(), item.tolist()):
            self.holders[key].add(i)
        self.keys = np.unique(keys)


def shingle_weights(words: np.ndarray) -> Counter:
    """Five-word shingles of a word sequence with how often each occurs."""
    rows = words.tolist()
    return Counter(zip(*(rows[k:] for k in range(SHINGLE))))


def weighted_similarity(a: Counter, b: Counter) -> float:
    shared = (a & b).total()
    return shared / max(a.total() + b.total() - shared, 1)


def _windows(places: list[int], size: int, least: int) -> Iterator[int]:
    """Yield each start of ``size`` neighbours that hold ``least`` or more of the ascending ``places``."""
    done = places[0] - size
    for low, high in zip(places, places[least - 1 :]):
        yield from range(max(high - size, done) + 1, low + 1)
        done = max(done, low)


def _search(texts: pa.Array, items: _Items, threshold: float) -> Iterator[tuple[int, int, float]]:
    """Yield ``(row, item_id, similarity)`` of the best window for each text and item."""
    data, offsets = as_buffers(texts)
    for first, last in slices(offsets) if len(items.keys) else ():
        begin = offsets[first]
        words = Words(data[begin : offsets[last]], offsets[first : last + 1] - begin, lower=True)
        hashes, places = words.hashes(), defaultdict(list)
        at, keys = words.runs(hashes, SHINGLE)
        known = among(keys, items.keys)
        at, keys = at[known], keys[known]
        rows = np.searchsorted(words.first, at, side="right") - 1
        for row, place, key in zip(rows.tolist(), at.tolist(), keys.tolist()):
            for item in items.holders[key]:
                places[row, item].append(place)
        for (row, item), found in places.items():
            weights = items.weights[item]
            size = weights.total()
            best = 0.0
            for start in _windows(found, size, max(math.ceil(threshold * size - 1e-9), 1)):
                own = hashes[max(start, words.first[row]) : min(start + size + SHINGLE - 1, words.first[row + 1])]
                best = max(best, weighted_similarity(shingle_weights(own), weights))
            if best and best >= threshold:
                yield first + row, items.names[item], best


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in parts small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    parts = -(-items.count() // ITEMS_PER_PASS)
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Return ``doc_id, item_id, similarity`` for each benchmark item found in a document.

    Items with fewer than five words, or null, are not searched.  A null or empty text
    holds none.  Repeated rows are reported once each; other columns are ignored.
    """
    schema = "doc_id long, item_id long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            index = _Items(items)
            for batch in batches:
                rows = list(_search(batch.column(1), index, threshold))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64()),
                    ],
                    names=["doc_id", "item_id", "similarity"],
                )

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Return the rows of ``docs`` whose text holds no benchmark item; all columns stay."""
    position = docs.columns.index("text")
    for items in _passes(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            index = _Items(items)
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, _, _ in _search(batch.column(position), index, threshold)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
