"""Toxicity scores learnt by weak supervision.

Lexicon voters (whole words) and pattern voters (word beginnings) are mined from
labelled documents.  A generative label model then estimates by expectation
maximisation how often each voter fires on toxic and on clean text, and how voters
repeat each other.  Its posterior, not the raw label, trains a sparse linear classifier
over hashed words and word beginnings, which scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.buffers import SpanHash, as_buffers, slices

#: Toxic and clean documents used for learning, at most.  Everything is scored.
TOXIC_ROWS, CLEAN_ROWS = 1_500, 3_500
#: Bits of a hashed word or word beginning; few enough to join a text number in 63 bits.
BUCKET_BITS = 44
#: Lengths in bytes of word beginnings; whole words come on top.
BEGINNINGS = (4, 5, 6)
MAX_VOTERS = 128
#: Log-likelihood ratio below which a word part may mark toxic texts by chance.
LEAST_EVIDENCE = 9
#: Share of a voter's documents that must be toxic.
LEAST_PRECISION = 0.8
MAX_FEATURES = 2_000
#: Documents returned at once by a filtering task.
RETURNED_ROWS = 1_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _features(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(texts, text, bucket)`` per block: one entry for each feature of each word."""
    data, offsets = as_buffers(texts)
    for first, last in slices(offsets):
        block = _LOWER[data[offsets[first] : offsets[last]]]
        border = offsets[first : last + 1] - offsets[first]
        letter = np.append(_LETTER[block], False)
        begins = letter.copy()
        begins[1:] &= ~letter[:-1]
        cut = border[:-1]
        begins[cut] = letter[cut]
        start = np.flatnonzero(begins)
        stops = ~letter
        stops[border] = True
        stop = np.flatnonzero(stops)
        end = stop[np.searchsorted(stop, start, side="right")] if len(start) else start
        text = np.searchsorted(border, start, side="right") - 1
        span = SpanHash(block)
        shift = np.uint64(64 - BUCKET_BITS)
        parts, owners = [span(start, end) >> shift], [text]
        for size in BEGINNINGS:
            long = end - start > size
            parts.append((span(start[long], start[long] + size) + np.uint64(size << 40)) >> shift)
            owners.append(text[long])
        yield last - first, np.concatenate(owners), np.concatenate(parts).astype(np.int64)


def label_posterior(votes: np.ndarray, start: np.ndarray, rate: float, steps: int = 10) -> np.ndarray:
    """Posterior of the hidden label under a generative model of binary voters.

    ``votes`` (documents x voters) says who fires, the others abstain; ``start`` is a first guess of the
    label and ``rate`` its share.  Voters that fire together beyond what the label
    explains share one weight, so repeating one signal does not add evidence.  That
    no voter fires at all is a vote too.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(np.float64)
    belief = start.astype(np.float64)
    for _ in range(steps):
        fires = np.stack([((1 - belief) @ votes + 0.5) / ((1 - belief).sum() + 1), (belief @ votes + 0.5) / (belief.sum() + 1)])
        rest = votes - np.outer(belief, fires[1]) - np.outer(1 - belief, fires[0])
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1) ** 2
        share = votes / np.maximum(votes @ together, 1)
        odds = np.log(rate / (1 - rate)) + share @ np.log(fires[1] / fires[0])
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _evidence(bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int) -> np.ndarray:
    """Log-likelihood ratio that a feature is more frequent in toxic documents; 0 if it is not."""

    def fit(k: np.ndarray, n: int, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return k * np.log(share) + (n - k) * np.log(1 - share)

    apart = fit(bad, n_bad, bad / n_bad) + fit(good, n_good, good / max(n_good, 1))
    same = (bad + good) / (n_bad + n_good)
    return np.where(bad * n_good > good * n_bad, apart - fit(bad, n_bad, same) - fit(good, n_good, same), 0)


def learn(sets: list[np.ndarray], toxic: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on the feature sets of labelled documents; returns buckets, weights and bias."""
    n = len(sets)
    rate = min(max(rate, 1e-3), 0.5)
    if n == 0 or not toxic.any():
        return np.empty(0, np.int64), np.empty(0), float(np.log(rate / (1 - rate)))
    rows = np.repeat(np.arange(n), [len(s) for s in sets])
    known, column = np.unique(np.concatenate(sets), return_inverse=True)
    hits, bad = np.bincount(column), np.bincount(column, weights=toxic[rows].astype(float))
    strong = _evidence(bad, hits - bad, toxic.sum(), (~toxic).sum())
    right = bad / toxic.sum() * rate
    wrong = (hits - bad) / max((~toxic).sum(), 1) * (1 - rate)
    strong[right < LEAST_PRECISION * (right + wrong)] = 0
    chosen = np.argsort(-strong, kind="stable")[:MAX_FEATURES]
    chosen = chosen[strong[chosen] > LEAST_EVIDENCE]
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    held = place[column] >= 0
    rows, column = rows[held], place[column[held]]
    voters = column < MAX_VOTERS
    votes = np.zeros((n, min(len(chosen), MAX_VOTERS)), bool)
    votes[rows[voters], column[voters]] = True
    target = label_posterior(votes, toxic, rate) if votes.shape[1] else toxic.astype(float)
    importance = np.where(toxic, rate / toxic.mean(), (1 - rate) / max(1 - toxic.mean(), 1e-9))
    weights, bias = np.zeros(len(chosen)), float(np.log(rate / (1 - rate)))
    square = np.full(len(chosen), 1e-8)
    for _ in range(300):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[column], minlength=n) + bias, -30, 30)))
        slope = importance * (score - target)
        step = np.bincount(column, slope[rows], minlength=len(chosen)) + 1e-3 * weights
        square += step**2
        weights = np.maximum(weights - 0.5 * step / np.sqrt(square), 0)
        bias -= np.clip(slope.sum() / (importance * score * (1 - score) + 1e-9).sum(), -0.5, 0.5)
    used = np.sort(chosen[weights > 0])
    weight_of = np.zeros(len(known))
    weight_of[chosen] = weights
    return known[used], weight_of[used], bias


def _sets(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for n, text, feature in _features(texts):
        pairs = np.unique(text << BUCKET_BITS | feature)
        cut = np.searchsorted(pairs >> BUCKET_BITS, np.arange(n + 1))
        pairs &= (1 << BUCKET_BITS) - 1
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
            yield pairs[a:b]


def _scores(texts: pa.Array | pa.ChunkedArray, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    known, weights, bias = model
    low = (1 << 20) - 1
    maybe = np.zeros(low + 1, bool)
    maybe[known & low] = True
    parts = [np.empty(0)]
    for n, text, feature in _features(texts):
        hit = np.flatnonzero(maybe[feature & low])
        place = np.searchsorted(known, feature[hit])
        same = place < len(known)
        same[same] = known[place[same]] == feature[hit][same]
        pairs = np.unique(text[hit][same] << 32 | place[same])
        sums = np.bincount(pairs >> 32, weights[pairs & 0xFFFFFFFF], minlength=n)
        parts.append(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))
    return np.concatenate(parts)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null for unknown).  The sample is
    bounded, so it may be broadcast and its features collected.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    rate = usable.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id"), F.col("doc_id")
    parts = [usable.where(F.col("toxic") == k).orderBy(*order).limit(n) for k, n in ((1, TOXIC_ROWS), (0, CLEAN_ROWS))]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in _sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["toxic", "features"])

    sample = docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    rows = sample.mapInArrow(features, "toxic int, features binary").toArrow()
    sets = [np.frombuffer(x.as_buffer(), np.int64) for x in rows["features"]]
    return learn(sets, rows["toxic"].to_numpy() == 1, rate)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` for every row of ``docs``.

    The score (0 to 1) depends on the text alone.  Empty and null texts get the base
    score of texts without any sign of toxicity.  Repeated rows get equal scores.
    """
    model = fit(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(_scores(batch.column(2), model))], names=["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all their columns."""
    model, position = fit(docs, labels), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Small pieces, so that no second copy of all texts of a batch is held.
            for some in (batch.slice(at, RETURNED_ROWS) for at in range(0, len(batch), RETURNED_ROWS)):
                yield some.filter(pa.array(_scores(some.column(position), model) < threshold))

    return docs.mapInArrow(clean, docs.schema)
