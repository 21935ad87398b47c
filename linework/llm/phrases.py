"""Mining phrases whose words occur together more often than apart.

Phrases are counted by length, shortest first.  A phrase can only be frequent if the two
phrases one word shorter inside it are, so all others are left out before anything is sorted
or sent.  Each task adds its sorted phrases up in an acyclic automaton with counts, and sends
it cut into ranges of beginnings; the owner of a range joins the automata of all tasks.  The
parts of the frequent phrases are then looked up in automata of the same ranges.

A word's id is a hash of its text and language, so phrases of two languages never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.automata import PhraseCounts
from linework.llm.buffers import SpanHash, as_buffers, mix, slices
from linework.llm.exchange import part_of, partitions
from linework.session import work_dir

LONGEST = 4
#: Phrases or words that a task gathers before it adds them up.
HELD = 2_000_000
#: Share in hundredths of a phrase's occurrences that lie in a longer one which replaces it.
MOSTLY = 80
#: Ranges into which a first word is split by its second, and copies of single words for lookups.
SPLITS = 8

_BLANK, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True
_STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


class _Pieces:
    """Words of a block of texts: where they lie, their ids, and the piece each belongs to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salt: np.ndarray):
        self.data = _LOWER[data]
        stop = _STOP[data]
        inside = np.concatenate([[False], ~(stop | _BLANK[data]), [False]])
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cut = offsets[(offsets > 0) & (offsets < len(data))]
        begins[cut], ends[cut - 1] = inside[1:-1][cut], inside[1:-1][cut - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        self.piece = np.cumsum(stop)[self.start] + self.text
        self.ids = mix(SpanHash(self.data)(self.start, self.end) ^ salt[self.text])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, _Pieces]]:
    """Blocks of ``(text, salt)`` rows with the number of their first row."""
    data, offsets = as_buffers(batch.column(0))
    salt = batch.column(1).to_numpy().view(np.uint64)
    for first, last in slices(offsets):
        begin = offsets[first]
        yield first, _Pieces(data[begin : offsets[last]], offsets[first : last + 1] - begin, salt[first:last])


def _key(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase."""
    key = np.zeros(len(words[0]), np.uint64)
    for column in words:
        key = mix(key * _FACTOR + column)
    return key


def _range(words: list[np.ndarray], split: np.ndarray | None = None) -> np.ndarray:
    """Hash of a phrase's beginning: its first word and an eighth of all second ones."""
    second = words[1] >> np.uint64(61) if len(words) > 1 else split
    return mix(words[0] + second * _FACTOR)


class _Marks:
    """A bitmap of the hashes of frequent phrases; it may hold others by chance."""

    def __init__(self, frequent: DataFrame, width: int):
        place = F.shiftrightunsigned("key", 64 - width) + 1
        rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        self._shift = np.uint64(64 - width)
        self._bits = np.zeros((max(1, (1 << width) >> 15), 4096), np.uint8)
        for row in rows:
            self._bits[row.b - 1] = np.frombuffer(row.bits, np.uint8)
        self._bits = self._bits.reshape(-1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> self._shift
        return (self._bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _marks(frequent: DataFrame) -> _Marks:
    """About 16 bits for each phrase, but no more than 32 MB; then more phrases are counted in vain."""
    return _Marks(frequent, min(max(20, (16 * frequent.count()).bit_length()), 28))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``salt, word, key, n`` for each word of each task; a null word has the number of all words."""

    def summed(held: list[tuple]) -> pa.RecordBatch:
        ids, n, salt = (np.concatenate([h[k] for h in held]) for k in range(3))
        words = pa.concat_arrays([h[3] for h in held])
        order = np.argsort(ids, kind="stable")
        new = np.flatnonzero(np.append(True, ids[order][1:] != ids[order][:-1])) if len(ids) else order
        at = order[new]
        return pa.RecordBatch.from_arrays(
            [pa.array(salt[at]), words.take(pa.array(at)), pa.array(ids[at].view(np.int64)), pa.array(np.add.reduceat(n[order], new) if len(new) else n)],
            names=["salt", "word", "key", "n"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, all_words = [], 0, {}
        for batch in batches:
            salt = batch.column(1).to_numpy()
            for first, words in _blocks(batch):
                ids, at, n = np.unique(words.ids, return_index=True, return_counts=True)
                own = salt[first + words.text]
                for s, total in zip(*np.unique(own, return_counts=True)):
                    all_words[int(s)] = all_words.get(int(s), 0) + int(total)
                length = words.end[at] - words.start[at]
                ends = np.cumsum(length)
                raw = words.data[np.repeat(words.start[at] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
                offsets = np.append(0, ends).astype(np.int64)
                held.append((ids, n, own[at], pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(raw)).cast(pa.string())))
                size += len(ids)
                if size > HELD:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
        totals = [(s, None, None, n) for s, n in all_words.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*totals)) or [[]] * 4, kinds)], names=["salt", "word", "key", "n"])

    return texts.mapInArrow(count, "salt long, word string, key long, n long")


def _phrase_counts(texts: DataFrame, size: int, marks: _Marks, least: int, parts: int) -> DataFrame:
    """``words, f, key`` of all phrases of ``size`` words that occur ``least`` times."""
    arrays = "array<binary>"

    def send(counts: PhraseCounts) -> Iterator[pa.RecordBatch]:
        words = counts.phrases()
        part = part_of(_range(words), parts)
        rows = []
        for p in np.unique(part).tolist():
            own = part == p
            cut = PhraseCounts.build([c[own] for c in words], counts.weights[own])
            rows.append((p, [x.tobytes() for x in cut.labels], [x.tobytes() for x in cut.fans], cut.weights.tobytes()))
        kinds = (pa.int32(), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.binary())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["part", "labels", "fans", "weights"])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, words in _blocks(batch):
                last = len(words.ids) - size + 1
                if last < 1:
                    continue
                inner = marks(_key([words.ids[k : last + 1 + k] for k in range(size - 1)]))
                at = np.flatnonzero(inner[:-1] & inner[1:] & (words.piece[:last] == words.piece[size - 1 :]))
                held.append([words.ids[at + k] for k in range(size)])
                n += len(at)
                if n > HELD:
                    yield from send(_added(held))
                    held, n = [], 0
        if n:
            yield from send(_added(held))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [_automaton(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
        if counts:
            yield from _frequent_rows(PhraseCounts.union(counts), least)

    sent = texts.mapInArrow(shard, f"part int, labels {arrays}, fans {arrays}, weights binary")
    return sent.repartitionById(parts, F.col("part")).mapInArrow(join, "words array<long>, f long, key long")


def _added(held: list[list[np.ndarray]]) -> PhraseCounts:
    columns = [np.concatenate(c) for c in zip(*held)]
    return PhraseCounts.build(columns, np.ones(len(columns[0]), np.int64))


def _automaton(labels: list[bytes], fans: list[bytes], weights: bytes) -> PhraseCounts:
    return PhraseCounts([np.frombuffer(x, np.uint64) for x in labels], [np.frombuffer(x, np.int32) for x in fans], np.frombuffer(weights, np.int64))


def _frequent_rows(counts: PhraseCounts, least: int) -> Iterator[pa.RecordBatch]:
    keep = counts.weights >= least
    words = [c[keep] for c in counts.phrases()]
    flat = np.stack(words, axis=1).reshape(-1).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, len(words), dtype=np.int32)), pa.array(flat))
    yield pa.RecordBatch.from_arrays([lists, pa.array(counts.weights[keep]), pa.array(_key(words).view(np.int64))], names=["words", "f", "key"])


def _part_counts(phrases: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """``key, k, l, r``: counts of the first ``k`` words of each phrase and of its rest.

    Parts are sent to the owners of their ranges, which follow them through automata of the
    known counts.  Single words, which may be asked for by very many phrases, have several owners.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(1).to_numpy(zero_copy_only=False)
            lists = batch.column(0)
            size = np.asarray(lists.value_lengths())
            flat, begin = lists.flatten().to_numpy().view(np.uint64), np.cumsum(size) - size
            first, split = flat[begin], batch.column(2).to_numpy().astype(np.uint64)
            second = flat[np.minimum(begin + 1, len(flat) - 1)] >> np.uint64(61)
            owner = part_of(_range([first], np.where(size > 1, second, split)), parts)
            yield pa.RecordBatch.from_arrays([pa.array(owner), lists, pa.array(key), batch.column(3), batch.column(4)], names=["part", "words", "key", "k", "f"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, _ASKED)
        size = np.asarray(table["words"].combine_chunks().value_lengths())
        for n in np.unique(size).tolist():
            own = table.filter(pa.array(size == n))
            flat = own["words"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, n)
            asked = own["f"].is_null().to_numpy()
            words = [np.ascontiguousarray(c) for c in flat.T]
            given = [c[~asked] for c in words]
            known = PhraseCounts.build(given, own["f"].to_numpy()[~asked].astype(np.int64))
            # One task may own several copies of a word.
            known.weights //= PhraseCounts.build(given, np.ones(len(given[0]), np.int64)).weights
            found = own.filter(pa.array(asked))
            yield from found.select(["key", "k"]).append_column("f", pa.array(known.weigh([c[asked] for c in words]))).to_batches()

    size = F.size("words")
    cuts = phrases.select("key", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    halves = F.array(
        F.struct(F.slice("words", F.lit(1), F.col("k")).alias("words"), F.col("k").alias("k")),
        F.struct(F.slice("words", F.col("k") + 1, size).alias("words"), (-F.col("k")).alias("k")),
    )
    asks = cuts.select("key", F.explode(halves).alias("half")).select("half.words", "key", F.pmod("key", F.lit(SPLITS)).alias("split"), "half.k", F.lit(None).cast("long").alias("f"))
    zero = F.lit(0).cast("long")
    copies = F.explode(F.when(size == 1, F.sequence(zero, F.lit(SPLITS - 1).cast("long"))).otherwise(F.array(zero)))
    known = counts.select("words", zero.alias("key"), copies.alias("split"), F.lit(0).alias("k"), "f")
    placed = asks.unionByName(known).mapInArrow(place, "part int, words array<long>, key long, k int, f long")
    found = placed.repartitionById(parts, F.col("part")).mapInArrow(weigh, "key long, k int, f long")
    return found.groupBy("key", F.abs("k").alias("k")).agg(F.max(F.when(F.col("k") > 0, F.col("f"))).alias("l"), F.max(F.when(F.col("k") < 0, F.col("f"))).alias("r"))


_ASKED = pa.schema([("part", pa.int32()), ("words", pa.list_(pa.int64())), ("key", pa.int64()), ("k", pa.int32()), ("f", pa.int64())])


def _exact(value: Column | str, factor: int) -> Column:
    """A product that may pass 64 bits."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)") * F.lit(factor)


def mine_phrases(docs: DataFrame, least: int = 30, best: int = 2_000) -> DataFrame:
    """Return the ``best`` phrases of two to four words for each ``lang``.

    Texts are cut at ``. , ; : ! ?`` and line ends, then at blanks and tabs; A to Z are
    lower-cased.  A phrase needs ``a >= least`` occurrences.  Cut in two, its parts occur ``l``
    and ``r`` times, and its ``score`` is a million times the share that its occurrences have
    in theirs, for the cut where that is least.  A phrase is left out if it lies inside a longer
    one that has at least 80 of a hundred of its occurrences.  ``n`` is the number of all words
    of the language.  Null texts are empty and a null language is ``und``; repeated rows count
    again.  An empty table has no phrases.
    """
    spark, path, parts = docs.sparkSession, work_dir(docs.sparkSession, "phrases"), partitions(docs.sparkSession)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", F.xxhash64(lang).alias("salt"))
    langs = stored(docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt")).distinct(), "langs")
    summed = _word_counts(texts).groupBy("salt", "key").agg(F.min("word").alias("word"), F.max("word").alias("other"), F.sum("n").alias("n"))
    clash = F.when(F.col("word") != F.col("other"), F.raise_error(F.lit("two words have the same hash")).cast("string")).otherwise(F.col("word"))
    words = stored(summed.where(F.col("n") >= F.when(F.col("word").isNull(), 0).otherwise(least)).select("salt", "key", clash.alias("word"), "n"), "words")

    frequent = words.where("word is not null").select(F.array("key").alias("words"), F.col("n").alias("f"), "key")
    # The key of a single word, as of all phrases, is a hash of its ids.
    levels = [stored(frequent.mapInArrow(_with_keys, "words array<long>, f long, key long"), "1")]
    for size in range(2, LONGEST + 1):
        levels.append(stored(_phrase_counts(texts, size, _marks(levels[-1]), least, parts), str(size)))
    phrases = levels[1].unionByName(levels[2]).unionByName(levels[3])

    cuts = _part_counts(phrases, phrases.unionByName(levels[0]), parts)
    score = F.call_function("div", _exact("f", 2_000_000), (F.col("l") + F.col("r")).cast("decimal(20,0)")).cast("long")
    scored = phrases.join(cuts, "key").select("key", "words", "f", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    scored = scored.groupBy("key").agg(F.first("words").alias("words"), F.first("f").alias("f"), F.min("cut").alias("cut"))

    # The most frequent longer phrase around each phrase decides.
    longer = phrases.where(F.size("words") > 2).select("f", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    longer = longer.select("f", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    longer = longer.groupBy(F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("f").alias("around"))
    alone = scored.join(longer, "words", "left").where(F.col("around").isNull() | (_exact("around", 100) < _exact("f", MOSTLY)))

    first_word = words.select(F.col("key").alias("first"), "salt")
    ranked = alone.withColumn("first", F.col("words")[0]).join(first_word, "first")
    order = [F.col("cut.score").desc(), F.col("f").desc()]
    # Texts are fetched for the best and all that tie with the last of them.
    ranked = stored(ranked.withColumn("rank", F.rank().over(Window.partitionBy("salt").orderBy(*order))).where(F.col("rank") <= best), "best")
    spelled = ranked.select("key", F.posexplode("words").alias("at", "id")).join(words.select(F.col("key").alias("id"), "word"), "id")
    spelled = spelled.groupBy("key").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("salt").orderBy(*order, F.col("phrase").asc()))
    totals = words.where("word is null").select("salt", "n")
    return ranked.drop("rank").join(spelled, "key").withColumn("rank", rank).where(F.col("rank") <= best).join(totals, "salt").join(langs, "salt").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(2, "key", pa.array(_key([batch.column(2).to_numpy().view(np.uint64)]).view(np.int64)))
