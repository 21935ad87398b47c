"""Near-duplicate groups: MinHash bands propose links, the full shingle sets confirm them.

1. Documents with equal shingle sets form one class; only classes are compared.
2. Each class has many universal-hash minima, cut into bands.  Classes that agree on
   a band meet in a bucket.
3. Every class is checked against one centre: the class of its buckets that meets most
   others, which is the least edited text of a group.  A group of thousands of near
   copies so takes one check per member, not one per pair.
4. Classes of a bucket that are still apart are compared by all their minima, in blocks
   of bounded size, and the close ones are checked, so no proposed link is left out.
5. Large-star and small-star steps turn confirmed links into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.buffers import mix
from linework.llm.components import connected_components
from linework.llm.exchange import partitions
from linework.llm.runs import runs
from linework.llm.shingles import shingle_sets
from linework.session import work_dir

#: 32 bands of 4 minima: a pair with similarity 0.75 shares none in 5 of a million cases.
BANDS, ROWS = 32, 4
#: Minima kept to estimate similarity; the bands use the first of them.
MINIMA = 256
#: Pairs whose minima agree on less than this share are not compared in full; a pair with
#: similarity 0.75 is over four and a half standard deviations away.
SKETCH_FLOOR = 0.625
#: Members of one bucket compared in one block.
BLOCK_ROWS = 1_024

_random = np.random.default_rng(1999)
_FACTOR, _SHIFT = _random.integers(1, 2**63, (2, MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Minima of each set under each universal hash, one row per set; no set is empty."""
    out = np.empty((len(offsets) - 1, MINIMA), np.uint32)
    low = hashes >> np.uint64(32)
    for k in range(MINIMA):
        value = ((low * _FACTOR[k] + _SHIFT[k]) >> np.uint64(32)).astype(np.uint32)
        out[:, k] = np.minimum.reduceat(value, offsets[:-1])
    return out


def _fingerprint(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit value per set, equal for equal sets."""
    sums = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), offsets[:-1])
    return mix(sums + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for hashes, offsets in shingle_sets(batch.column(1)):
            n = np.diff(offsets)
            full = np.flatnonzero(n)
            vertex = np.zeros(len(n), np.int64)
            bands, sketch = [None] * len(n), [None] * len(n)
            if len(full):
                starts = np.append(offsets[full], offsets[-1])
                vertex[full] = _fingerprint(hashes, starts)
                least = minima(hashes, starts)
                key = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    key = mix(key + least[:, k : BANDS * ROWS : ROWS])
                for i, b, s in zip(full.tolist(), key.view(np.int64), least.astype(np.uint8)):
                    bands[i], sketch[i] = b, s.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, len(n)), batch.column(2).slice(at, len(n)), pa.array(n, pa.int64()), pa.array(vertex, mask=n == 0),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary()),
                ],
                names=["doc_id", "text_key", "n_shingles", "vertex", "bands", "sketch"],
            )
            at += len(n)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the wanted classes, as bytes."""
    for batch in batches:
        at, wanted = 0, batch.column(2).to_numpy(zero_copy_only=False)
        for hashes, offsets in shingle_sets(batch.column(1)):
            n = len(offsets) - 1
            full = np.flatnonzero(np.diff(offsets))
            if len(full):
                found = _fingerprint(hashes, np.append(offsets[full], offsets[-1]))
                full, found = full[found == wanted[at + full]], found[found == wanted[at + full]]
                sets = [hashes[offsets[i] : offsets[i + 1]].tobytes() for i in full]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sets, pa.large_binary()).cast(pa.binary())], names=["vertex", "shingles"])
            at += n


def _confirm(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, left, right = [], batch.column(2), batch.column(3)
            for i in range(len(batch)):
                a, b = (np.frombuffer(c[i].as_buffer(), np.uint64) for c in (left, right))
                both = np.concatenate([a, b])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _grouped(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Return ``doc_id, text_key, n_shingles, component`` for each row; no words, no component."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text", _text_key())

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    schema = "doc_id long, text_key long, n_shingles long, vertex long, bands array<long>, sketch binary"
    sketches = stored(docs.mapInArrow(_sketch, schema), "sketches")
    classes = sketches.where("vertex is not null").dropDuplicates(["vertex"])
    members = classes.select("vertex", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(members.join(shared, "bucket"), "buckets")
    meets = buckets.groupBy("vertex").agg(F.sum("n").alias("meets"))
    rank = F.struct("meets", "vertex")
    centres = buckets.join(meets, "vertex").groupBy("bucket").agg(F.max(rank).alias("centre"))

    wanted = buckets.select("vertex").distinct().join(classes.select("vertex", "doc_id", "n_shingles", "sketch"), "vertex")
    wanted = stored(wanted, "wanted")
    texts = docs.join(wanted.select(F.col("doc_id"), "vertex"), docs["doc_id"].eqNullSafe(wanted["doc_id"])).select(docs["doc_id"], "text", "vertex")
    sets = stored(texts.mapInArrow(_sets, "vertex long, shingles binary").dropDuplicates(["vertex"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs ``(a, b)`` that pass the comparison of minima and then that of full sets."""
        for side in ("a", "b"):
            own = wanted.select(F.col("vertex").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
            pairs = pairs.join(own, side)
        near = F.expr("100 * least(n_a, n_b)") >= percent * F.greatest("n_a", "n_b")
        pairs = pairs.where(near).mapInArrow(_agree, "a long, b long")
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("vertex").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        return pairs.select("a", "b", "set_a", "set_b").mapInArrow(_confirm(percent), "a long, b long")

    first = buckets.join(centres, "bucket").groupBy("vertex").agg(F.max("centre").alias("centre"))
    first = first.select(F.col("vertex").alias("a"), F.col("centre.vertex").alias("b")).where("a != b")
    links = stored(confirmed(first), "links")
    found = connected_components(links)

    part = F.coalesce("component", "vertex").alias("part")
    placed = buckets.join(found, "vertex", "left").select("bucket", "vertex", part)
    apart = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n")).where("low < high")
    placed = stored(placed.join(apart.select("bucket", "n"), "bucket"), "apart")
    found = connected_components(links.unionByName(stored(confirmed(_apart(placed, classes)), "more_links")))

    joined = sketches.select("doc_id", "text_key", "n_shingles", "vertex").join(found, "vertex", "left")
    return stored(joined.withColumn("component", F.coalesce("component", "vertex")).drop("vertex"), "joined")


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths.  ``component_id`` is the smallest ``doc_id`` of
    the component and ``kept`` marks the document with that id.  Texts without words
    and nulls stay alone.  Repeated rows are one class and get equal results; a row
    without ``doc_id`` takes part, and is kept only if its whole component has none.
    """
    joined = _grouped(docs, percent)
    least = joined.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return joined.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Return one row of ``docs`` for each group of near duplicates, with all its columns.

    The row with the smallest ``doc_id`` stays.  Different texts under one ``doc_id`` are
    different documents.  Texts without words stay, once for each ``doc_id``; rows without an
    id stay.
    """
    rows = _grouped(docs, percent).where("doc_id is not null")
    least = rows.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("least"))
    kept = least.select("least.*").unionByName(rows.where("component is null").select("doc_id", "text_key")).distinct()
    kept = kept.withColumnsRenamed({"doc_id": "_kept_id", "text_key": "_kept_key"})
    key = F.xxhash64(docs["text"])
    single = docs.withColumn("_key", key).join(kept, (F.col("doc_id") == F.col("_kept_id")) & (F.col("_key") == F.col("_kept_key")), "left_semi")
    return single.dropDuplicates(["doc_id", "_key"]).drop("_key").unionByName(docs.where("doc_id is null")).select(docs.columns)


def _apart(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of one bucket that lie in different parts and may be similar.

    A bucket is dealt into blocks of about ``BLOCK_ROWS`` members, and each task sees two
    blocks.  A pair that shares several buckets is reported from the first alone.
    """
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    dealt = placed.withColumn("blocks", blocks).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "vertex", "part")
    dealt = dealt.join(classes.select("vertex", "bands", "sketch"), "vertex").select("bucket", "low", "high", "own", "vertex", "part", "bands", "sketch")
    # A fixed number of tasks: few bytes can mean many comparisons, which sizes do not show.
    return dealt.repartition(partitions(placed.sparkSession), "bucket", "low", "high").sortWithinPartitions("bucket", "low", "high").mapInArrow(_compare, "a long, b long")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in runs(batches, 3):
        bucket, low, high = (group[k][0].as_py() for k in range(3))
        own, vertex, part = (group[k].to_numpy() for k in (3, 4, 5))
        bands = group[6].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        sketch = np.frombuffer(b"".join(group[7].to_pylist()), np.uint8).reshape(-1, MINIMA)
        found = []
        for i in range(len(vertex) - 1):
            rest = np.flatnonzero((part[i + 1 :] != part[i]) & ((low == high) | (own[i + 1 :] != own[i]))) + i + 1
            rest = rest[(sketch[rest] == sketch[i]).mean(axis=1) >= SKETCH_FLOOR]
            same = bands[rest] == bands[i]
            rest = rest[bands[i][same.argmax(axis=1)] == bucket]
            found += [(vertex[i], vertex[j]) for j in rest]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose minima agree often enough to be worth a full comparison."""
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, MINIMA) for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= SKETCH_FLOOR))
