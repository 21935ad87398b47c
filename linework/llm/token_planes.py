"""Token ids on disk as compressed byte planes with a chunk index.

Ids are cut into fixed-size blocks.  Each block is transposed, so that all lowest
bytes lie together, then all second bytes, and so on; every plane is compressed
alone with zstandard.  The high planes of a 50,000-word vocabulary are constant
and vanish.  A chunk is one Parquet row: whole documents, their lengths, the
planes and the end offset of each plane.  Parquet's committer makes the files
safe against lost and repeated tasks on any file system Spark can write to.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.encoding import encode_texts

BLOCK_IDS = 65_536
#: A chunk is closed once it holds this many ids; its last document stays whole.
CHUNK_IDS = 16 * BLOCK_IDS

CHUNK_SCHEMA = (
    "shard int, chunk int, start long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
    "plane_ends array<long>, planes binary"
)


def pack_planes(ids: np.ndarray, level: int = 3) -> tuple[bytes, list[int]]:
    """Compress ``ids`` block by block; returns the planes and where each ends."""
    packer = zstandard.ZstdCompressor(level=level)
    parts, ends, at = [], [], 0
    for begin in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[begin : begin + BLOCK_IDS], "<u4")
        for plane in block.view(np.uint8).reshape(-1, 4).T:
            parts.append(packer.compress(plane.tobytes()))
            at += len(parts[-1])
            ends.append(at)
    return b"".join(parts), ends


def unpack_planes(planes: bytes, ends: list[int]) -> np.ndarray:
    """Invert :func:`pack_planes`."""
    unpacker = zstandard.ZstdDecompressor()
    starts = [0, *ends[:-1]]
    rows = [np.frombuffer(unpacker.decompress(planes[a:b]), np.uint8) for a, b in zip(starts, ends)]
    blocks = [np.stack(rows[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(rows), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint32)


def write_token_planes(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode ``text`` of every row and store the ids at ``path`` in ``doc_id`` order.

    ``end_id`` follows each document; a null text is empty.  Rows with the same
    ``doc_id`` are kept side by side, ordered by text.  Other columns are ignored.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, start = TaskContext.get().partitionId(), 0, 0
        names, parts, held = [], [], 0

        def close() -> pa.RecordBatch:
            planes, ends = pack_planes(np.concatenate(parts))
            row = {
                "shard": shard, "chunk": chunk, "start": start, "n_ids": held, "doc_ids": list(names),
                "doc_tokens": [len(p) for p in parts], "plane_ends": ends, "planes": planes,
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1), vocabulary, end_id)):
                names.append(name)
                parts.append(ids)
                held += len(ids)
                if held >= CHUNK_IDS:
                    yield close()
                    chunk, start = chunk + 1, start + held
                    names, parts, held = [], [], 0
        if parts:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


_ARROW = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("plane_ends", pa.list_(pa.int64())), ("planes", pa.binary()),
])


def _read(spark: SparkSession, path: str, column: str, kind: str, values: Callable[[np.ndarray], object], arrow: pa.DataType) -> DataFrame:
    """One row per stored document with ``column`` made from its ids.

    ``start`` counts all ids before the document.  The totals joined for it are
    one row per written file, so they are small enough to broadcast.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_planes(row["planes"], row["plane_ends"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.full(len(ends), row["shard"], np.int32)),
                        pa.array(starts + row["start"]),
                        pa.array(row["doc_tokens"], pa.int64()),
                        pa.array([values(ids[a:b]) for a, b in zip(starts, ends)], arrow),
                    ],
                    names=["doc_id", "shard", "start", "n_tokens", column],
                )

    stored = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    totals = stored.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    read = stored.mapInArrow(documents, f"doc_id long, shard int, start long, n_tokens long, {column} {kind}")
    return read.join(F.broadcast(base), "shard").select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", column
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` of every stored document."""
    return _read(spark, path, "ids", "array<long>", lambda ids: ids, pa.list_(pa.int64()))


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` of every stored document."""
    return _read(spark, path, "ids_crc32", "long", lambda ids: zlib.crc32(ids.tobytes()), pa.int64())
