"""Removing long byte strings that occur more than once in a corpus.

Every 400-byte window has an anchor: its 32-byte string with the least hash.  It also holds
the 184 bytes before the anchor or the 184 bytes after it; anchor and longer side are its
core.  Equal windows have equal cores, so neighbouring windows with the same core travel
together as one piece, and only pieces whose core occurs again are compared at all.  The
partition that owns a core orders the suffixes of its distinct pieces column by column;
neighbours with a long common prefix hold the repeats.  Identical pieces enter that order once.

A core that very many texts share would bring all their pieces to one task.  The windows
around such a core are dealt out one by one instead, each by the hash of all its bytes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.buffers import SpanHash, as_buffers, slices
from linework.llm.exchange import PACKED, SENT, among, answer, found_keys, gathered, owner_key, pack, part_of, partitions, send
from linework.llm.suffixes import common_prefixes
from linework.session import work_dir

WINDOW = 400
GRAM = 32
#: Bytes on one side of the anchor that belong to the core.
SIDE = (WINDOW - GRAM) // 2
BLOCK_BYTES = 2 << 20
#: Bytes that make one symbol of the suffix order, and the whole symbols of any window.
SYMBOL = 8
COMMON = (WINDOW - SYMBOL + 1) // SYMBOL
#: Bytes of distinct pieces ordered at once; the pieces of one core stay together.
COLLECTION_BYTES = 1 << 20
#: Pieces of one core that are still compared together; they have at most ``COLLECTION_BYTES``.
CROWD = COLLECTION_BYTES // (WINDOW + SIDE)
#: The lowest bit of a core's hash tells whether it has more pieces than that.
CROWDED = np.uint64(1)


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbouring values."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets, text, start, end, core, shift)`` for blocks of texts.

    A piece ``data[start:end]`` covers neighbouring windows of one text with one core, whose
    anchor lies ``shift`` bytes after a whole number of symbols.
    """
    data, offsets = as_buffers(texts)
    for first, last in slices(offsets, BLOCK_BYTES):
        block, border = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        empty = np.empty(0, np.int64)
        if len(block) < WINDOW:
            yield first, last, block, border, empty, empty, empty, np.empty(0, np.uint64), empty
            continue
        at = np.arange(len(block) - GRAM + 1)
        spans = SpanHash(block)
        grams = spans(at, at + GRAM)
        bits = np.uint64(max(int(len(block)).bit_length(), 1))
        place = (grams >> bits << bits) | at.astype(np.uint64)
        least = (_sliding_least(place, WINDOW - GRAM + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        window = np.arange(len(least))
        text = np.searchsorted(border, window, side="right") - 1
        whole = window + WINDOW <= border[text + 1]
        window, least, text = window[whole], least[whole], text[whole]
        begins = np.ones(len(window), bool)
        late = least - window >= SIDE
        begins[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (late[1:] != late[:-1])
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(window)) - 1 if len(starts) else starts
        anchor, late = least[starts], late[starts]
        core = spans(anchor - SIDE * late, anchor + GRAM + SIDE * ~late) & ~CROWDED
        yield first, last, block, border, text[starts], window[starts], window[stops] + WINDOW, core, (anchor - window[starts]) % SYMBOL


def _repeated(group: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return np.bincount(group)[group] > 1 if len(group) else np.empty(0, bool)


def _crowded(group: np.ndarray) -> np.ndarray:
    return (np.bincount(group)[group] > CROWD) * CROWDED if len(group) else np.empty(0, np.uint64)


def _single_windows(block: np.ndarray, owner: np.ndarray, begin: np.ndarray, start: np.ndarray, end: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pack each window of the pieces ``block[start:end]`` by its hash; texts start at ``begin``."""
    count = end - start - WINDOW + 1
    piece = np.repeat(np.arange(len(start)), count)
    at = np.arange(len(piece)) - (np.cumsum(count) - count - start)[piece]
    keys = SpanHash(block)(at, at + WINDOW)
    part = part_of(keys, parts)
    order = np.argsort(part, kind="stable")
    table = np.stack([keys.view(np.int64), owner[piece], at - begin[piece]])[:, order]
    cut = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(cut))
    none = np.zeros(len(used), np.int64)
    return _routed(used, none, none, none, none - 1, [table[:, cut[p] : cut[p + 1]].tobytes() for p in used.tolist()])


def _routed(part: np.ndarray, core: np.ndarray, owner: np.ndarray, start: np.ndarray, shift: np.ndarray, piece: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(part.astype(np.int32)), pa.array(core.view(np.int64)), pa.array(owner), pa.array(start), pa.array(shift), pa.array(piece, pa.binary())],
        names=["part", "core", "owner", "start", "shift", "piece"],
    )


def _shared_windows(pieces: list[bytes], shifts: list[int]) -> dict[int, np.ndarray]:
    """For each piece, where windows start that another piece has as well.

    Equal windows lie alike around their anchor.  So ``SYMBOL`` bytes make one symbol, cut
    from ``shifts`` on in step with the anchor, and equal windows have ``COMMON`` symbols in
    common.  The few bytes at both ends decide between the windows around such a match.
    """
    strings = [np.frombuffer(p, np.uint64, (len(p) - s) // SYMBOL, s) for p, s in zip(pieces, shifts)]
    who, length, common = common_prefixes(strings)
    twin = common >= COMMON
    twin[:-1] |= twin[1:].copy()
    who, length = who[twin], length[twin]
    size, symbols, shift = np.array([len(p) for p in pieces]), np.array([len(s) for s in strings]), np.array(shifts)
    start = (shift[who] + SYMBOL * (symbols[who] - length))[:, None] - np.arange(SYMBOL)
    piece = np.repeat(who, SYMBOL)
    start = start.ravel()
    fits = (start >= 0) & (start + WINDOW <= size[piece])
    piece, start = piece[fits], start[fits]
    at = (np.cumsum(size) - size)[piece] + start
    keys = SpanHash(np.frombuffer(b"".join(pieces), np.uint8))(at, at + WINDOW)
    _, same, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count[same] > 1
    piece, start = piece[again], start[again]
    order = np.lexsort((start, piece))
    piece, start = piece[order], start[order]
    cut = np.flatnonzero(np.diff(piece)) + 1
    return {int(piece[a]): own for a, own in zip([0, *cut.tolist()], np.split(start, cut))} if len(piece) else {}


def _spans(starts: np.ndarray) -> np.ndarray:
    """Byte spans covered by windows at ascending ``starts``, as rows of begin and end."""
    cut = np.flatnonzero(np.diff(starts) > WINDOW)
    return np.column_stack([starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + WINDOW])


def _compare(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Find the repeated spans of all pieces of one partition and pack them for their texts.

    A negative shift marks packed single windows.
    """
    places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    cores: dict[int, dict[bytes, int]] = defaultdict(dict)
    single = [np.empty((3, 0), np.int64)]
    for batch in batches:
        for core, owner, start, shift, piece in zip(*(batch.column(k).to_pylist() for k in range(1, 6))):
            if shift < 0:
                single.append(np.frombuffer(piece, np.int64).reshape(3, -1))
            else:
                places[piece].append((owner, start))
                cores[core][piece] = shift
    spans = {piece: np.array([[0, len(piece)]]) for piece, at in places.items() if len(at) > 1}

    def order(collection: list[tuple[bytes, int]]) -> None:
        pieces, shifts = zip(*collection)
        for piece, starts in _shared_windows(pieces, shifts).items():
            spans.setdefault(pieces[piece], _spans(starts))

    collection: list[tuple[bytes, int]] = []
    held = 0
    for group in cores.values():
        if len(group) > 1:
            collection += group.items()
            held += sum(map(len, group))
            if held >= COLLECTION_BYTES:
                order(collection)
                collection, held = [], 0
    if collection:
        order(collection)

    keys, owner, start = np.concatenate(single, axis=1)
    single.clear()
    by_key = np.argsort(keys, kind="stable")
    keys, again = keys[by_key], np.zeros(len(keys), bool)
    again[1:] = keys[1:] == keys[:-1]
    again[:-1] |= again[1:].copy()
    again = by_key[again]
    owners, found = [np.repeat(owner[again], 2)], [start[again, None] + np.array([0, WINDOW])]
    for piece, own in spans.items():
        at = np.array(places[piece], np.int64)
        found.append((own[None] + at[:, 1, None, None]).reshape(-1, 2))
        owners.append(np.repeat(at[:, 0], 2 * len(own)))
    yield pack(np.concatenate(owners), np.concatenate(found).ravel(), parts)


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_bytes, n_removed, n_spans, kept`` and ``kept_sha256`` for each row of ``docs``.

    Removed is each byte of a 400-byte string that starts anywhere else in the corpus too,
    in the same text or another; all copies go.  ``kept`` has the remaining UTF-8 bytes, which
    may start or end inside a character.  Shorter, empty and null texts lose nothing.  Repeated
    rows are copies of each other.
    """
    spark = docs.sparkSession
    path, parts = work_dir(spark, "repeats"), partitions(spark)
    rows = docs.select("doc_id", "text", owner_key())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column(0).to_numpy()
            for first, last, _, _, text, _, _, core, _ in _pieces(batch.column(1)):
                yield from send(owners[first:last], owners[first:last], text, core, parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column(0).to_numpy()
            for first, last, block, border, text, start, end, core, shift in _pieces(batch.column(1)):
                edge = np.searchsorted(text, np.arange(last - first + 1))
                again, crowded = np.zeros(len(text), bool), np.zeros(len(text), bool)
                for i in range(last - first):
                    own, found = slice(edge[i], edge[i + 1]), found_keys(batch.column(2)[first + i])
                    again[own], crowded[own] = among(core[own], found), among(core[own] | CROWDED, found)
                owner, begin = owners[first:last][text], border[text]
                if crowded.any():
                    yield _single_windows(block, *(x[crowded] for x in (owner, begin, start, end)), parts)
                owner, begin, start, end, core, shift = (x[again] for x in (owner, begin, start, end, core, shift))
                raw = block.tobytes()
                yield _routed(part_of(core, parts), core, owner, start - begin, shift, [raw[a:b] for a, b in zip(start.tolist(), end.tolist())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_buffers(batch.column(1))
            sizes, removed, runs, kept = np.diff(offsets), [], [], []
            for i, found in enumerate(batch.column(2).to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                spans = np.frombuffer(found or b"", np.int64).reshape(-1, 2)
                edge = np.zeros(len(text) + 1, np.int32)
                np.add.at(edge, spans[:, 0], 1)
                np.add.at(edge, spans[:, 1], -1)
                gone = np.cumsum(edge)[:-1] > 0
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
                kept.append(text[~gone].tobytes())
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                    pa.array(kept, pa.binary()), pa.array(digests, pa.string()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    cores = stored(answer(rows.select("owner", "text").mapInArrow(ask, SENT), parts, _repeated, _crowded), "cores")
    near = rows.join(gathered(cores, parts), "owner").select("owner", "text", "found")
    pieces = near.mapInArrow(cut, "part int, core long, owner long, start long, shift long, piece binary")
    spans = stored(pieces.repartitionById(parts, F.col("part")).mapInArrow(partial(_compare, parts=parts), PACKED), "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(gathered(spans, parts), "owner", "left").select("doc_id", "text", "found").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
