"""Fast bulk encoding with the ``tokenizers`` library.

Natural text repeats its words, and both supported vocabularies cut texts at
white space and punctuation before merging.  Each distinct word is therefore encoded once per
worker and looked up afterwards; the ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from linework.llm.buffers import as_buffers, slices

#: Words remembered by one worker; beyond that it keeps only those it needs now, which bounds memory.
REMEMBERED_WORDS = 200_000

#: Text encoded at once; a word that repeats in it is looked up once.
ENCODED_BYTES = 4 << 20

#: Byte values of the white space at which texts are cut: blank and line feed.
_CUT = np.zeros(256, bool)
_CUT[[0x20, 0x0A]] = True
#: Both vocabularies also cut between a letter and one of these, so ``word,`` is kept as two parts.
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[*b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~\\']] = True
#: White space of one byte; the second of two bytes (after 0xC2); all others have three.
_SPACE1 = np.zeros(256, bool)
_SPACE1[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
_SPACE2 = np.array([0x85, 0xA0], np.uint8)
_SPACE3 = np.array([0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def _after_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position is white space."""
    a, b, c = (data[np.maximum(at - k, 0)].astype(np.int64) for k in (1, 2, 3))
    three = ((c & 0x0F) << 12) | ((b & 0x3F) << 6) | (a & 0x3F)
    return _SPACE1[a] | ((b == 0xC2) & np.isin(a, _SPACE2)) | ((c >= 0xE0) & (b >= 0x80) & (a >= 0x80) & np.isin(three, _SPACE3))


@lru_cache(maxsize=4)
def _encoder(path: str) -> "WordEncoder":
    return WordEncoder(path)


def encode_texts(texts: pa.Array | pa.ChunkedArray, vocabulary: str, end_id: int) -> Iterator[np.ndarray]:
    """Yield each text's ids with ``end_id`` appended; a null text is empty."""
    data, offsets = as_buffers(texts)
    end = np.array([end_id], np.uint32)
    for first, last in slices(offsets, ENCODED_BYTES):
        begin = offsets[first]
        ids, cut = encoder(vocabulary).encode(data[begin : offsets[last]], offsets[first : last + 1] - begin)
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
            yield np.concatenate([ids[a:b], end])


def encoder(path: str) -> "WordEncoder":
    """The worker's encoder for a vocabulary file, loaded once."""
    return _encoder(path)


class WordEncoder:
    """Encodes batches of texts to token ids, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[bytes, int] = {}
        self._forget()

    def _forget(self) -> None:
        self._known.clear()
        self._ids = np.empty(1 << 20, np.uint32)
        self._used = 0
        self._at = np.zeros(1 << 16, np.int64)
        self._len = np.zeros(1 << 16, np.int64)

    def _keep(self, words: list[bytes]) -> None:
        """Forget all words but these."""
        at = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        size, start = self._len[at], self._at[at]
        cut = np.append(0, np.cumsum(size))
        ids = self._ids[np.repeat(start - cut[:-1], size) + np.arange(cut[-1])]
        self._forget()
        self._store(words, ids, cut)

    def _store(self, words: list[bytes], ids: np.ndarray, cut: np.ndarray) -> None:
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        self._ids[self._used : self._used + len(ids)] = ids
        n = len(self._known)
        while n + len(words) > len(self._at):
            self._at = np.concatenate([self._at, np.zeros_like(self._at)])
            self._len = np.concatenate([self._len, np.zeros_like(self._len)])
        self._at[n : n + len(words)] = self._used + cut[:-1]
        self._len[n : n + len(words)] = np.diff(cut)
        self._known.update(zip(words, range(n, n + len(words))))
        self._used += len(ids)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words and store their ids.

        Words that begin with a blank and end without one keep their borders
        when joined, so many are encoded in one call; the others go alone.
        """
        joined, alone = [], []
        for word in words:
            text = word.decode("utf-8")
            (joined if text[0] in " \n" and not text[-1].isspace() else alone).append((word, text))
        for begin in range(0, len(joined), 256):
            part = joined[begin : begin + 256]
            encoded = self._tokenizer.encode("".join(t for _, t in part), add_special_tokens=False)
            starts = np.array([a for a, _ in encoded.offsets], np.int64)
            border = np.cumsum([0] + [len(t) for _, t in part])
            self._store([w for w, _ in part], np.array(encoded.ids, np.uint32), np.searchsorted(starts, border))
        for begin in range(0, len(alone), 256):
            part = alone[begin : begin + 256]
            each = [e.ids for e in self._tokenizer.encode_batch_fast([t for _, t in part], add_special_tokens=False)]
            ids = np.array([i for one in each for i in one], np.uint32)
            self._store([w for w, _ in part], ids, np.cumsum([0] + [len(one) for one in each]))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts of a block given as UTF-8 bytes and offsets.

        Returns all ids in order and the offsets of each text's ids.
        """
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = _CUT[data]
        blanks = np.flatnonzero(cut)
        cut[blanks[_after_space(data, blanks)]] = False
        cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts),
            [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
        ).dictionary_encode()
        words = pieces.dictionary.to_pylist()
        if len(self._known) + len(words) > REMEMBERED_WORDS:
            self._keep([w for w in words if w in self._known])
        new = [w for w in words if w not in self._known]
        if new:
            self._learn(new)
        known = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        word = known[pieces.indices.to_numpy(zero_copy_only=False)]
        size = self._len[word]
        ends = np.cumsum(size)
        take = np.repeat(self._at[word] - (ends - size), size) + np.arange(int(ends[-1]))
        border = np.append(0, ends)[np.searchsorted(starts, offsets)]
        return self._ids[take], border
