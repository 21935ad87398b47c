"""Token planes and packing: exact round trips of whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linework.llm.encoding import encode_texts
from linework.llm.packing import pack_documents
from linework.llm.token_planes import BLOCK_IDS, pack_planes, read_token_checksums, read_token_ids, unpack_planes, write_token_planes
from linework.session import work_dir

PIECES = ["a", "b", "é", "à", "Σ", " ", "  ", "\n", "\r\n", "\t", "　", "\x85", "\xa0", "1", "23", "!", "'s", "́", "漢", "<|endoftext|>", "\x1c", ",", "</", "-x", "\\[", "_", "don't"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(path: str, texts: list[str | None], end: int) -> list[list[int]]:
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    return [[*whole.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts made up of unusual characters, and one very long one."""
    rng = random.Random(2)
    odd = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(400)]
    return [None, "", *odd, " ".join("".join(rng.choices("aeiourstlm", k=6)) for _ in range(30_000))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_wise_encoding_equals_whole_text_encoding(name, texts):
    got = [ids.tolist() for ids in encode_texts(pa.array(texts, pa.string()), vocabulary(name), 2)]
    assert got == encoded(vocabulary(name), texts, 2)


def test_planes_round_trip():
    for n in (0, 1, BLOCK_IDS - 1, BLOCK_IDS + 5):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert (unpack_planes(*pack_planes(ids)) == ids).all()


def test_stored_ids_come_back_in_document_order(spark, texts):
    path, name = work_dir(spark, "planes"), vocabulary("byte_bpe_50k.json")
    docs = spark.createDataFrame([(7 * k % 1009, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start long")
    write_token_planes(docs.repartition(4), path, name, 2)
    want, start = [], 0
    for (doc_id, _), ids in sorted(zip([(7 * k % 1009, k) for k in range(len(texts))], encoded(name, texts, 2))):
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_ids(spark, path).collect()) == want
    sums = {r.doc_id: r.ids_crc32 for r in read_token_checksums(spark, path).collect()}
    assert sums == {d: zlib.crc32(np.array(ids, "<u4").tobytes()) for d, _, _, ids in want}


def test_packed_pieces_hold_every_id_once(spark, texts):
    name = vocabulary("word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = pack_documents(docs, name, end_id=1, size=256, open_windows=8).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, ids in enumerate(encoded(name, texts, 1)):
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            part = np.array(ids[at : at + p.length], "<u4")
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += p.length
        assert at == len(ids)
    sizes = []
    for held in by_sequence.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        sizes.append(at)
    assert max(sizes) <= 256 and sum(sizes) > 0.95 * 256 * len(sizes)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = work_dir(spark, "planes")
    write_token_planes(empty, path, vocabulary("byte_bpe_50k.json"), 2)
    assert read_token_ids(spark, path).count() == 0
    assert pack_documents(empty, vocabulary("word_bpe_49k.json"), 1).count() == 0
