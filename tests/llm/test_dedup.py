"""Near duplicates, passages, repeated strings and benchmark items against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linework.llm import decontamination, minhash, passages, repeats
from linework.llm.components import connected_components
from linework.llm.suffixes import common_prefixes

SCHEMA = "doc_id long, text string, lang string, owner string, vertex long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng: random.Random, n: int) -> list[str]:
    """Invented words."""
    return ["".join(rng.choices("aeioulmnrstàß", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, shared passages, odd rows."""
    rng = random.Random(5)
    base, shared = words(rng, 120), words(rng, 90)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "one two"), (6, "One Two"), (7, "x" * 1500)]
    for i in range(10, 40):
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy)))
    for i in range(40, 60):
        rows.append((i, " ".join(words(rng, rng.randint(5, 60)) + shared[i % 3 :] + words(rng, 30))))
    rows += [(40, rows[-20][1]), (60, "\n".join(["the same line again and again"] * 40)), (61, " ".join(words(rng, 5000)))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(d, t, None, "x", 1) for d, t in texts], SCHEMA).repartition(5).cache()


def shingles(text: str | None) -> frozenset:
    w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else frozenset([tuple(w)] if w else [])


def test_near_duplicates_equal_the_closure_of_all_similar_pairs(docs, texts):
    sets = [shingles(t) for _, t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(texts):
        least[find(i)] = min(least.get(find(i), d), d)
    want = sorted((d, len(sets[i]), least[find(i)], least[find(i)] == d) for i, (d, _) in enumerate(texts))
    assert sorted(tuple(r) for r in minhash.near_duplicates(docs).collect()) == want


def test_one_row_of_each_group_stays(docs):
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {1, 2, 3, 4} <= set(ids) and not {5, 6} & set(ids)


def test_passages_are_removed_from_all_but_the_first_document(docs, texts):
    first = {}
    for d, t in texts:
        w = WORD.findall(t or "")
        for i in range(len(w) - 12):
            key = tuple(w[i : i + 13])
            first[key] = min(first.get(key, d), d)
    want = []
    for d, t in texts:
        w, gone = WORD.findall(t or ""), set()
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < d:
                gone.update(range(i, i + 13))
        want.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = passages.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text")
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_all_copies_of_long_strings_are_removed(docs, texts):
    raw = [(d, (t or "").encode()) for d, t in texts]
    count = Counter(t[i : i + 400] for _, t in raw for i in range(len(t) - 399))
    want = []
    for d, t in raw:
        gone = set()
        for i in range(len(t) - 399):
            if count[t[i : i + 400]] > 1:
                gone.update(range(i, i + 400))
        spans = sum(1 for i in gone if i - 1 not in gone)
        kept = bytes(b for i, b in enumerate(t) if i not in gone)
        want.append((d, len(t), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = repeats.drop_repeated_strings(docs).drop("kept")
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_a_short_passage_in_many_texts_does_not_bring_them_together():
    rng = random.Random(21)
    footer = " ".join(words(rng, 60)).encode()[:200].decode(errors="ignore")
    texts = pa.array([" ".join([*words(rng, 90), footer, *words(rng, 90)]) for _ in range(300)])
    meet = Counter(core for found in repeats._pieces(texts) for core in found[7].tolist())
    assert max(meet.values()) < 10


def test_long_strings_in_a_crowd_of_texts_with_one_passage(spark):
    """More invented texts than are compared together share 320 bytes, and some share more."""
    rng = random.Random(22)
    passage = "".join(rng.choices("abcdefgh ", k=320))
    rows = []
    for i in range(2500):
        before, after = ("".join(rng.choices("aeiou ", k=150)) for _ in range(2))
        if i % 50 == 1:
            before, after = before[:-60] + rows[-1][1][90:150], after[:-50] + rows[-1][1][-50:]
        if i % 50 == 2:
            after = rows[-1][1][470:560] + after[90:]
        rows.append((i, before + passage + after))
    meet = Counter(core for found in repeats._pieces(pa.array([t for _, t in rows])) for core in found[7].tolist())
    assert max(meet.values()) > repeats.CROWD
    count = Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
    want = {}
    for d, t in rows:
        gone = {k for i in range(len(t) - 399) if count[t[i : i + 400]] > 1 for k in range(i, i + 400)}
        want[d] = "".join(c for i, c in enumerate(t) if i not in gone)
    got = repeats.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == want
    assert sum(len(want[d]) < len(t) for d, t in rows) >= 50


def test_suffixes_are_ordered_with_their_common_prefixes():
    rng = random.Random(3)
    for _ in range(60):
        strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 8))]
        who, length, common = common_prefixes([np.frombuffer(s, np.uint8) for s in strings])
        got = [strings[i][len(strings[i]) - n :] for i, n in zip(who, length)]
        assert got == sorted(s[i:] for s in strings for i in range(len(s) + 1))
        assert all(c == len(os.path.commonprefix([a, b])) for a, b, c in zip(got, got[1:], common[1:]))


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(200, 200), (None, 3)]
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{k: 100 for k in range(100, 140)}}


def test_benchmark_items_are_found_and_their_documents_dropped(spark):
    rng = random.Random(8)
    items = [(k, " ".join(words(rng, 15 + k))) for k in range(12)] + [(90, None), (91, "too short"), (92, "")]
    edited = items[11][1].split()
    edited[0] = "other"
    rows = [(k, " ".join(words(rng, 40)) + " " + t.replace("a", "A") + "\n" + " ".join(words(rng, 9))) for k, t in items[:11]]
    rows += [(50, " ".join(edited)), (51, " ".join(words(rng, 3000))), (52, None), (53, ""), (None, items[3][1])]
    docs = spark.createDataFrame([(d, t, None, "x", 1) for d, t in rows], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(k, k) for k in range(11)} | {(50, 11), (None, 3)}
    kept = decontamination.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [51, 52, 53]


def test_edited_benchmark_items_are_found_like_by_comparing_every_window(spark):
    """Invented items lose, change or gain words until they are about as similar as asked."""
    rng = random.Random(12)
    items, rows = [], []
    for k in range(240):
        item = words(rng, rng.choice([5, 9, 24, 40, 59, 100]))
        copy, edits = list(item), rng.randint(0, max(len(item) // 10, 1))
        spot = rng.randrange(len(item))
        if k % 4 == 0:
            copy = copy[: len(copy) - edits]
        elif k % 4 == 1:
            copy[spot : spot + edits] = words(rng, len(copy[spot : spot + edits]))
        elif k % 4 == 2:
            copy[spot:spot] = words(rng, edits)
        else:
            item = copy = (item[:6] * 20)[: len(item)]
            copy = copy[edits:]
        around = rng.choice([0, 30])
        items.append((k, " ".join(item)))
        rows.append((k, " ".join(words(rng, around) + copy + words(rng, around))))

    def weights(w):
        return Counter(zip(*(w[i:] for i in range(5))))

    want = {}
    for (k, item), (_, text) in zip(items, rows):
        size, own, text = len(item.split()), weights(item.split()), text.split()
        for start in range(-size, len(text)):
            window = weights(text[max(start, 0) : max(start + size, 0)])
            likeness = (own & window).total() / (own | window).total()
            if likeness >= 0.75:
                want[k, k] = max(likeness, want.get((k, k), 0))
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert 100 < len(want) < 230 and min(want.values()) < 0.77
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == pytest.approx(want)


def test_empty_tables_give_empty_results(spark, docs):
    empty = docs.where("false")
    assert minhash.near_duplicates(empty).count() == 0
    assert passages.drop_repeated_passages(empty).count() == 0
    assert repeats.drop_repeated_strings(empty).count() == 0
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(docs, none).count() == 0
    assert decontamination.drop_leaked(docs, none).count() == docs.count()
