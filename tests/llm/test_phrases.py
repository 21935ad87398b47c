"""Phrase mining and its automata, against plain Python."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np

from linework.llm.automata import PhraseCounts
from linework.llm.phrases import mine_phrases

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_phrases(rows, least: int, best: int) -> list:
    counts, total, out = {}, Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        c = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(w)
            c.update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        inner = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i : i + k]]}
        scored = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            scored += [] if p in inner else [(-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]])]
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_python(spark):
    """Invented texts over few words, so that phrases, ties and parts repeat; most are one language."""
    rng = random.Random(11)
    words = ["the", "The", "of", "ice", "cream", "é", "É", "new", "york", "a\x0bb", "c d", "x1"]
    weights = [30, 5, 20, 4, 4, 2, 1, 3, 3, 1, 1, 2]
    fixed = ["ice cream", "new york city", "the end of it", "of the"]

    def text() -> str:
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choices(words, weights)[0] for _ in range(rng.randint(0, 60))]
        return "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for p in parts)

    rows = [(i, rng.choice(["en", "en", "en", "fr", None, "und", ""]), text(), "clash") for i in range(700)]
    rows += [(0, "en", None, ""), (None, "en", "", ""), (1, *rows[1][1:]), (9, "fr", "ice cream " * 40_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, words string").repartition(7)
    for least, best in ((30, 2_000), (3, 25)):
        got = sorted(tuple(r) for r in mine_phrases(docs, least, best).collect())
        assert got == plain_phrases([r[1:3] for r in rows], least, best) and len(got) > 20
    assert mine_phrases(docs.where("false")).count() == 0


def test_automata_add_up_and_look_up_like_counters():
    rng = np.random.default_rng(2)
    for size in (1, 2, 4):
        parts = [rng.integers(0, 6, (300, size)).astype(np.uint64) * np.uint64(2**61) for _ in range(3)]
        built = [PhraseCounts.build(list(p.T), np.ones(len(p), np.int64)) for p in parts]
        whole, want = PhraseCounts.union(built), Counter(tuple(r) for p in parts for r in p.tolist())
        phrases = list(zip(*(c.tolist() for c in whole.phrases())))
        assert phrases == sorted(want) and whole.weights.tolist() == [want[p] for p in phrases]
        asked = rng.integers(0, 8, (500, size)).astype(np.uint64) * np.uint64(2**61)
        assert whole.weigh(list(asked.T)).tolist() == [want[tuple(r)] for r in asked.tolist()]
    empty = PhraseCounts.build([np.empty(0, np.uint64)] * 2, np.empty(0, np.int64))
    assert empty.weigh([np.ones(3, np.uint64)] * 2).tolist() == [0, 0, 0]
