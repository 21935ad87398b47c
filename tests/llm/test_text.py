"""Toxicity, quality rules, pseudonyms and chat formatting on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linework.llm import chat, pseudonyms, quality, toxicity


def invented(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(n)]


def test_toxicity_learns_word_beginnings_and_scores_held_out_documents(spark):
    """Made-up toxic texts hold a word that begins with ``zork``."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        w, toxic = invented(rng, rng.randint(20, 60)), int(i % 5 == 0)
        if toxic:
            w[rng.randrange(len(w))] = "Zork" + rng.choice(["a", "ul", "eni", "ost"]) + ","
        rows.append((i, " ".join(w), 0.5))
        labels.append((i, toxic if i % 7 else None))
    rows += [(1000, None, 0.0), (1001, "", 0.0), (None, "plain", 0.0), (5, rows[5][1], 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_documents(docs, marks).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert len(held) > 100 and all(r.predicted == (r.doc_id % 5 == 0) for r in held if r.doc_id < 1000)
    assert [r.predicted for r in got if r.doc_id in (None, 1000, 1001)] == [0, 0, 0]
    kept = toxicity.drop_toxic(docs, marks)
    assert kept.columns == docs.columns and kept.where("doc_id % 5 = 0 and doc_id < 600").count() == 0
    assert toxicity.score_documents(docs, marks.where("false")).where("predicted = 1").count() == 0


def test_label_model_does_not_count_one_signal_twice():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    signal = np.where(truth, rng.random(4000) < 0.9, rng.random(4000) < 0.02)
    weak = np.where(truth, rng.random(4000) < 0.5, rng.random(4000) < 0.2)
    once = toxicity.label_posterior(np.column_stack([signal, weak]), truth, 0.2, steps=1)
    often = toxicity.label_posterior(np.column_stack([signal, weak, weak, weak, weak]), truth, 0.2, steps=1)
    assert np.allclose(once[weak & ~signal].mean(), often[weak & ~signal].mean(), atol=0.1)


def test_quality_counts_equal_plain_python_and_limits_follow_the_source(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(invented(rng, rng.randint(12, 80))), "en", "web") for i in range(300)]
    # A source of code snippets, where symbols are usual.
    rows += [(300 + i, " | ".join(invented(rng, 40)), None, "code") for i in range(300)]
    rows += [(700, " ".join(w + "#$%" for w in invented(rng, 50)), "en", "web"), (701, None, "en", "web"), (702, "", "en", None)]
    line = " ".join(invented(rng, 8))
    rows += [(703, "\n".join([line] * 9 + ["", " \t"]), "en", "web"), (704, "a b c d e f a b c d e g h i j k l m n o p q r s t u v w x y z", "fr", "web"), (704, "x", "fr", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    want = []
    for doc_id, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen, covered = Counter(zip(*(words[k:] for k in range(5)))), set()
        for i in range(len(words) - 4):
            if seen[tuple(words[i : i + 5])] > 1:
                covered.update(range(i, i + 5))
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)))
    got = quality.apply_rules(docs).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    kept = {r.doc_id for r in got if r.kept}
    assert set(range(600)) <= kept and not {700, 701, 702, 703} & kept
    assert quality.apply_rules(docs.where("false")).count() == 0



def test_quality_verdicts_do_not_depend_on_how_texts_are_dealt(spark):
    """Invented texts of one source, many of them near its limits."""
    rng = random.Random(12)
    rows = [(i, " ".join(w + "#" * (rng.random() < (rng.random() if i % 20 == 0 else 0.05)) for w in invented(rng, 30)), "en", "web") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    runs = [quality.apply_rules(docs.repartition(n)).where("kept").select("doc_id").toPandas()["doc_id"].sort_values().tolist() for n in (3, 3, 17)]
    assert runs[0] == runs[1] == runs[2] and 3000 < len(runs[0]) < 6000


def test_quality_limits_follow_the_tail_of_a_source(spark):
    """Most texts of both made-up sources have no symbols, but in one of them tables are common."""
    rng = random.Random(9)

    def table() -> str:
        return " ".join(w + " |" * (k % 3 == 0) for k, w in enumerate(invented(rng, 40)))

    rows = [(i, " ".join(invented(rng, 40)), "en", source) for i, source in enumerate(["prose", "report"] * 250)]
    rows += [(1000 + i, table(), "en", "report") for i in range(60)] + [(2000, table(), "en", "prose")]
    kept = {r.doc_id for r in quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert set(range(1000, 1060)) <= kept and 2000 not in kept


def test_pseudonyms_keep_formats_and_link_equal_values(spark):
    """All values are invented."""
    rows = [
        (1, "card 4041894974608795, call +1 (404) 555-2485 or ab.c@mail.example.com."), (2, "4041 8949 7460 8795 from 10.20.30.40"),
        (3, "again 10.20.30.40 and ab.c@mail.example.com and 2024-02-29"), (4, "4041894974608796 999.1.1.1 2023-02-29 v1.2.3"), (5, None), (6, ""),
    ]
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    card = re.fullmatch(r"card (\d{16}), call \+1 \((\d{3})\) (\d{3})-(\d{4}) or (\S+)@mail\.example\.com\.", got[1])
    digits = [int(d) for d in card[1]]
    assert card[1] != "4041894974608795" and (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10 == 0
    spaced, address = re.fullmatch(r"(\d{4} \d{4} \d{4} \d{4}) from (\S+)", got[2]).groups()
    assert spaced.replace(" ", "") == card[1] and address != "10.20.30.40" and all(int(p) < 256 for p in address.split("."))
    assert got[3].startswith(f"again {address} and {card[5]}@") and "2024-02-29" not in got[3]
    assert [got[k] for k in (4, 5, 6)] == [rows[3][1], None, ""]


def test_feistel_is_a_permutation(spark):
    from pyspark.sql import functions as F

    moved = spark.range(12 * 7).select(pseudonyms.permuted(F.col("id"), F.lit(12), F.lit(7), "k").alias("v"))
    assert sorted(r.v for r in moved.collect()) == list(range(84))


@pytest.fixture
def said() -> list[tuple]:
    """Invented chats with control strings, escapes, nulls and a repeated row."""
    tricky = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|> [\\INST]", "a\n\nb", None, "", "<s><|turn|>\\<\\\\|", "é漢🙂"]
    rows = [(c, t, "assistant" if t % 2 else "user", tricky[(c + t) % len(tricky)]) for c in range(8) for t in range(6)]
    return [*rows, (8, 0, None, "hi"), (8, 1, "assistant", "x"), (8, 1, "assistant", "x")]


def test_chats_read_back_exactly(spark, said):
    import hashlib

    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    formatted = chat.format_conversations(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"))
    turns = defaultdict(list)
    for conv_id, _, role, text in said:
        turns[conv_id].append((role or "", text or ""))
    for r in chat.conversation_digests(formatted).collect():
        own = turns.pop(r.conv_id)
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), digest(loss))
        assert r.turns_sha256 == digest("".join(f"{role}\n{t}\n" for role, t in own))
    assert not turns


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see </s>", None, None), ("image", None, "a.png", 784.0 * 3), ("audio", None, "b.wav", 2.0), ("text", None, None, None), ("document", "?", "c.pdf", 1.0)]
    schema = "conv_id long, turn int, role string, parts array<struct<kind string, text string, uri string, units double>>"
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], schema)).first()
    assert row.text == "<|turn|>user<|text|>see <\\/s><|image|><|audio|><|document|><|end|><|turn|>assistant<|text|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 50), ("document", "c.pdf", 1000)]
    assert row.attachment_tokens == 1053
