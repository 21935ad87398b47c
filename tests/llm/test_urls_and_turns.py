"""Address filters and the prefix trie of conversations, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from linework.llm import turn_trie, urls
from linework.llm.radix import RadixTree


def test_urls_follow_the_longest_rule_and_then_the_vocabulary(spark):
    """The addresses are made up for the test."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    want = {
        "http://A.Example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "http://net?x": ("net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://casino.example.net/en/": ("casino.example.net", "/en/", "example.net/en/", "allow"),
        "https://example.com/de/x?u=http://b.net/": ("example.com", "/de/x", "example.com/de/", "block"),
        "https://my-CASINO.example.org": ("my-casino.example.org", "", None, "block"),
        "https://casinos.example.org/sussex": ("casinos.example.org", "/sussex", None, "allow"),
        "https://cheap.example.org/cheap/cheap2": ("cheap.example.org", "/cheap/cheap2", None, "allow"),
        "https://cheap.example.org/Pills9": ("cheap.example.org", "/Pills9", None, "block"),
        "https://example.org/?casino#porn": ("example.org", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://x.org/" + "a" * 100_000 + "/casino": ("x.org", "/" + "a" * 100_000 + "/casino", None, "block"),
    }
    rows = [(i, u, "clash") for i, u in enumerate(want)] + [(None, "http://a.net/", ""), (0, next(iter(want)), "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == len(rows)
    for row, (_, url, _) in zip(got, rows):
        assert tuple(row)[1:5] == want.get(url, ("a.net", "/", "net/", "block")), url
    assert urls.judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, {}, {}).collect()} == {"allow"}


def test_term_hits_equal_a_pattern_search(spark):
    rng, terms = random.Random(3), list(urls.VOCABULARY)
    made = ["http://h.org/" + "".join(rng.choice([*terms, "-", "/", "7", "s", "é"]) for _ in range(rng.randint(1, 8))) for _ in range(2000)]
    rows = urls.judge_urls(spark.createDataFrame(list(enumerate(made)), "page_id long, url string"), {}).collect()
    for row in rows:
        found = sorted(t for t in terms if re.search(rf"(?<![^\W\d_]){t}(?![^\W\d_])", row.host + row.path))
        assert row.terms == found
        assert (row.verdict == "block") == (sum(urls.VOCABULARY[t] for t in found) >= 2)


def test_radix_tree_orders_keys_in_every_node_layout():
    rng = random.Random(5)
    for alphabet in (3, 16, 17, 48, 49, 256):
        keys = {bytes(rng.randrange(alphabet) for _ in range(rng.randint(0, 4))) for _ in range(3000)}
        tree = RadixTree()
        for key in rng.sample(sorted(keys), len(keys)):
            tree.insert(key, key)
        found, walk = [], [(tree.root, b"")]
        while walk:
            node, begun = walk.pop()
            assert all(v == begun + node.path for v in node.values)
            found += node.values
            walk += [(c, begun + node.path) for c in reversed(list(node.ordered()))]
        assert found == sorted(keys)


def plain_trie(turns_of: dict) -> set:
    nodes, below = defaultdict(list), defaultdict(set)
    for c, turns in turns_of.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
            if d:
                below[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for n in sorted(nodes, key=len, reverse=True):
        leaves[n] = sum(leaves[k] for k in below[n]) or 1
        saved[n] = sum(saved[k] for k in below[n]) + (len(nodes[n]) - 1) * (len(n[-1][1].encode()) if n else 0)
    return {
        (min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), len(below[n]), leaves[n], saved[n],
         ",".join(str(c) for c in sorted(m) if len(turns_of[c]) == len(n)))
        for n, m in nodes.items()
    }


def digested(conversations) -> set:
    nodes, ends = turn_trie.conversation_trie(conversations)
    rows = nodes.join(turn_trie.end_digests(ends), "node", "left").collect()
    return {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256) for r in rows}


def test_conversation_trie_equals_plain_python(spark):
    """Made-up chats; a third are one and the same, and one is very long."""
    rng = random.Random(7)
    said = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("", ""), ("user", ""), ("use", "rhi"), ("user", "word " * 5000)]
    turns_of = {c: [rng.choice(said) for _ in range(rng.randint(0, 6))] for c in range(600)}
    turns_of |= {c: said[:3] for c in range(600, 3400)} | {9000: said[:4] + [("user", str(i)) for i in range(3000)]}
    table = spark.createDataFrame(list(turns_of.items()), "conv_id long, turns array<struct<role string, text string>>")
    want = {(*n[:7], hashlib.sha256(n[7].encode()).hexdigest() if n[7] else None) for n in plain_trie(turns_of)}
    # Few conversations a task, so that most nodes near the root are spread over several.
    assert digested(table.repartition(5)) == want
    assert digested(table.where("false")) == set()


def test_turns_are_gathered_in_order_with_odd_values(spark):
    """Made-up turns with nulls, repeated turns and a column whose name clashes."""
    rows = [(1, 2, "user", "b", 0), (1, None, None, "a", 0), (1, 2, "assistant", None, 0), (1, 2, "user", "b", 0), (None, 1, "user", "x", 0)]
    table = turn_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in table.collect()}
    assert got == {1: [("", "a"), ("assistant", ""), ("user", "b"), ("user", "b")], None: [("user", "x")]}
    nodes, _ = turn_trie.conversation_trie(table.withColumn("key", F.lit(1)))
    assert nodes.count() == 6 and nodes.where("conv_id is null").count() == 1
