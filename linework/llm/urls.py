"""Judging pages by their addresses: rules for hosts and paths, then a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over host and path.
A term counts only as a whole word, so that ``essex`` does not hold ``sex``.  One strict term
or several different soft ones reject an address.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of the different terms that together reject an address.
REJECTED_FROM = 2
#: Terms that reject alone.
STRICT = ("casino", "gambling", "hentai", "poker", "porn", "sex", "spam", "viagra", "xxx")
#: Terms that reject two at a time.
SOFT = ("adult", "bet", "bets", "bonus", "cams", "cheap", "escort", "farm", "free", "jackpot", "loans", "nude", "pills", "slots", "win", "x")
VOCABULARY = dict.fromkeys(STRICT, REJECTED_FROM) | dict.fromkeys(SOFT, 1)

#: ``host/path`` of a rule and its verdict.
Rules = Mapping[str, str]


def fitting_rule(host: str, path: str, rules: Mapping[str, Mapping[str, str]]) -> str | None:
    """The longest rule of ``host`` or a domain above it whose path begins ``path``."""
    best = None
    while host:
        for start, rule in rules.get(host, {}).items():
            if path.startswith(start) and (best is None or len(rule) > len(best)):
                best = rule
        host = host.partition(".")[2]
    return best


def whole_terms(address: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Terms of the automaton that have no letter beside them in ``address``."""
    found = set()
    for last, term in automaton.iter(address):
        around = address[max(last - len(term), 0) : last - len(term) + 1] + address[last + 1 : last + 2]
        if not any(map(str.isalpha, around)):
            found.add(term)
    return found


def judge_urls(pages: DataFrame, rules: Rules, vocabulary: Mapping[str, int] = VOCABULARY, rejected_from: int = REJECTED_FROM) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, terms`` for each row of ``pages``.

    The host is what follows the first ``://``, in lower case, and the path what follows
    that, up to a query or fragment.  A null ``url`` and one without ``://`` have neither
    and are allowed.  ``rules`` maps ``host/path`` to ``allow`` or ``block``; a rule also
    fits all subdomains, and the longest one decides (of equally long ones, that with the longer host).  Without a rule, an address is blocked
    if the weights of its different ``terms`` add up to ``rejected_from``.  Repeated rows
    and rows without ``page_id`` are judged alike.
    """
    by_host: dict[str, dict[str, str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, {})[slash + path] = rule

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term in vocabulary:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            fits, verdicts, terms = [], [], []
            for host, path in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                rule = fitting_rule(host, path, by_host)
                found = whole_terms((host + path).lower(), automaton) if vocabulary else set()
                heavy = sum(vocabulary[t] for t in found) >= rejected_from
                fits.append(rule)
                verdicts.append(rules[rule] if rule else "block" if heavy else "allow")
                terms.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(fits, pa.string()), pa.array(verdicts, pa.string()), pa.array(terms, pa.list_(pa.string()))],
                names=["page_id", "host", "path", "rule", "verdict", "terms"],
            )

    at = F.coalesce(F.instr("url", "://"), F.lit(0))
    address = F.when(at > 0, F.substring("url", at + 3, F.length("url"))).otherwise("")
    host = F.translate(F.regexp_extract(address, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1)
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string, terms array<string>"
    )
