"""URL filter: address rules first, then a weighted vocabulary matched by Aho-Corasick.

A rule names a host and the start of a path, like ``example.com/en/``. It fits that host and all
its subdomains, and the longest fitting rule decides. Where none fits, one automaton finds all
terms of the vocabulary in a single pass over the URL. A term counts if no letter or digit stands
next to it. Strict terms weigh enough to block alone; soft ones block only together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

STRICT, SOFT = 2, 1

#: Weights of URL terms. A URL is blocked at a total of 2 over its distinct terms.
VOCABULARY = {
    **dict.fromkeys(["porn", "porno", "xxx", "hentai", "camgirls", "milf", "escorts", "viagra", "cialis",
                     "warez", "keygen", "phishing", "spam-farm", "cheap-pills"], STRICT),
    **dict.fromkeys(["sex", "adult", "nude", "naked", "erotic", "dating", "casino", "poker", "betting", "jackpot",
                     "pills", "pharmacy", "cheap", "replica", "torrent", "crack", "hack", "loans", "payday", "spam",
                     "clickbait", "free-download"], SOFT),
}

#: Address rules: the start of an address after any subdomain, and the verdict.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path. Both are empty if the URL has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:]
    return rest[:end].translate(_LOWER), path[:min((i for i in map(path.find, "?#") if i >= 0), default=len(path))]


def _by_host(rules: Mapping[str, str]) -> dict[str, list[tuple[str, str, str]]]:
    """Path start, rule and verdict of each host's rules, longest first."""
    hosts: dict[str, list[tuple[str, str, str]]] = {}
    for rule, verdict in sorted(rules.items(), key=lambda x: (-len(x[0]), x)):
        host, _, path = rule.partition("/")
        hosts.setdefault(host, []).append(("/" + path, rule, verdict))
    return hosts


def _fitting(hosts: dict, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule for an address; of equally long ones, that of the longer host."""
    best = None
    while host:
        for start, rule, verdict in hosts.get(host, ()):
            if path.startswith(start):
                if best is None or len(rule) > len(best[0]):
                    best = rule, verdict
                break
        host = host.partition(".")[2]
    return best


def _automaton(vocabulary: Mapping[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def _terms(automaton: ahocorasick.Automaton, url: str) -> dict[str, int]:
    """Weights of the distinct terms that stand alone in the URL."""
    text = url.translate(_LOWER)
    found = {}
    for last, (term, weight) in automaton.iter(text):
        before, after = text[last - len(term):last - len(term) + 1] if last >= len(term) else "", text[last + 1:last + 2]
        if not before.isalnum() and not after.isalnum():
            found[term] = weight
    return found


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, vocabulary: Mapping[str, int] = VOCABULARY,
               block_at: int = STRICT) -> DataFrame:
    """Judge the URL of every page.

    pages: ``page_id``, ``url``; other columns are ignored. Returns a row for each row of pages:
    page_id, host, path, rule (null if none fits), terms (those found, sorted, where no rule
    fits) and verdict (allow or block). A null, empty or malformed URL has an empty host and path,
    so no rule fits it; without terms it is allowed.
    """
    rules, vocabulary = dict(rules), dict(vocabulary)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts, automaton = _by_host(rules), _automaton(vocabulary)
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                if fitting := _fitting(hosts, host, path):
                    rows.append((host, path, fitting[0], [], fitting[1]))
                else:
                    terms = _terms(automaton, url or "")
                    rows.append((host, path, None, sorted(terms), "block" if sum(terms.values()) >= block_at else "allow"))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
            yield pa.record_batch([batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                                  ["page_id", "host", "path", "rule", "terms", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, terms array<string>, verdict string")
