"""Judging of URLs by rules for hosts and paths, and by a weighted vocabulary of unwanted terms."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One of these as a whole word is enough to reject a URL.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "malware", "phishing", "porn", "porno", "spam", "viagra", "warez", "xxx")
#: Of these, words that also stand in harmless URLs, several distinct ones are needed.
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "dating", "free", "jackpot", "keygen", "loan",
    "loans", "nude", "pills", "poker", "popup", "prize", "replica", "sex", "slots", "torrent", "track", "tracker", "win",
)
SOFT_HITS = 2


def split_url(url: str | None) -> tuple[str, str]:
    """Host in ASCII lower case and path; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:]
    return host, path[: min((i for i in map(path.find, "?#") if i >= 0), default=len(path))]


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule, as text and verdict, for the host or a domain above it; of equally long ones that of the longer host."""
    best, labels = None, host.split(".")
    for i in range(len(labels)):
        domain = ".".join(labels[i:])
        for start, verdict in rules.get(domain, ()):
            if path.startswith(start) and (best is None or len(domain + start) > len(best[0])):
                best = domain + start, verdict
    return best


def _automaton() -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for word in SOFT_TERMS:
        terms.add_word(word, (word, False))
    for word in STRICT_TERMS:
        terms.add_word(word, (word, True))
    terms.make_automaton()
    return terms


def term_hits(url: str | None, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """Distinct strict and soft terms in `url` that no letter or digit touches."""
    text, found = (url or "").lower(), set()
    for last, (word, strict) in terms.iter(text):
        first = last - len(word) + 1
        if not text[max(first - 1, 0) : first].isalnum() and not text[last + 1 : last + 2].isalnum():
            found.add((word, strict))
    strict = sum(s for _, s in found)
    return strict, len(found) - strict


def judge(url: Column, rules: list[tuple[str, str, str]]) -> Column:
    """A struct of host, path, rule, verdict, strict_hits and soft_hits for each URL.

    `rules` are (host, path, verdict) with the verdict `allow` or `block`; each fits its host and the hosts below it, for
    paths that start with its own.  The longest rule decides.  Without one, a strict term or `SOFT_HITS` distinct soft
    terms block.  Null and empty URLs have an empty host and path and are allowed.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for host, path, verdict in rules:
        by_host.setdefault(host, []).append((path, verdict))

    @F.pandas_udf("host string, path string, rule string, verdict string, strict_hits int, soft_hits int")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = _automaton()
        for part in parts:
            rows = []
            for value in part:
                host, path = split_url(value)
                strict, soft = term_hits(value, terms)
                own = "block" if strict or soft >= SOFT_HITS else "allow"
                rule, verdict = fitting_rule(host, path, by_host) or (None, own)
                rows.append((host, path, rule, verdict, strict, soft))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "strict_hits", "soft_hits"])

    return run(url)
