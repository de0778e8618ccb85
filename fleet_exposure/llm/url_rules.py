"""Allowing and blocking URLs by pattern rules.

Every rule is a regular expression that can match only if certain literal
words stand in the URL. A rule is filed under the one of its words that the
fewest URLs of the collection hold; the words of a URL then fetch the few
rules that are tried on it.

Rules for a site and a path decide first, the longest one that fits; then
rules for words in the host name, the longest again. Other URLs are allowed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = "[a-z0-9]+"
_LOWER_HOST = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

# Words in the host names of spam, gambling, adult and advertising sites.
HOST_WORDS = ("ads", "adult", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "spam", "viagra", "xxx")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is tried at the start of a URL without its scheme; ``words`` are those it can't match without."""

    text: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    names_site: bool


def site_rule(text: str, verdict: str) -> Rule:
    """A rule like ``example.com/en/``: the host and its subdomains, paths that start so."""
    pattern = r"(?:[^/?#]*\.)?" + re.escape(text)
    # The last word may go on in the URL unless something ends it here.
    words = re.findall(rf"{_WORD}(?![a-z0-9]|\Z)", text.lower())
    return Rule(text, verdict, pattern, tuple(words), True)


def host_word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts that have ``word`` between dots, hyphens or their ends."""
    return Rule(word, verdict, rf"(?:[^/?#]*[^a-z0-9/?#])?{re.escape(word)}(?![a-z0-9])", (word,), False)


def split_url(url: str | None) -> tuple[str, str, str]:
    """Host (A to Z in lower case), path, and what follows the path; empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return host.translate(_LOWER_HOST), path, rest[len(host) + len(path) :]


class RuleIndex:
    """Rules filed under their rarest word; ``counts`` has the URLs per word."""

    def __init__(self, rules: Sequence[Rule], counts: Mapping[str, int]):
        self._by_word: dict[str, list[tuple[Rule, re.Pattern]]] = defaultdict(list)
        self._wordless = []
        for rule in rules:
            filed = self._by_word[min(rule.words, key=lambda w: (counts.get(w, 0), w))] if rule.words else self._wordless
            filed.append((rule, re.compile(rule.pattern)))

    def candidates(self, url: str) -> list[tuple[Rule, re.Pattern]]:
        """The rules to try on a URL without its scheme."""
        words = set(re.findall(_WORD, url.lower()))
        return [r for w in words if w in self._by_word for r in self._by_word[w]] + self._wordless

    def decide(self, url: str | None) -> dict[str, str | None]:
        host, path, rest = split_url(url)
        target = host + path + rest
        fitting = [rule for rule, pattern in self.candidates(target) if host and pattern.match(target)]
        best = max(fitting, key=lambda r: (r.names_site, len(r.text), r.verdict, r.text), default=None)
        return {
            "host": host,
            "path": path,
            "rule": best.text if best and best.names_site else None,
            "verdict": best.verdict if best else "allow",
            "host_word": best.text if best and not best.names_site else None,
        }


def word_counts(urls: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """URLs that hold each of the given words, over the whole column ``url``."""
    present = F.array_intersect(F.regexp_extract_all(F.lower("url"), F.lit(_WORD), F.lit(0)), F.lit(list(words)))
    rows = urls.select(F.explode(present).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in rows.collect()}  # a row per word of the rules at most


def verdict_column(url: Column, index: RuleIndex) -> Column:
    """Struct of host, path, rule, verdict and host_word for a column of URLs."""

    @F.arrow_udf("host string, path string, rule string, verdict string, host_word string")
    def decide(urls: pa.Array) -> pa.Array:
        kind = pa.struct([(n, pa.string()) for n in ("host", "path", "rule", "verdict", "host_word")])
        return pa.array([index.decide(u) for u in urls.to_pylist()], kind)

    return decide(url)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict, host_word) for ``pages`` (page_id, url).

    ``rule`` is the site rule that decided, ``host_word`` the host name's word
    that did if there was none. A null URL, or one without ``://``, has an
    empty host and path, fits no rule and is allowed.
    """
    words = sorted({w for r in rules for w in r.words})
    index = RuleIndex(rules, word_counts(pages, words) if words else {})
    judged = pages.select("page_id", verdict_column(F.col("url"), index).alias("judged"))
    return judged.select("page_id", "judged.*")
