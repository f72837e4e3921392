"""Classify URLs using site rules and a weighted vocabulary, without a shuffle.

A single Aho-Corasick automaton finds all terms in one pass over the URL. A match counts only if it
has no adjacent letter, which avoids false positives such as ``essex`` and ``alphabets``.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.llm.tasks import decoded, with_computed_columns

ALLOW, BLOCK = "allow", "block"

# Terms that on their own identify an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "sexcam",
    "livesex",
    "casino",
    "casinos",
    "onlinecasino",
    "sportsbook",
    "viagra",
    "cialis",
    "warez",
    "keygen",
)

# Weights for terms that suggest such sites, spam or ad tracking but also have legitimate uses.
SOFT_TERMS = {
    **dict.fromkeys(
        ("adult", "erotic", "escort", "escorts", "nude", "nudes", "sex", "sexy"), 0.7
    ),
    **dict.fromkeys(
        ("bet", "bets", "betting", "gambling", "jackpot", "poker", "slots"), 0.7
    ),
    **dict.fromkeys(
        ("crack", "payday", "pills", "replica", "torrent", "torrents"), 0.7
    ),
    **dict.fromkeys(
        ("bonus", "cams", "dating", "loans", "lottery", "pharmacy", "webcam"), 0.5
    ),
    **dict.fromkeys(
        ("ads", "adserver", "click", "farm", "spam", "track", "tracker"), 0.5
    ),
    **dict.fromkeys(("cash", "cheap", "download", "free", "girls", "hot", "win"), 0.3),
}

_VERDICT_SCHEMA = (
    "host string, path string, rule string, verdict string, "
    "strict_hits int, soft_hits int, soft_weight double, terms array<string>"
)


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Terms that block a URL: any strict term, or distinct soft terms with a total weight >= 1."""

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)

    def __post_init__(self) -> None:
        if not all(0 < weight < 1 for weight in self.soft.values()):
            raise ValueError("A soft term weighs more than 0 and less than 1")


def classify_urls(
    pages: DataFrame,
    rules: Iterable[SiteRule] = (),
    vocabulary: Vocabulary | None = None,
    url_col: str = "url",
) -> DataFrame:
    """Add a ``verdict`` per URL from the longest matching rule, falling back to the vocabulary.

    Also adds ``host``, ``path``, the applied ``rule`` (its host and path), the distinct matched
    ``terms``, their counts ``strict_hits`` and ``soft_hits``, and ``soft_weight``. Existing columns
    with these names are replaced. Ties on rule length go to the longer host, then to a block rule.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if there is no ``://``. Terms are
    matched case-insensitively against the full percent-decoded URL, regardless of length. Null and
    empty URLs are allowed, duplicate rows get the same verdict, and empty input gives empty output.
    """
    classifier = pages.sparkSession.sparkContext.broadcast(
        _UrlClassifier(rules, vocabulary or Vocabulary())
    )
    url = F.make_valid_utf8(F.coalesce(F.col(url_col), F.lit("")))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)

    def classify_batch(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> list:
        results = map(
            classifier.value.judge, decoded(urls), hosts.to_pylist(), paths.to_pylist()
        )
        return [hosts, paths, *zip(*results)]

    return with_computed_columns(
        pages, classify_batch, _VERDICT_SCHEMA, url.cast("binary"), host, path
    )


class _UrlClassifier:
    def __init__(self, rules: Iterable[SiteRule], vocabulary: Vocabulary) -> None:
        self._rules: dict[str, list[SiteRule]] = {}
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"A rule's verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}"
                )
            self._rules.setdefault(host.lower(), []).append(
                SiteRule(verdict, host.lower(), path)
            )
        self._most_labels = max(
            (host.count(".") + 1 for host in self._rules), default=0
        )

        self._strict = {term.lower() for term in vocabulary.strict}
        self._weights = {
            term.lower(): weight for term, weight in vocabulary.soft.items()
        }
        self._automaton = ahocorasick.Automaton()
        for term in (*self._strict, *self._weights):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def judge(self, url: str, host: str, path: str) -> tuple:
        terms = self._terms(unquote(url).lower())
        strict_terms = terms & self._strict
        soft_terms = terms - self._strict
        soft_weight = round(sum(self._weights[term] for term in soft_terms), 9)
        if rule := self._longest_rule(host, path):
            rule_name = rule.host + rule.path
            verdict = rule.verdict
        else:
            rule_name = None
            verdict = BLOCK if strict_terms or soft_weight >= 1 else ALLOW
        return (
            rule_name,
            verdict,
            len(strict_terms),
            len(soft_terms),
            soft_weight,
            sorted(terms),
        )

    def _terms(self, url: str) -> set[str]:
        padded = f" {url} "
        matches = self._automaton.iter(padded) if len(self._automaton) else ()
        return {
            term
            for end_index, term in matches
            if not (
                padded[end_index - len(term)].isalpha()
                or padded[end_index + 1].isalpha()
            )
        }

    def _longest_rule(self, host: str, path: str) -> SiteRule | None:
        labels = host.rsplit(".", self._most_labels)
        matching_rules = (
            rule
            for start in range(len(labels))
            for rule in self._rules.get(".".join(labels[start:]), ())
            if path.startswith(rule.path)
        )
        return max(matching_rules, key=_precedence, default=None)


def _precedence(rule: SiteRule) -> tuple[int, int, bool]:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == BLOCK
