"""URL filtering with many pattern rules, of which each URL runs only a few.

Every rule names the literal tokens that each URL it matches must contain, and is filed
under the one that is rarest among the URLs at hand.  A URL's own tokens fetch the rules
filed under them, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile("[a-z0-9]+")
_END = re.compile("[/?#]")
_PATH_END = re.compile("[?#]")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in the host followed by the path; the highest ``rank`` wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def host_rule(name: str, verdict: str) -> Rule:
    """A rule such as ``example.net/en/``: a host with its subdomains, and the path's beginning."""
    host, path = name.split("/", 1)
    segments = path.split("/")[:-1]  # the last one may go on in a URL
    return Rule(name, verdict, rf"\A(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}",
                tuple(TOKEN.findall(" ".join([host, *segments]).lower())), 1000 + len(name))


def word_rule(words: str, verdict: str) -> Rule:
    """A rule for addresses that hold the words anywhere, not as part of longer words."""
    return Rule(words, verdict, rf"(?i)(?<![a-z0-9]){re.escape(words)}(?![a-z0-9])",
                tuple(TOKEN.findall(words.lower())), len(words))


#: Words of addresses that sell, cheat or spam.
SPAM_WORDS = ("adult", "bonus", "casino", "cheap-pills", "click-here", "dating", "escort", "free-money", "gambling",
              "jackpot", "loan", "lottery", "pills", "poker", "porn", "replica", "spam", "spam-farm", "viagra", "xxx")
SPAM_RULES = tuple(word_rule(x, "block") for x in SPAM_WORDS)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty for null or a URL without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = _END.search(rest)
    cut = end.start() if end else len(rest)
    return rest[:cut].encode().lower().decode(), _PATH_END.split(rest[cut:], maxsplit=1)[0]


def _token_counts(urls: DataFrame, column: str, rules: Sequence[Rule]) -> dict[str, int]:
    """How many URLs hold each of the rules' tokens."""
    tokens = F.array_distinct(F.split(F.lower(f"`{column}`"), "[^a-z0-9]+"))
    wanted = sorted({t for r in rules for t in r.tokens})
    return dict(urls.select(F.explode(tokens).alias("token")).where(F.col("token").isin(wanted))
                .groupBy("token").count().collect())


def url_verdicts(pages: DataFrame, rules: Sequence[Rule], column: str = "url", default: str = "allow") -> Column:
    """A column of structs (host, path, rule, verdict) for the URLs in ``column``.

    The rule of the highest rank wins, then the one listed first; without any, ``rule`` is null
    and the verdict is the default.  Null and malformed URLs have an empty host and path and match
    nothing but rules that an empty address matches.  ``rules`` is configuration, sent to the tasks.
    """
    counts = _token_counts(pages, column, rules) if any(r.tokens for r in rules) else {}
    filed: dict[str, list] = defaultdict(list)
    for place, rule in enumerate(rules):
        rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t)) if rule.tokens else ""
        filed[rarest].append(((-rule.rank, place), rule.pattern, rule.name, rule.verdict))
    index = dict(filed)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for url in urls:
            host, path = split_url(url)
            address = host + path
            found = [rule for token in {"", *TOKEN.findall(address.lower())} for rule in index.get(token, ())
                     if re.search(rule[1], address)]
            best = min(found, default=(None, None, None, default))
            rows.append((host, path, best[2], best[3]))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return judge(f"`{column}`")
