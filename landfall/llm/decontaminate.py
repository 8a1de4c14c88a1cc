"""Benchmark text in documents, found by one Aho-Corasick automaton over word windows.

Texts become lower-cased words with single blanks between them.  The automaton holds every
window of ten words of the benchmark's items and reads each document once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Characters of windows that one automaton holds; a larger benchmark is spread over several.
AUTOMATON_CHARS = 40_000_000

_WORDS = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_BLANKED = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: A-Z lower-cased, split at all other ASCII but letters and digits."""
    return (text or "").encode().translate(_BLANKED).split()


def windows(items: Iterable[tuple[int | None, str | None]], width: int) -> dict[bytes, tuple[int, set]]:
    """Each window's text with its length in words and its items' ids.  Shorter items are one window."""
    found: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        words = normal_words(text)
        size = min(width, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            found.setdefault(b" " + b" ".join(words[i : i + size]) + b" ", (size, set()))[1].add(item)
    return found


class Automaton:
    """Finds windows in a text; built in each process when first used."""

    def __init__(self, patterns: dict[bytes, tuple[int, set]]):
        self.patterns, self.machine = patterns, None

    def __getstate__(self) -> dict:
        return {"patterns": self.patterns, "machine": None}

    def search(self, text: str | None) -> list[tuple[int, int, object]]:
        """Spans (first word, last word, item) of windows, in order."""
        words = normal_words(text)
        if not words:
            return []
        if self.machine is None:
            self.machine = ahocorasick.Automaton()
            for pattern, value in self.patterns.items():
                self.machine.add_word(pattern.decode("latin-1"), value)
            self.machine.make_automaton()
        # One character per byte; ends of matches turn into word numbers by the blanks before them.
        line = b" " + b" ".join(words) + b" "
        hits = list(self.machine.iter(line.decode("latin-1")))
        if not hits:
            return []
        blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        lasts = np.searchsorted(blanks, [end for end, _ in hits]) - 1
        return [(int(last) - size + 1, int(last), item)
                for last, (_, (size, items)) in zip(lasts, hits, strict=True) for item in sorted(items, key=str)]


def _window_groups(benchmark: DataFrame, id_column: str, text_column: str, width: int) -> list[dict]:
    """The windows of all items, in groups of bounded size."""
    groups: list[dict] = [{}]
    size = 0
    for item in benchmark.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text_column}`")).toLocalIterator():
        found = windows([tuple(item)], width)
        size += sum(map(len, found))
        if size > AUTOMATON_CHARS:
            groups.append({})
            size = sum(map(len, found))
        for pattern, (words, items) in found.items():
            groups[-1].setdefault(pattern, (words, set()))[1].update(items)
    return groups


_SPANS = "array<struct<first:int,last:int,item:long>>"


def benchmark_spans(text: Column | str, benchmark: DataFrame, id_column: str = "item_id",
                    text_column: str = "text", width: int = WINDOW) -> Column:
    """A column of the spans (first, last, item) of words where windows of benchmark items stand.

    Null and empty texts have none; items without words are never found.  The benchmark comes to
    the driver item by item; its windows are sent out in automata of bounded size, which follow
    each other over the text when there is more than one.
    """
    groups = _window_groups(benchmark, id_column, text_column, width)

    def scan(patterns: dict) -> Column:
        automaton = Automaton(patterns)

        @F.pandas_udf(_SPANS)
        def spans(texts: pd.Series) -> pd.Series:
            return pd.Series([[{"first": a, "last": b, "item": i} for a, b, i in automaton.search(x)] for x in texts],
                             dtype=object)

        return spans(text)

    return F.concat(*[scan(g) for g in groups])


def _hit_words(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans, strict=True):
        words, hit, end = len(normal_words(text)), 0, -1
        for first, last in sorted((s["first"], s["last"]) for s in found):
            hit += max(0, last - max(first - 1, end))
            end = max(end, last)
        rows.append((words, hit))
    return pd.DataFrame(rows, columns=["n_words", "n_hit"])


def hit_words(text: Column | str, spans: Column | str) -> Column:
    """Struct (n_words, n_hit): how many words each text has, and how many of them lie in any span."""
    return F.pandas_udf(_hit_words, "n_words long, n_hit long")(text, spans)


def remove_spans(text: str | None, spans: Iterable[tuple[int, int]]) -> str | None:
    """The text without the words of the spans, and without what stands between them."""
    if text is None:
        return None
    places = [m.span() for m in _WORDS.finditer(text)]
    parts, end = [], 0
    for first, last in sorted(spans):
        if places[last][1] > end:
            parts.append(text[end : max(end, places[first][0])])
            end = places[last][1]
    return "".join([*parts, text[end:]])


def _without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([remove_spans(t, [(s["first"], s["last"]) for s in x]) for t, x in zip(texts, spans, strict=True)],
                     dtype=object)


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """Each text without the words of its spans."""
    return F.pandas_udf(_without_spans, "string")(text, spans)


def cleaned_text(text: Column | str, benchmark: DataFrame, id_column: str = "item_id",
                 text_column: str = "text", width: int = WINDOW) -> Column:
    """Each text without the words where windows of benchmark items stand; null where there are none.

    One Python step finds the words and takes them out.  It counts as nondeterministic, so that a filter
    on its result reads that result and doesn't make Spark search the texts once more.
    """
    automata = [Automaton(g) for g in _window_groups(benchmark, id_column, text_column, width)]

    def clean(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            spans = [(first, last) for a in automata for first, last, _ in a.search(text)]
            rows.append(remove_spans(text, spans) if spans else None)
        return pd.Series(rows, dtype=object)

    return F.pandas_udf(clean, "string").asNondeterministic()(text)
