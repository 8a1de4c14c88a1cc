"""Runs of repeated words against comparing every period at every place."""

import random

import pytest

from landfall.llm import word_runs


def runs_of(words):
    best = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            if words[i] != words[i + period]:
                i += 1
                continue
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(6, 4 * period):
                best.setdefault((start, length), period)
    return sorted(((s, n, p) for (s, n), p in best.items()), key=lambda r: (r[0], r[2]))


def made_up_text(pick):
    """Passages of periods up to 70 and of few different words, so that runs overlap and nest."""
    words = []
    while len(words) < pick.randrange(1, 900):
        loop = [pick.choice(["a", "b", "c", str(pick.randrange(50))]) for _ in range(pick.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33, 70]))]
        loop = loop * 2 + loop[:1] if pick.random() < 0.3 else loop
        words += (loop * 9)[: pick.randrange(1, 8 * len(loop))]
        words += [pick.choice("ab") for _ in range(pick.randrange(20))]
    return pick.choice([" ", "\n", "\t "]).join(words)


@pytest.mark.parametrize("chunk", [100, 4_000_000])
def test_against_all_periods(spark, monkeypatch, chunk):
    monkeypatch.setattr(word_runs, "CHUNK_BYTES", chunk)
    pick = random.Random(chunk)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "a b " * 9, *(made_up_text(pick) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "runs long, text string")
    for number, found in docs.select("runs", word_runs.word_runs("text")).collect():
        words = [w for w in (texts[number] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = runs_of(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in found["runs"]] == runs
        assert found["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_very_long_text(spark):
    words = [f"w{i % 30_011}" for i in range(130_000)]
    found = spark.createDataFrame([(" ".join(words),)], "text string").select(word_runs.word_runs("text").alias("r")).first()["r"]
    assert [tuple(r) for r in found["runs"]] == [(0, 130_000, 30_011)]
    assert found["collapsed"].split() == words[:30_011]
