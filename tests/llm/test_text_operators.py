"""Text operators against brute-force versions, on rows made up here."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import decontaminate, languages, licenses, line_dedup, near_duplicates, packing, quality
from landfall.llm.components import connected_components
from landfall.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, id string, row int, lines string, words int, center int, stats string"
COPY = " ".join(f"word{i}" for i in range(60))
PASSAGE = "\n".join(f"a shared line number {i}" for i in range(4))
LONG = " ".join(f"tok{i % 977}" for i in range(60_000))


def table(spark, texts, schema=SCHEMA):
    """Documents 0, 1, ... with extra columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, "x", 1, "y", 2, 3, "z") for i, t in enumerate(texts)], schema)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, repeated rows and texts, a null id and a very long text."""
    rows = table(spark, [None, "", "  \n ", COPY, COPY, COPY.upper() + " end", PASSAGE, "intro\n" + PASSAGE + "\nmore", LONG])
    return rows.union(rows.where("doc_id = 3")).union(rows.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))


def test_line_dedup_keeps_rows_and_first_places(spark, odd):
    found = line_dedup.remove_repeated_lines(odd)
    assert found.columns == [*odd.columns, "removed_lines"]
    rows = {r["doc_id"]: r for r in found.where("doc_id IS NOT NULL").collect()}
    assert found.count() == odd.count()
    assert rows[0]["text"] is None and rows[1]["text"] == "" and rows[6]["text"] == PASSAGE
    assert rows[7]["text"] == "intro\nmore" and rows[7]["removed_lines"] == 4


def test_line_dedup_against_brute_force(spark):
    pick = random.Random(3)
    texts = ["\n".join(pick.choice(["a", "b", "c", "", " "]) for _ in range(pick.randrange(14))) for _ in range(80)]
    seen, expected = set(), []
    for text in texts:
        lines = text.split("\n")
        filled = [(i, x.strip()) for i, x in enumerate(lines) if x.strip()]
        covered = set()
        for k in range(max(len(filled) - 2, min(len(filled), 1))):
            window = tuple(x for _, x in filled[k : k + 3])
            if window in seen:
                covered.update(range(filled[k][0], filled[k : k + 3][-1][0] + 1))
            seen.add(window)
        expected.append("\n".join(x for i, x in enumerate(lines) if i not in covered))
    found = line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == expected


def test_near_duplicates_of_odd_rows(odd):
    rows = near_duplicates.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[None]["kept"] and by_id[None]["component_id"] is None
    assert [by_id[i]["component_id"] for i in range(9)] == [0, 1, 2, 3, 3, 3, 6, 6, 8]
    assert by_id[0]["n_shingles"] == by_id[2]["n_shingles"] == 0


def test_near_duplicates_against_brute_force(spark):
    pick = random.Random(8)
    texts = []
    for _ in range(25):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([3, 40, 80]))]
        for _ in range(pick.randrange(1, 9)):  # copies drift apart, so that chains arise
            texts.append(" ".join(words))
            words[pick.randrange(len(words))] = f"w{pick.randrange(5000)}"
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = near_duplicates.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == label
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]


def test_unrelated_long_texts_share_no_band():
    random = np.random.default_rng(5)
    bands = [near_duplicates.signature(random.integers(0, 2**64, 400_000, dtype=np.uint64))[0] for _ in range(8)]
    assert len(np.unique(bands)) == 8 * near_duplicates.BANDS


def test_near_duplicates_within_a_large_family(spark):
    """Texts on one template at 0.74 to each other, each with one partner at 0.79."""
    template = " ".join(f"t{i}" for i in range(204))
    texts = [" ".join([template, *(f"pair{i // 2}x{k}" for k in range(7)), *(f"own{i}x{k}" for k in range(28))]) for i in range(600)]
    found = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i // 2 * 2 for i in range(600)}


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id AS left", "id + 1 AS right").union(spark.createDataFrame([(5, 5), (None, 7)], "left long, right long"))
    found = connected_components(chain).collect()
    assert {r["component"] for r in found} == {0} and len(found) == 300


def test_packing_holds_every_token_once(odd):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = {r["doc_id"]: r["text"] for r in odd.collect()}
    pieces = packing.pack_documents(odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), capacity=512).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = own["length"].sum()
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and size <= 512 and size & (size - 1) == 0


@pytest.mark.parametrize("text", ["Don't  STOP\u2003now\x1cx \x01 y", "İstanbul ΟΔΟΣ e\u0301a <|endoftext|> 12,5!", "\x01", "a\x85b"])
def test_words_encode_like_whole_texts(text):
    from landfall.llm.tokens import encoder

    expected = Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(next(encoder(default_tokenizer()).encode([text])), "<u4").tolist() == expected


def test_benchmark_spans_and_their_removal(spark, odd):
    item = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(4, item), (5, "Short question"), (6, None), (None, ""), (4, item)], "item_id long, text string")
    text = "Intro. ONE two three, four five six seven eight nine TEN eleven! A short question? one two"
    docs = table(spark, [text]).union(odd)
    rows = docs.select("text", decontaminate.benchmark_spans("text", benchmark).alias("s")).select(
        "s", decontaminate.hit_words("text", "s").alias("w"), decontaminate.without_spans("text", "s").alias("clean")).collect()
    assert {tuple(s) for s in rows[0]["s"]} == {(1, 10, 4), (2, 11, 4), (13, 14, 5)}
    assert tuple(rows[0]["w"]) == (17, 13) and rows[0]["clean"] == "Intro. ! A ? one two"
    assert rows[1]["s"] == [] and rows[1]["clean"] is None and len(rows) == docs.count()


def test_license_notices(spark, odd):
    texts = ["Licensed under the Apache License, Version 2.0.", "cc by cc-by CC BY-NC 4.0", "All rights reserved",
             "GNU Lesser General Public License v2.1", "the meaning of licensed work"]
    found = [r["licenses"] for r in licenses.license_notices(table(spark, texts)).orderBy("doc_id").collect()]
    assert [f["labels"] for f in found] == [["apache-2.0"], ["cc-by", "cc-by-nc"], ["reserved"], ["gpl", "lgpl-2.1"], []]
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (9, 3, 0, 4)
    assert found[4]["score"] == 0 and found[4]["first_word"] is None
    assert licenses.license_notices(odd).count() == odd.count()


@pytest.mark.parametrize("notice,label", [
    ("This program is released under the GPL.", "gpl"),
    ("The library is distributed under the LGPL", "lgpl"),
    ("Released under the MIT.", "mit"),
    ("License: BSD", "bsd"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", "bsd-3-clause"),
    ("All advertising materials mentioning features or use of this software must display the following", "bsd-4-clause"),
    ("CreativeML OpenRAIL-M", "openrail"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "gpl-3.0"),
    ("GNU General Public License as published by the Free Software Foundation; version 2 of the License", "gpl-2.0"),
    ("GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "lgpl-2.1"),
    ("GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", "agpl-3.0"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("Altered source versions must be plainly marked as such, and must not be misrepresented", "zlib"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy", "bsl-1.0"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee", "isc"),
    ("has waived all copyright and related or neighboring rights to this work", "cc0-1.0"),
    ("available under the MPL", "mpl"),
    ("available under the EPL", "epl"),
])
def test_common_notices(spark, notice, label):
    found = licenses.license_notices(table(spark, [notice])).first()["licenses"]
    assert label in found["labels"]


def test_license_patterns_compile():
    for _, word, pattern, _ in licenses.signatures():
        assert word and re.compile(pattern)


def test_quality_of_unseen_texts(spark, odd):
    pick = random.Random(1)
    texts = [" ".join(pick.choice(["stone", "river", "cloud", "walks", "under", "the", "old"]) + ("!!" if i % 3 == 0 else "")
                      for _ in range(60)) for i in range(240)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(180)], "doc_id long, quality int")
    model = quality.fit(quality.labelled_statistics(docs, labels))
    rows = docs.where("doc_id >= 180").select("doc_id", quality.quality_score(model, "text").alias("s")).collect()
    assert all((r["s"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in rows)
    assert all(0 <= r["s"] <= 1 for r in odd.select(quality.quality_score(model, "text").alias("s")).collect())
    nothing = quality.fit(quality.labelled_statistics(docs, labels.limit(0)))
    assert {r["s"] for r in odd.select(quality.quality_score(nothing, "text").alias("s")).collect()} == {0.5}


def test_isotonic_pools_neighbours():
    assert quality.isotonic(np.array([0.0, 1.0, 0.5, 0.9]), np.array([1, 1, 1, 1])).tolist() == [0.0, 0.75, 0.75, 0.9]


def test_messages_match_a_plain_recursion():
    random = np.random.default_rng(2)
    scores, step = random.random((200, 3)) + 0.1, random.random((3, 3)) + 0.1
    starts = random.random(200) < 0.1
    starts[0] = True
    current, expected = None, []
    for score, start in zip(scores, starts, strict=True):
        current = (np.full(3, 1 / 3) if start else current @ step) * score
        current = current / current.sum()
        expected.append(current)
    assert np.allclose(languages.messages(scores, starts, step, np.full(3, 1 / 3)), expected)


def test_languages_of_mixed_text(spark, odd):
    pick = random.Random(4)
    words = {"aa": ["bako", "tiko", "mako", "riko"], "bb": ["weshen", "loshen", "pashen", "dushen"]}
    texts = [(" ".join(pick.choices(words[x], k=50)), x) for x in ("aa", "bb") for _ in range(30)]
    model = languages.fit(spark.createDataFrame([*texts, (None, "aa"), ("x", None)], "text string, lang string"))
    mixed = spark.createDataFrame([("bako tiko riko weshen",), ("123 !",), (None,), ("pashen " * 30 + "bako " * 90,)], "text string")
    rows = [r["l"] for r in mixed.select(languages.language_shares(model, "text").alias("l")).collect()]
    assert [r["language"] for r in rows] == ["aa", "und", "und", "aa"] and abs(rows[3]["score"] - 0.75) < 0.05
    assert odd.select(languages.language_shares(model, "text").alias("l")).count() == odd.count()


def test_language_fit_does_not_depend_on_partitions(spark, monkeypatch):
    """A session may deal rows to more partitions than asked for; no more models may come of it."""
    pick = random.Random(5)
    texts = [(" ".join(pick.choices(words, k=20)), x) for x, words in (("aa", ["bako", "tiko"]), ("bb", ["weshen", "loshen"])) for _ in range(20)]
    known = spark.createDataFrame(texts, "text string, lang string")
    model = languages.fit(known)
    deal = type(known).repartition
    monkeypatch.setattr(type(known), "repartition", lambda rows, n, *by: deal(rows, 16, *by))
    again = languages.fit(known)
    assert np.array_equal(model.weights, again.weights) and np.array_equal(model.moves, again.moves)


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert licenses.license_notices(empty).count() == 0
    assert languages.fit(empty.withColumn("lang", F.lit("x"))).names == ()
