"""Exact duplicates against grouping the texts themselves, on rows made up here."""

import hashlib
import random

from landfall.llm import exact_dedup

TO_LOWER = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(TO_LOWER), []).append(i)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def found(spark, rows, schema="doc_id long, text string, row int, n int, name string"):
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], schema)
    return sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()))


def test_against_grouping(spark, monkeypatch):
    """Short blocks give many levels; texts differ in one place only, at every distance from the start."""
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", 8)
    monkeypatch.setattr(exact_dedup, "OPENING", 3)
    pick = random.Random(5)
    base = "".join(pick.choice("abcdé ÄB") for _ in range(150))
    texts = [None, "", "", "É", "é", "ÀB", "Àb", "x" * 8, "x" * 16, "X" * 16, base, base.translate(TO_LOWER)]
    for _ in range(60):
        at = pick.randrange(len(base))
        texts.append(base[:at] + pick.choice("xyz") + base[at + 1 :])
    texts += [pick.choice(texts) for _ in range(60)] + ["a hot text of several blocks"] * 70
    rows = list(enumerate(texts))
    assert found(spark, rows) == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (None, "a"), (None, "b"), (7, "c")]
    result = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["text_sha256"], r["doc_id"], r["keep_id"], r["group_size"]) for r in result if r["kept"])
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in "abc"]
    assert len(result) == 6
    assert {k[0]: k[1:] for k in kept} == {digest[0]: (2, 2, 4), digest[1]: (None, None, 1), digest[2]: (7, 7, 1)}


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_no_python(spark):
    plan = exact_dedup.may_have_equals(spark.createDataFrame([(1, "a")], "doc_id long, text string"), "text")
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
