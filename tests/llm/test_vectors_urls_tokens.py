"""Vector search, URL rules and token files against brute-force versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import token_counts, top_products, url_rules


def test_top_products_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_products, "SEEDS", 40)
    random = np.random.default_rng(6)
    vectors = random.normal(size=(400, 8)) * random.lognormal(size=(400, 1))
    vectors[100:150] = vectors[100]  # ties
    vectors[7] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(400, None, "x"), (401, [1.0, None], "x"), (402, [float("nan")] * 8, "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    found = top_products.top_products(table, table["vec_id"] % 20 == 0, k=5).toPandas().sort_values(["query_id", "rank"])
    whole = np.floor(1024 * vectors).astype(np.int64)
    for query, own in found.groupby("query_id"):
        expected = sorted((-int(whole[query] @ whole[i]), i) for i in range(400) if i != query)[:5]
        assert list(zip(-own["score"], own["vec_id"], strict=True)) == expected
    assert found["query_id"].nunique() == 20
    assert top_products.top_products(table.limit(0), table["vec_id"] == 0).count() == 0


@pytest.mark.parametrize("url,host,path", [
    (None, "", ""), ("no scheme", "", ""), ("http://A.Net", "a.net", ""), ("x://É.org/P?q#f", "É.org", "/P"), ("http://h#/a?b", "h", ""),
])
def test_split_url(url, host, path):
    assert url_rules.split_url(url) == (host, path)


def test_url_verdicts(spark):
    rules = [url_rules.host_rule("net/", "block"), url_rules.host_rule("example.net/en/", "allow"),
             url_rules.host_rule("a.org/x", "block"), *url_rules.SPAM_RULES]
    urls = ["http://b.net/", "http://b.net", "http://www.EXAMPLE.net/en/1", "http://badexample.net/en/1", "http://a.org/xyz",
            "http://cheap-pills.com/", "http://cheap-pillsx.com/", None]
    pages = spark.createDataFrame([(u, "h") for u in urls], "url string, host string")
    rows = [r["v"] for r in pages.select(url_rules.url_verdicts(pages, rules).alias("v")).collect()]
    assert [r["rule"] for r in rows] == ["net/", None, "example.net/en/", "net/", "a.org/x", "cheap-pills", None, None]
    assert [r["verdict"] for r in rows] == ["block", "allow", "allow", "block", "block", "block", "allow", "allow"]


def test_documents_in_token_files(spark, tmp_path):
    """Files with documents across blocks, an end at a block's edge, none at all, and a half id."""
    files = {"a": [5, 5, 9, 5, 5, 5, 5, 5, 5, 9, 9, 5], "b": [5] * 9, "c": [9, 5, 5, 9], "d": []}
    expected = set()
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes() + b"\x01" * (name == "c"))
        start = number = 0
        for i, x in enumerate(ids):
            if x == 9 or i == len(ids) - 1:
                expected.add((name, number, start, i + 1 - start))
                start, number = i + 1, number + 1
    rows = token_counts.document_tokens(spark, str(tmp_path), 9, block_tokens=4).collect()
    assert {(r["path"].rsplit("/", 1)[-1], r["document"], r["start"], r["tokens"]) for r in rows} == expected
    assert len(rows) == len(expected)


def test_top_products_keeps_large_ids(spark):
    rows = [(2**62 + i, [float(i), 1.0]) for i in range(30)]
    found = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 2**62 + 1, k=3)
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == [2**62 + 29, 2**62 + 28, 2**62 + 27]
