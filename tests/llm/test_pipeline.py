"""Every stage of the corpus pipeline, on documents made up here."""

import random

import numpy as np
import pytest

import corpus_pipeline
from landfall.llm.tokens import default_tokenizer, encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, new string, changed int, spans string"
PASSAGE = "\n".join(f"line {i} of a passage that two documents share" for i in range(4))
ITEM = "which of these twelve words stands in the benchmark and in a document"


def prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def stage(spark, tmp_path_factory):
    """Runs one stage by name over texts; returns its documents by id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 2 == 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    def run(name, texts):
        docs = spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t), 1, "n", 2, "s") for i, t in enumerate(texts)], SCHEMA)
        found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
        if name != "packing":
            assert found.columns == docs.columns
        return {r["doc_id"]: r for r in found.collect()}

    return run


def test_quality_rejects_what_labels_reject(stage):
    texts = [prose(i) if i % 2 == 0 else prose(i, 5 + i) + " $$$ !!! ###" * (20 + i) for i in range(200)]
    assert set(stage("quality", texts)) == set(range(0, 200, 2))


def test_shared_passages_go_once(stage):
    found = stage("unique_lines", [PASSAGE + "\nfirst", "before\n" + PASSAGE, PASSAGE, None, "", "alone"])
    assert sorted(found) == [0, 1, 3, 4, 5]
    assert found[1]["text"] == "before" and found[1]["n_chars"] == 6 and found[1]["new"] == "n"
    assert found[3]["text"] is None and found[0]["text"] == PASSAGE + "\nfirst"


def test_one_document_of_each_group_stays(stage):
    text = prose(1, 200)
    assert sorted(stage("near_duplicates", [text, text + " more", prose(2), None, "", text])) == [0, 2, 3, 4]


def test_benchmark_text_goes(stage):
    found = stage("benchmarks", ["before " + ITEM.upper() + " after", ITEM, prose(3), None, ""])
    assert sorted(found) == [0, 2, 3, 4]
    assert found[0]["text"].split() == ["before", "after"] and found[0]["n_chars"] == len(found[0]["text"])
    assert found[2]["text"] == prose(3) and found[0]["spans"] == "s"


def test_benchmark_text_is_searched_once(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, n_chars long")
    plan = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_packing_holds_every_token(stage, spark):
    texts = [prose(4), None, "", prose(5, 9000)]
    ids = {i: np.frombuffer(x, "<u4").tolist() + [2] for i, x in enumerate(encoder(default_tokenizer()).encode(texts))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in corpus_pipeline.packed(spark, docs, "").orderBy("start").collect():
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert found == ids
