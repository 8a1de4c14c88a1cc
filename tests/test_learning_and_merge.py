"""Open-ended jobs: keyed merges against a direct merge, classifier accuracy held out."""

import os

import pytest
from pyspark.sql import functions as F

from landfall import tables
from landfall.jobs import inventory, learn, loads
from landfall.operators import learn as operators


def test_merge_by_key_keeps_latest_delivery(spark):
    # Made-up target rows and two deliveries; the later delivery of a key wins.
    current = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    delivered = spark.createDataFrame(
        [(2, "b2", 1), (2, "b3", 2), (4, "d", 1), (None, "x", 1), (3, "c", 1)],
        "k bigint, v string, o int",
    ).withColumn("_order", F.struct("o")).drop("o")
    merged, facts = loads.merge_by_key(current, delivered, "k")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a"), (2, "b3"), (3, "c"), (4, "d")]
    got = {r["k"]: (r["Inserted"], r["Updated"]) for r in facts.collect()}
    assert got == {2: (False, True), 3: (False, False), 4: (True, False)}


def test_merge_keeps_every_coverage_of_a_member(spark):
    # Made-up coverage rows: one member with several plans, and an open start date.
    schema = "member bigint, plan string, start string, premium int"
    current = spark.createDataFrame([(1, "A", "2024", 5), (1, "B", None, 6), (1, "B", None, 6), (2, "A", "2024", 7)], schema)
    delivered = spark.createDataFrame([(1, "A", "2024", 8), (1, "B", None, 6), (1, "C", "2024", 9)], schema).withColumn(
        "_order", F.struct(F.lit(1)))
    merged, facts = loads.merge_by_key(current, delivered, "member", "plan", "start")
    assert sorted(merged.select("member", "plan", "premium").collect()) == [
        (1, "A", 8), (1, "B", 6), (1, "C", 9), (2, "A", 7)]
    assert {r["plan"]: (r["Inserted"], r["Updated"]) for r in facts.collect()} == {
        "A": (False, True), "B": (False, False), "C": (True, False)}


def test_keyed_upsert_updates_loaded_rows(spark, data_root):
    rows = {r.DestinationTable: r for r in loads.keyed_upsert_load(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert rows["MemberCoverage"].KeyColumn == "member_id,plan_code,coverage_start"
    assert rows["Member"].Updated > 0
    assert all(r.Rows >= r.Inserted for r in rows.values())


def _right(spark, folder, predictions, expected_col):
    ents = tables.entities(spark, folder)
    same_target = ents.alias("a").join(ents.alias("b"), ["DestinationSchema", "DestinationTable"]).select(
        F.col("a.SourceTable").alias("_exp"), F.col("b.SourceTable").alias("Predicted")).distinct()
    checked = predictions.join(same_target.withColumn("_ok", F.lit(True)),
                              (predictions[expected_col] == same_target["_exp"])
                              & (predictions["Predicted"] == same_target["Predicted"]), "left")
    row = checked.agg(F.count(F.lit(1)), F.count_if(F.coalesce("_ok", F.lit(False)))).collect()[0]
    return row[1] / row[0] if row[0] else 1.0


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1"])
def test_layout_classifier_held_out_accuracy(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    pred = learn.file_layout_classifier(spark, folder).cache()
    assert pred.where((F.col("Confidence") < 0) | (F.col("Confidence") > 1)).count() == 0
    matched = inventory.entity_file_match(spark, folder).groupBy("FullFilePath").agg(
        F.min("SourceTable").alias("Expected"))
    labels = matched.select(F.col("Expected").alias("Label")).distinct()
    trained = pred.join(matched, "FullFilePath")
    assert _right(spark, folder, trained, "Expected") >= 0.95
    stem = F.lower(F.trim(F.regexp_replace("FileName", r"\.[^.]*$", "")))
    near = pred.join(matched, "FullFilePath", "left_anti").withColumn("_stem", stem).join(
        labels.withColumn("_stem", F.lower(F.regexp_replace("Label", r"\.[^.]*$", ""))), "_stem"
    ).withColumnRenamed("Label", "Expected")
    assert _right(spark, folder, near, "Expected") >= 0.9


def test_failure_model_scores_pending_loads(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = learn.load_failure_model(spark, folder).collect()
    assert scored
    assert all(0.0 <= r.FailureProbability <= 1.0 for r in scored)
    assert len({(r.DestinationTable, r.FullFilePath) for r in scored}) == len(scored)


def test_failure_features_ignore_the_outcome_they_predict(spark):
    # Made-up loads of one target on three days; only the last outcome differs.
    def features(last):
        runs = spark.createDataFrame(
            [("T", "a", "2024-01-01", 10, 1.0), ("T", "a", "2024-01-02", 10, 0.0), ("T", "a", "2024-01-03", 10, last),
             ("T", "a", None, 10, 0.0)],
            "DestinationTable string, FileName string, Day string, Records bigint, label double")
        rows = operators.training_features(runs).collect()
        return {r.Day: (round(r.f_target, 6), round(r.f_name, 6)) for r in rows}

    assert features(0.0) == features(1.0)
    assert features(1.0) == {None: (0.1, 0.1), "2024-01-01": (0.1, 0.1), "2024-01-02": (0.4, 0.4), "2024-01-03": (0.3, 0.3)}
