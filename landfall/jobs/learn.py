"""Learning jobs: file layout classification and load failure prediction."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables
from landfall.jobs import inventory as inv_jobs
from landfall.operators import audit as audit_ops
from landfall.operators import inventory as inv_ops
from landfall.operators import learn
from landfall.sources import landing, records


def file_layout_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the rule (SourceTable) whose file layout each listed file matches.

    Training files: listed CSV files matched to an entity, labelled with the matched
    SourceTable (the smallest if several).  Every listed file with a record is scored,
    using features from its lines only.
    """
    listed = inv_jobs.listed_files(spark, folder)
    lines = landing.lines_with_paths(listed, tables.landed_lines(spark, folder))
    recs = records.records_from_lines(lines, numbered=False)
    profiles = learn.file_profiles(recs)
    matched = inv_ops.entity_file_match(tables.entities(spark, folder), landing.csv_only(listed))
    labels = matched.groupBy("FullFilePath").agg(F.min("SourceTable").alias("Label"))
    scored = learn.classify_layouts(profiles, labels)
    return scored.join(listed.select("FullFilePath", "FileName"), "FullFilePath").select(
        "FullFilePath", "FileName", "Predicted", "Confidence")


FAILURE_FEATURES = ["f_size", "f_target", "f_name"]


def load_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score pending loads (listed files a target has never loaded successfully) for failure risk.

    A logistic regression is trained on past audit rows (label: Failed or stopped), with
    the load's size and the smoothed failure rates of its target and file name as
    features; for training, only loads of earlier days count.  Pending loads pair a listed file with each target that has loaded a file
    of that name before but has no successful audit row for this path.
    """
    runs = audit_ops.audit_dedup(tables.audit_log(spark, folder))
    bad = (audit_ops.status_is("failed") | F.col("Status").isNull()).cast("double")
    past = runs.select("DestinationTable", F.col("SourceTable").alias("FileName"), F.to_date("LoadStartDate").alias("Day"),
                       F.col("SourceDataCount").alias("Records"), bad.alias("label"))
    rate = learn.smoothed_rate(F.sum("label"), F.count(F.lit(1)))
    target_hist = past.groupBy("DestinationTable").agg(rate.alias("target_rate"))
    name_hist = past.groupBy("FileName").agg(rate.alias("name_rate"))
    train = learn.training_features(past)
    assembler = VectorAssembler(inputCols=FAILURE_FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.1)]).fit(train)

    listed = inv_jobs.listed_files(spark, folder)
    counts = records.records_from_lines(
        landing.lines_with_paths(listed, tables.landed_lines(spark, folder)), numbered=False
    ).groupBy("FullFilePath").agg(F.count(F.lit(1)).alias("Records"))
    targets_by_name = runs.select(F.col("SourceTable").alias("FileName"), "DestinationTable").distinct()
    done = runs.where(audit_ops.is_success() & F.col("SourcePath").isNotNull()).select(
        "DestinationTable", F.col("SourcePath").alias("FullFilePath")).distinct()
    pending = (
        listed.select("FileName", "FullFilePath").join(targets_by_name, "FileName")
        .join(done, ["DestinationTable", "FullFilePath"], "left_anti")
        .join(counts, "FullFilePath", "left")
        .join(target_hist, "DestinationTable", "left").join(name_hist, "FileName", "left")
    )
    scored = model.transform(learn.failure_features(pending))
    return scored.select(
        "DestinationTable", "FullFilePath", "FileName",
        F.coalesce(F.col("Records"), F.lit(0)).cast("bigint").alias("Records"),
        F.get(vector_to_array(F.col("probability")), 1).alias("FailureProbability"),
        (F.col("prediction") == 1.0).alias("LikelyToFail"),
    )
