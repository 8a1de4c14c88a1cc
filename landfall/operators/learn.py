"""Learning from landed files and past loads.

Layout classifier: every file is summarised by a profile of its records: the share of
records of each width, and per field position the share of values that are present,
integer-like, decimal-like, date-like or words.  A label's centroid is the mean profile
of its training files; a file is assigned to the nearest centroid.  Training files are scored
leave-one-out (their own profile removed from their label's centroid), which gives
honest out-of-fold predictions without refitting.

Failure model: a logistic regression (Spark MLlib) over past audit rows, predicting
whether a load fails or stops from its size and the history of its target and file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import scratch_folder

KINDS = {
    "int": r"^\s*[+-]?\d+\s*$",
    "dec": r"^\s*[+-]?\d*\.\d+\s*$",
    "date": r"^\s*\d{4}-\d{2}-\d{2}",
    "word": r"^\s*[A-Za-z][A-Za-z .,'-]*\s*$",
}


def file_profiles(records: DataFrame) -> DataFrame:
    """What share of a file's records has a feature: (FullFilePath, Feature, Share), without shares of 0.

    Features are the records' widths and, for each field position, that a value is present or of one of KINDS.
    """
    widths = records.groupBy("FullFilePath", F.concat(F.lit("w"), F.size("Fields")).alias("Feature")).agg(
        F.count("*").alias("_n"))
    values = records.select("FullFilePath", F.posexplode("Fields").alias("_at", "_value")).where("_value IS NOT NULL")
    by_field = values.groupBy("FullFilePath", "_at").agg(
        F.count("*").alias("present"), *[F.count_if(F.col("_value").rlike(p)).alias(kind) for kind, p in KINDS.items()])
    kinds = by_field.select("FullFilePath", F.inline(F.array(*[
        F.struct(F.concat(F.lit("p"), "_at", F.lit(f"_{kind}")).alias("Feature"), F.col(kind).alias("_n"))
        for kind in ("present", *KINDS)])))
    sizes = records.groupBy("FullFilePath").agg(F.count("*").alias("_records"))
    return widths.unionByName(kinds).where("_n > 0").join(sizes, "FullFilePath").select(
        "FullFilePath", "Feature", (F.col("_n") / F.col("_records")).alias("Share"))


def classify_layouts(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Nearest-centroid labels for every profiled file.

    ``labels``: (FullFilePath, Label) for training files.  Returns FullFilePath,
    Predicted, Confidence, where training files are scored out of fold.  Distances follow
    from products of profiles with the labels' sums, so features may be any number.
    Labels are few; their sizes and lengths enter the scoring expression as constants.
    """
    spark = profiles.sparkSession
    folder = scratch_folder(spark, "profiles")
    profiles.write.parquet(folder)
    profiles = spark.read.parquet(folder)
    train = profiles.join(labels, "FullFilePath")
    sums = train.groupBy("Label", "Feature").agg(F.sum("Share").alias("_sum"))
    sizes = train.groupBy("Label").agg(F.count_distinct("FullFilePath").alias("_files"))
    known = sums.groupBy("Label").agg(F.sum(F.col("_sum") * F.col("_sum")).alias("_square")).join(sizes, "Label").collect()

    products = profiles.join(sums, "Feature").groupBy("FullFilePath", "Label").agg(
        F.sum(F.col("Share") * F.col("_sum")).alias("_product"))
    by_label = products.groupBy("FullFilePath").agg(
        F.map_from_entries(F.collect_list(F.struct("Label", "_product"))).alias("_products"))
    files = profiles.groupBy("FullFilePath").agg(F.sum(F.col("Share") * F.col("Share")).alias("_square")).join(
        labels, "FullFilePath", "left").join(by_label, "FullFilePath", "left")
    dists = []
    for lab in known:
        # A training file is taken out of its own label's sum.
        own = F.coalesce(F.col("Label") == lab["Label"], F.lit(False)).cast("double")
        n = lab["_files"] - own
        product = F.coalesce(F.try_element_at("_products", F.lit(lab["Label"])), F.lit(0.0))
        to_sum = product - own * F.col("_square")
        sum_square = lab["_square"] - own * (2 * product - F.col("_square"))
        square = F.col("_square") - 2 * to_sum / n + sum_square / (n * n)
        # Rounded, so that equal layouts tie.
        distance = F.round(F.sqrt(F.greatest(F.lit(0.0), square)), 6)
        dists.append(F.when(n > 0, F.struct(distance.alias("d"), F.lit(lab["Label"]).alias("label"))))
    if not dists:
        return files.select("FullFilePath", F.lit(None).cast("string").alias("Predicted"),
                            F.lit(None).cast("double").alias("Confidence"))
    ranked = files.select("FullFilePath", F.array_sort(F.filter(F.array(*dists), lambda x: x.isNotNull())).alias("_r"))
    d1, d2 = F.try_element_at("_r", F.lit(1))["d"], F.try_element_at("_r", F.lit(2))["d"]
    confidence = F.when(d2.isNull(), F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - d1 / (d2 + F.lit(1e-9)))))
    return ranked.select("FullFilePath", F.try_element_at("_r", F.lit(1))["label"].alias("Predicted"), confidence.alias("Confidence"))


def failure_features(frame: DataFrame) -> DataFrame:
    """Numeric features of a load: its size and its target's and file name's history."""
    return frame.select(
        "*",
        F.log1p(F.coalesce(F.col("Records"), F.lit(0)).cast("double")).alias("f_size"),
        F.coalesce(F.col("target_rate"), F.lit(PRIOR_RATE)).alias("f_target"),
        F.coalesce(F.col("name_rate"), F.lit(PRIOR_RATE)).alias("f_name"),
    )


#: Failure rate assumed for a target or file name without earlier loads, and its weight in loads.
PRIOR_RATE, PRIOR_LOADS = 0.1, 2.0


def smoothed_rate(failures: Column, loads: Column) -> Column:
    return (failures + F.lit(PRIOR_RATE * PRIOR_LOADS)) / (loads + F.lit(PRIOR_LOADS))


def earlier_rates(runs: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and Day: the failure rate of the key's loads on earlier days.

    ``runs`` has Day and label (1.0 for a failure).  Loads are summed by day before they are
    put in order, so a key costs one row per day, however often it was loaded.
    """
    daily = runs.where("Day IS NOT NULL").groupBy(key, "Day").agg(
        F.sum("label").alias("_failures"), F.count("*").alias("_loads"))
    before = Window.partitionBy(key).orderBy("Day").rowsBetween(Window.unboundedPreceding, -1)
    failures, loads = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("_failures", "_loads"))
    return daily.select(key, "Day", smoothed_rate(failures, loads).alias(name))


def training_features(runs: DataFrame) -> DataFrame:
    """Features of past loads, from what was known before each load's day."""
    return failure_features(
        runs.join(earlier_rates(runs, "DestinationTable", "target_rate"), ["DestinationTable", "Day"], "left")
        .join(earlier_rates(runs, "FileName", "name_rate"), ["FileName", "Day"], "left"))
