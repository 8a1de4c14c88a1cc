"""Jobs over the targets the active load writes: profiles, duplicates, references, identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.jobs import loads
from landfall.operators import load as loader
from landfall.operators import targets as ops

# References between targets checked for orphans: (child, column, parent, column).
REFERENCES = [
    (("dw", "Payment"), "claim_id", ("dw", "Claim"), "claim_id"),
    (("dw", "Claim"), "member_id", ("dw", "Member"), "member_id"),
    (("dw", "MemberCoverage"), "member_id", ("dw", "Member"), "member_id"),
]
MEMBER_TARGET = ("dw", "Member")


def trimmed(col):
    """Text without leading or trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def loaded(spark: SparkSession, folder: str):
    """Run the active load into a fresh store; return the run and its result."""
    run = loads.table_run(spark, folder)
    return run, loads.load_active_with(run)


def target_values(run: loads.Run, written) -> DataFrame:
    frames = [ops.unpivot(run.store.read(s, t), s, t) for s, t in sorted(written, key=str)]
    empty = run.spark.createDataFrame(
        [], "DestinationSchema string, DestinationTable string, ColumnIndex int, "
            "DestinationColumn string, Value string, NumKey " + ops.EXACT_KEY + ", FloatKey double")
    return loads.union_all(frames, empty)


def loaded_rows(spark: SparkSession, result: loader.LoadResult) -> DataFrame:
    """Rows of each target that was empty before the load, from the load's own counts of its files."""
    feeding = spark.createDataFrame([(*target, i) for target, ids in result.survivors.items() for i in ids],
                                    "DestinationSchema string, DestinationTable string, Id int")
    files = result.audit.select("Id", "SourcePath", "SourceDataCount").distinct()
    return files.join(F.broadcast(feeding), "Id").groupBy("DestinationSchema", "DestinationTable").agg(
        F.sum("SourceDataCount").alias("Rows"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    run, result = loaded(spark, folder)
    return ops.column_profile(target_values(run, result.written))


def column_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    run, result = loaded(spark, folder)
    return ops.column_distinct_approx(target_values(run, result.written))


def column_top_values(spark: SparkSession, folder: str) -> DataFrame:
    run, result = loaded(spark, folder)
    return ops.column_top_values(target_values(run, result.written), rows=loaded_rows(spark, result))


def duplicate_record_detection(spark: SparkSession, folder: str) -> DataFrame:
    run, result = loaded(spark, folder)
    frames = [ops.row_tuples(run.store.read(s, t), s, t) for s, t in sorted(result.written, key=str)]
    empty = spark.createDataFrame([], "DestinationSchema string, DestinationTable string, _row array<string>")
    return ops.duplicate_tuples(loads.union_all(frames, empty))


def target_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of each target's leading column (its first writer's first mapping row)."""
    run = loads.table_run(spark, folder)
    ents, matched = loads.selection(run, loads.lake_active(run))
    run = run.staged(ents, matched, numbered=False)
    result = loader.run_load(run.spark, run.zone, ents, matched, run.store, run.audit_path)
    first_writer = {}
    for e in ents:
        if e.valid and e.id in matched.ids and e.mapping.columns:
            first_writer.setdefault(e.target, e)
    kept = {i for ids in result.survivors.values() for i in ids}
    frames = []
    for e in ents:
        if e.id not in kept:
            continue
        key = first_writer[e.target].mapping.columns[0].name
        c = loads.cells(run, [e], matched, numbered=False)
        frames.append(c.where(F.col("DestinationColumn") == F.lit(key)).select(
            "DestinationSchema", "DestinationTable", F.lit(key).alias("KeyColumn"), "Value", "FullFilePath"))
    empty = spark.createDataFrame([], "DestinationSchema string, DestinationTable string, KeyColumn string, "
                                      "Value string, FullFilePath string")
    return ops.key_duplicates(loads.union_all(frames, empty))


def cross_target_orphans(spark: SparkSession, folder: str, references=REFERENCES) -> DataFrame:
    run, result = loaded(spark, folder)
    frames = []
    for child, ccol, parent, pcol in references:
        cdf, pdf = run.store.read(*child), run.store.read(*parent)
        if cdf is None or pdf is None or ccol not in cdf.columns or pcol not in pdf.columns:
            continue
        frames.append(ops.orphans(cdf, ccol, pdf, pcol).select(
            F.lit(".".join(child)).alias("ChildTable"), F.lit(ccol).alias("ChildColumn"),
            F.lit(".".join(parent)).alias("ParentTable"), "Value", "ChildRows"))
    empty = spark.createDataFrame([], "ChildTable string, ChildColumn string, ParentTable string, "
                                      "Value string, ChildRows bigint")
    return loads.union_all(frames, empty)


def member_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster member ids linked by a shared email or by a shared name and birth date."""
    run, result = loaded(spark, folder)
    members = run.store.read(*MEMBER_TARGET)
    empty = spark.createDataFrame([], "member_id bigint, ClusterId bigint, ClusterSize bigint")
    if members is None or "member_id" not in members.columns:
        return empty
    rows = members.where(F.col("member_id").isNotNull())
    ids = rows.select(F.col("member_id").alias("id")).distinct()
    links = []
    if "email" in rows.columns:
        email = F.lower(trimmed(F.col("email")))
        links.append(rows.where(email.isNotNull()).select(
            F.concat(F.lit("e:"), email).alias("key"), F.col("member_id").alias("id")))
    if "full_name" in rows.columns and "birth_date" in rows.columns:
        name = F.regexp_replace(F.lower(trimmed(F.col("full_name"))), r"\s+", " ")
        links.append(rows.where(name.isNotNull() & F.col("birth_date").isNotNull()).select(
            F.concat(F.lit("n:"), name, F.lit("|"), F.col("birth_date").cast("string")).alias("key"),
            F.col("member_id").alias("id")))
    link_df = loads.union_all(links, spark.createDataFrame([], "key string, id bigint"))
    labels = ops.connected_components(spark, ids, link_df)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ClusterSize"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("member_id"), F.col("label").alias("ClusterId"), "ClusterSize")


CLAIM_TARGET, COVERAGE_TARGET = ("dw", "Claim"), ("dw", "MemberCoverage")


def uncovered_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows of the active load for services on days when the member had no coverage.

    Only the two targets' entities are loaded.  Id, FullFilePath and RecordNo say where a claim came from.
    """
    run = loads.table_run(spark, folder)
    target = F.struct("DestinationSchema", "DestinationTable")
    wanted = [F.struct(F.lit(s), F.lit(t)) for s, t in (CLAIM_TARGET, COVERAGE_TARGET)]
    ents, matched = loads.selection(run, loads.lake_active(run).where(target.isin(*wanted)))
    run = run.staged(ents, matched)
    result = loader.run_load(spark, run.zone, ents, matched, run.store, run.audit_path)

    def rows(of, columns):
        """The target's rows with their origin; columns it lacks are NULL."""
        kept = [e for e in ents if e.id in result.survivors.get(of, [])]
        frames = []
        for e in kept:
            frame, _ = loader.entity_frame(spark, run.zone, e, matched[e.id], numbered=True)
            typed = loads.convert.target_row(frame, ["FullFilePath", "RecordNo"], e.mapping)
            frames.append(typed.select(F.lit(e.id).alias("Id"), "FullFilePath", "RecordNo", *[
                (F.col(f"`{c}`") if c in typed.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]))
        fields = ", ".join(f"{c} {t}" for c, t in columns.items())
        return loads.union_all(frames, spark.createDataFrame([], f"Id int, FullFilePath string, RecordNo bigint, {fields}"))

    claims = rows(CLAIM_TARGET, {"claim_id": "bigint", "member_id": "bigint", "service_date": "date"})
    coverage = rows(COVERAGE_TARGET, {"member_id": "bigint", "coverage_start": "date", "coverage_end": "date"})
    return ops.uncovered(claims, coverage).select(
        "Id", "FullFilePath", "RecordNo", "claim_id", "member_id", "service_date")
