"""Analyses over the landing-zone inventory: copies, lateness, orphans, gaps.

Inputs are *listed* files (FileName, FullFilePath, LastModifiedDateTime, ...) as given by
:func:`landfall.sources.landing.visible_files` or :func:`list_landing`, entities from the
control table, and the audit log.  Joins between files and entities are equi-joins on a
file name; entities are configuration-sized, so Spark broadcasts them once the planner
has checked their size, and the file side never shuffles for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.audit import audit_dedup, is_success, last_successful_load
from landfall.sources.landing import csv_only

# Folder dates: three folders yyyy/mm/dd, or one folder load_date=yyyy-mm-dd.
FOLDER_DATE = r"/(?:\d{4}/\d{2}/\d{2}|load_date=\d{4}-\d{2}-\d{2})(?=/)"


def folded(col: Column) -> Column:
    """Name compared trimmed and ignoring case."""
    return F.lower(F.trim(col))


def latest_file_per_name(csv_files: DataFrame) -> DataFrame:
    """Newest copy of each CSV file name (ties: larger path) and how many copies exist."""
    newest = F.struct("LastModifiedDateTime", "FullFilePath")
    return csv_files.groupBy("FileName").agg(
        F.max(newest).alias("_n"), F.count(F.lit(1)).alias("Copies")
    ).select(
        "FileName", F.col("_n.FullFilePath").alias("FullFilePath"),
        F.col("_n.LastModifiedDateTime").alias("LastModifiedDateTime"), "Copies",
    )


def folder_date(path: Column) -> Column:
    """The last business date a path names (yyyy/mm/dd or load_date=...), NULL if none or invalid."""
    last = F.try_element_at(F.regexp_extract_all(path, F.lit(FOLDER_DATE), 0), F.lit(-1))
    digits = F.regexp_replace(last, r"[^0-9]", "")
    text = F.concat_ws("-", F.substr(digits, F.lit(1), F.lit(4)),
                       F.substr(digits, F.lit(5), F.lit(2)), F.substr(digits, F.lit(7), F.lit(2)))
    return F.when(last.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def late_file_detection(listed: DataFrame, days: int = 7) -> DataFrame:
    """Files modified more than ``days`` days after the business date in their path."""
    dated = listed.select(
        "FullFilePath", "FileName", folder_date(F.col("FullFilePath")).alias("FolderDate"),
        "LastModifiedDateTime",
    ).where(F.col("FolderDate").isNotNull())
    late = dated.withColumn(
        "DaysLate", F.datediff(F.to_date("LastModifiedDateTime"), F.col("FolderDate")).cast("int")
    )
    return late.where(F.col("DaysLate") > days)


def orphan_files(csv_files: DataFrame, entities: DataFrame) -> DataFrame:
    """CSV files no entity will pick up, with a hint at the near-miss rule name."""
    names = entities.where(F.col("SourceTable").isNotNull()).select(
        F.col("SourceTable").alias("FileName")).distinct()
    orphans = csv_files.join(names, "FileName", "left_anti")
    hints = entities.where(F.col("SourceTable").isNotNull()).groupBy(
        folded(F.col("SourceTable")).alias("_key")
    ).agg(F.min("SourceTable").alias("Hint"))
    return orphans.join(
        hints, folded(orphans["FileName"]) == hints["_key"], "left"
    ).select("FullFilePath", "FileName", "Hint")


def entity_file_match(entities: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Every (entity, CSV file) with FileName equal to SourceTable exactly."""
    return entities.join(
        csv_files.select("FileName", "FullFilePath", "LastModifiedDateTime"),
        entities["SourceTable"] == F.col("FileName"),
    ).drop("FileName")


def missing_source_files(
    selected: DataFrame, csv_files: DataFrame, listed: DataFrame
) -> DataFrame:
    """Selected entities without any CSV file named exactly as their SourceTable.

    NearMatches counts listed files of any extension whose name equals the SourceTable
    once both are trimmed and case-folded.
    """
    missing = selected.join(
        csv_files.select(F.col("FileName").alias("SourceTable")).distinct(),
        "SourceTable", "left_anti",
    )
    near = listed.groupBy(folded(F.col("FileName")).alias("_key")).agg(
        F.count(F.lit(1)).alias("_near")
    )
    return missing.join(near, folded(missing["SourceTable"]) == near["_key"], "left").select(
        "Id", "SourceTable", "DestinationTable",
        F.coalesce(F.col("_near"), F.lit(0)).cast("bigint").alias("NearMatches"),
    )


def audit_by_file(audit: DataFrame) -> DataFrame:
    """Per (DestinationTable, SourcePath): attempts, last attempt, success facts."""
    runs = audit_dedup(audit).where(F.col("SourcePath").isNotNull())
    latest = F.struct("LoadStartDate", "RunId")
    ok = is_success()
    return runs.groupBy("DestinationTable", "SourcePath").agg(
        F.count(F.lit(1)).alias("Attempts"),
        F.max_by("Status", latest).alias("LastStatus"),
        F.max_by("RunId", latest).alias("LastRunId"),
        F.max(latest)["LoadStartDate"].alias("LastStart"),
        F.bool_or(ok).alias("Done"),
        F.max_by("SourceDataCount", F.when(ok, latest)).alias("AuditedCount"),
        F.max_by("DestinationDataCount", F.when(ok, latest)).alias("AuditedLoaded"),
    )


def selected_pairs(selected: DataFrame, csv_files: DataFrame) -> DataFrame:
    """(selected entity, matched CSV file) pairs with the file's path and time."""
    return entity_file_match(
        selected.select("Id", "SourceTable", "DestinationSchema", "DestinationTable"), csv_files
    )


def _pairs_with_audit(pairs: DataFrame, audit: DataFrame) -> DataFrame:
    per_file = audit_by_file(audit).withColumnRenamed("DestinationTable", "_dt")
    return pairs.join(
        per_file,
        (pairs["DestinationTable"] == per_file["_dt"])
        & (pairs["FullFilePath"] == per_file["SourcePath"]),
        "left",
    )


def unaudited_files(pairs: DataFrame, audit: DataFrame) -> DataFrame:
    """Pairs with no successful audit row for their file and target."""
    joined = _pairs_with_audit(pairs, audit)
    return joined.where(~F.coalesce(F.col("Done"), F.lit(False))).select(
        "Id", "DestinationTable", "FullFilePath",
        F.coalesce(F.col("Attempts"), F.lit(0)).cast("bigint").alias("Attempts"),
        "LastStatus",
    )


def audit_gaps(audit: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Files newer than a target's last successful load of their name, without a later audit row.

    The audit is reduced to one row per (target, name) and per (target, path) before the joins.
    """
    last = audit.where(is_success()).groupBy("DestinationTable", "SourceTable").agg(
        F.max("LoadStartDate").alias("LastSuccess"))
    mentioned = audit.where(F.col("SourcePath").isNotNull()).groupBy(
        "DestinationTable", F.col("SourcePath").alias("FullFilePath")).agg(F.max("LoadStartDate").alias("_mentioned"))
    files = csv_files.select(F.col("FileName").alias("SourceTable"), "FullFilePath", "LastModifiedDateTime").distinct()
    newer = files.join(last, "SourceTable").where(F.col("LastModifiedDateTime") > F.col("LastSuccess"))
    return newer.join(mentioned, ["DestinationTable", "FullFilePath"], "left").where(
        F.col("_mentioned").isNull() | (F.col("_mentioned") <= F.col("LastSuccess"))
    ).select("DestinationTable", "SourceTable", "FullFilePath", "LastModifiedDateTime", "LastSuccess")


def source_target_reconciliation(
    pairs: DataFrame, audit: DataFrame, record_counts: DataFrame
) -> DataFrame:
    """Compare the counts a pair's last successful audit row claims with the file now."""
    joined = _pairs_with_audit(pairs, audit).join(
        record_counts.select("FullFilePath", F.col("Records").alias("ActualRecords")),
        "FullFilePath", "left",
    )
    actual = F.coalesce(F.col("ActualRecords"), F.lit(0)).cast("bigint")
    return joined.select(
        "Id", "FullFilePath", actual.alias("ActualRecords"), "AuditedCount", "AuditedLoaded",
        F.coalesce(
            (F.col("AuditedCount") == actual) & (F.col("AuditedLoaded") == actual), F.lit(False)
        ).alias("Agrees"),
    )


def target_freshness(pairs: DataFrame, audit: DataFrame) -> DataFrame:
    """Per target with matched files: newest file versus the last successful load."""
    newest = pairs.groupBy("DestinationTable").agg(
        F.max("LastModifiedDateTime").alias("NewestFile")
    )
    last = last_successful_load(audit).select("DestinationTable", "LastSuccessEnd")
    joined = newest.join(last, "DestinationTable", "left")
    stale = F.col("LastSuccessEnd").isNull() | (F.col("LastSuccessEnd") < F.col("NewestFile"))
    hours = F.timestamp_diff(
        "MICROSECOND", F.col("LastSuccessEnd"), F.col("NewestFile")
    ).cast("double") / F.lit(3_600_000_000.0)
    return joined.select(
        "DestinationTable", "NewestFile", "LastSuccessEnd", stale.alias("Stale"),
        F.when(~stale, F.lit(0.0))
        .when(F.col("LastSuccessEnd").isNotNull(), hours)
        .alias("HoursBehind"),
    )


def file_extension_filter(listed: DataFrame) -> DataFrame:
    return csv_only(listed).select("FileName", "FullFilePath")
