"""Jobs over the load audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall import tables
from landfall.operators import audit as ops


def audit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ops.audit_dedup(tables.audit_log(spark, folder))


def last_successful_load(spark: SparkSession, folder: str) -> DataFrame:
    return ops.last_successful_load(tables.audit_log(spark, folder))


def audit_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.audit_failure_summary(tables.audit_log(spark, folder))


def audit_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return ops.audit_count_mismatch(tables.audit_log(spark, folder))


def load_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.load_duration_stats(tables.audit_log(spark, folder))


def load_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.load_duration_quantiles(tables.audit_log(spark, folder))


def audit_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return ops.audit_daily_volume(tables.audit_log(spark, folder))


def load_volume_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return ops.load_volume_anomaly(tables.audit_log(spark, folder))


def audit_path_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return ops.audit_path_backfill(
        tables.audit_log(spark, folder), tables.landing_files(spark, folder))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating the
# same results; the test suite compares each job with it.
_RUNS = "(SELECT DISTINCT * FROM load_audit)"
_OK = "lower(trim(Status)) = 'success'"
_FAILED = "lower(trim(Status)) = 'failed'"
_SECONDS = "(epoch_us(LoadEndDate) - epoch_us(LoadStartDate)) / 1000000.0"

AUDIT_DEDUP_SQL = f"SELECT * FROM {_RUNS}"

LAST_SUCCESSFUL_LOAD_SQL = f"""
SELECT DestinationTable,
       count(*) FILTER (WHERE {_OK}) AS SuccessfulLoads,
       max(LoadEndDate) FILTER (WHERE {_OK}) AS LastSuccessEnd,
       arg_max_null(SourcePath, (LoadEndDate, RunId)) FILTER (WHERE {_OK} AND LoadEndDate IS NOT NULL) AS LastSuccessPath
FROM {_RUNS} GROUP BY DestinationTable
"""

AUDIT_FAILURE_SUMMARY_SQL = f"""
SELECT DestinationTable, count(*) AS Loads,
       count(*) FILTER (WHERE {_OK}) AS Succeeded,
       count(*) FILTER (WHERE {_FAILED}) AS Failed,
       count(*) FILTER (WHERE Status IS NULL) AS Stopped,
       count(*) FILTER (WHERE Status IS NOT NULL AND NOT {_OK} AND NOT {_FAILED}) AS Other,
       (count(*) FILTER (WHERE {_FAILED}) + count(*) FILTER (WHERE Status IS NULL)) / count(*) AS FailureRate
FROM {_RUNS} GROUP BY DestinationTable
"""

AUDIT_COUNT_MISMATCH_SQL = f"""
SELECT RunId, SourceTable, DestinationTable, SourceDataCount, DestinationDataCount,
       SourceDataCount - DestinationDataCount AS Difference
FROM {_RUNS}
WHERE {_OK} AND (DestinationDataCount IS NULL OR DestinationDataCount <> SourceDataCount)
"""

LOAD_DURATION_STATS_SQL = f"""
SELECT DestinationTable, count(*) AS Loads, min({_SECONDS}) AS MinSeconds, max({_SECONDS}) AS MaxSeconds,
       avg({_SECONDS}) AS AvgSeconds,
       CASE WHEN sum({_SECONDS}) = 0 THEN NULL ELSE sum(SourceDataCount) / sum({_SECONDS}) END AS RowsPerSecond
FROM {_RUNS} WHERE LoadStartDate IS NOT NULL AND LoadEndDate IS NOT NULL
GROUP BY DestinationTable
"""

AUDIT_DAILY_VOLUME_SQL = f"""
SELECT CAST(LoadStartDate AS DATE) AS Day, DestinationTable, count(*) AS Loads,
       sum(SourceDataCount) AS SourceRows, coalesce(sum(DestinationDataCount), 0) AS LoadedRows,
       count(*) FILTER (WHERE {_FAILED} OR Status IS NULL) AS FailedLoads
FROM {_RUNS} GROUP BY ALL
"""

LOAD_VOLUME_ANOMALY_SQL = f"""
WITH r AS (SELECT RunId, DestinationTable, SourceDataCount FROM {_RUNS}),
m AS (SELECT DestinationTable, median(SourceDataCount) AS Median, count(*) AS n FROM r GROUP BY ALL),
d AS (SELECT r.*, m.Median, m.n FROM r JOIN m USING (DestinationTable)),
mad AS (SELECT DestinationTable, median(abs(SourceDataCount - Median)) AS MAD FROM d GROUP BY ALL),
z AS (SELECT d.*, (SourceDataCount - Median) / (1.4826 * MAD) AS RobustZ
      FROM d JOIN mad USING (DestinationTable) WHERE n >= 5 AND MAD > 0)
SELECT RunId, DestinationTable, SourceDataCount, CAST(Median AS DOUBLE) AS Median, RobustZ
FROM z WHERE abs(RobustZ) > 3.5
"""

AUDIT_PATH_BACKFILL_SQL = f"""
SELECT a.RunId, a.SourceTable, a.DestinationTable, a.LoadStartDate,
       arg_max_null(f.FullFilePath, (f.LastModifiedDateTime, f.FullFilePath)) AS InferredPath,
       count(f.FullFilePath) AS Candidates
FROM {_RUNS} a LEFT JOIN landing_files f
  ON f.FileName = a.SourceTable AND f.LastModifiedDateTime <= a.LoadStartDate
WHERE a.SourcePath IS NULL
GROUP BY a.RunId, a.SourceTable, a.DestinationTable, a.LoadStartDate
"""
