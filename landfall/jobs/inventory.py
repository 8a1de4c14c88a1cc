"""Jobs over the landing inventory (landing_files with landed_records as file contents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables
from landfall.operators import content, inventory as ops
from landfall.plans import control
from landfall.session import stored
from landfall.sources import landing, records


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files a load can see: with at least one line, none of the path hidden."""
    return landing.visible_files(tables.landing_files(spark, folder), tables.landed_lines(spark, folder))


def listed_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_only(listed_files(spark, folder))


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines of listed CSV files, keyed by FullFilePath."""
    return landing.lines_with_paths(listed_csv_files(spark, folder), tables.landed_lines(spark, folder))


def csv_records(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    return records.records_from_lines(csv_lines(spark, folder), numbered=numbered)


def file_extension_filter(spark: SparkSession, folder: str) -> DataFrame:
    return ops.file_extension_filter(listed_files(spark, folder))


def entity_file_match(spark: SparkSession, folder: str) -> DataFrame:
    return ops.entity_file_match(tables.entities(spark, folder), listed_csv_files(spark, folder)).select(
        "Id", "SourceTable", "DestinationTable", "FullFilePath")


def latest_file_per_name(spark: SparkSession, folder: str) -> DataFrame:
    return ops.latest_file_per_name(listed_csv_files(spark, folder))


def late_file_detection(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    return ops.late_file_detection(listed_files(spark, folder), days)


def orphan_files(spark: SparkSession, folder: str) -> DataFrame:
    return ops.orphan_files(listed_csv_files(spark, folder), tables.entities(spark, folder))


def missing_source_files(spark: SparkSession, folder: str) -> DataFrame:
    selected = control.lake_active_entities(tables.entities(spark, folder))
    return ops.missing_source_files(selected, listed_csv_files(spark, folder), listed_files(spark, folder))


def _selected_pairs(spark: SparkSession, folder: str) -> DataFrame:
    selected = control.lake_active_entities(tables.entities(spark, folder))
    return ops.selected_pairs(selected, listed_csv_files(spark, folder))


def unaudited_files(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unaudited_files(_selected_pairs(spark, folder), tables.audit_log(spark, folder))


def target_schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Before a load: how the tables behind its targets differ from what the mappings declare.

    Covers the active entities with a valid mapping and at least one matched file; nothing is written.
    """
    entities, mappings = tables.entities(spark, folder), tables.mappings(spark, folder)
    invalid = control.plan_validation(entities, mappings).select("Id")
    matched = entity_file_match(spark, folder).select("Id")
    chosen = control.lake_active_entities(entities).join(invalid, "Id", "left_anti").join(matched, "Id", "left_semi")
    return control.schema_differences(chosen, mappings, tables.target_columns(spark, folder))


def audit_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files that arrived after a target's last successful load of their name and that no later load names.

    A file whose later load failed or stopped is in the audit log and isn't reported.
    """
    return ops.audit_gaps(tables.audit_log(spark, folder), listed_csv_files(spark, folder))


def target_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return ops.target_freshness(_selected_pairs(spark, folder), tables.audit_log(spark, folder))


def source_target_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    counts = content.record_counts(csv_records(spark, folder, numbered=False))
    return ops.source_target_reconciliation(
        _selected_pairs(spark, folder), tables.audit_log(spark, folder), counts)


def repeated_contents(lines: DataFrame) -> DataFrame:
    """Fingerprints of the line sequences of files that may have identical copies.

    Only files sharing an order-blind fingerprint with another file are numbered and
    compared line by line; all other files cost one partial aggregation.  Lines are numbered
    by their hashes, so no text is shuffled.
    """
    shared = stored(content.bag_fingerprints(lines), "shared-contents")
    lines = content.line_hashes(lines.join(shared, "FullFilePath", "left_semi"))
    return content.content_fingerprints(records.number_within_files(
        lines, "FullFilePath", F.shiftright(F.col("LineNo"), records.LINE_BUCKET_BITS),
        [F.col("LineNo")], out="Pos",
    ))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose line sequences are identical, with each group's original and size."""
    return content.redelivered_files(listed_csv_files(spark, folder), repeated_contents(csv_lines(spark, folder)))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return content.csv_scan(csv_records(spark, folder))


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    physical = records.physical_lines(csv_lines(spark, folder))
    return content.file_row_counts(listed_csv_files(spark, folder), physical)


def header_line_detection(spark: SparkSession, folder: str) -> DataFrame:
    lines = csv_lines(spark, folder)
    first = stored(content.lines_of_first_records(lines), "first-lines")
    lines = lines.join(first, ["FullFilePath", "LineNo"], "left_semi")
    recs = records.physical_lines(lines).where(~F.col("Text").rlike(r"^\s*$")).select(
        "FullFilePath", F.struct("LineNo", "Part").alias("_order"),
        records.split_fields(F.col("Text")).alias("Fields"),
    )
    return content.header_line_detection(listed_csv_files(spark, folder), recs, order="_order")


def ragged_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return content.ragged_record_report(csv_records(spark, folder))


def inferred_file_schema(spark: SparkSession, folder: str) -> DataFrame:
    return content.inferred_file_schema(csv_records(spark, folder, numbered=False))


def schema_drift_by_file(spark: SparkSession, folder: str) -> DataFrame:
    plan = control.load_plan(tables.entities(spark, folder), tables.mappings(spark, folder), with_columns=True)
    selected = control.lake_active_entities(plan).select(
        "Id", "SourceTable", "DestinationSchema", "DestinationTable",
        content.needed_fields(F.col("columns")).alias("Needed"))
    pairs = ops.entity_file_match(selected, listed_csv_files(spark, folder)).select(
        "Id", "FullFilePath", "Needed")
    hist = content.width_histogram(csv_records(spark, folder, numbered=False))
    return content.schema_drift_by_file(pairs, hist)


# Reference SQL (DuckDB dialect, tables as views under their own names) stating the
# same results; the test suite compares each job with it.
LISTED_SQL = (
    "SELECT * FROM landing_files WHERE FileId IN (SELECT FileId FROM landed_records) "
    "AND NOT regexp_matches(FullFilePath, '(^|/)[_.]')"
)
LISTED_CSV_SQL = f"SELECT * FROM ({LISTED_SQL}) WHERE ends_with(FileName, '.csv')"
_SELECTED = "SELECT * FROM load_entities WHERE IsActive AND SourceSystem = 'AzureDatalake'"

FILE_EXTENSION_FILTER_SQL = f"SELECT FileName, FullFilePath FROM ({LISTED_CSV_SQL})"

ENTITY_FILE_MATCH_SQL = f"""
SELECT e.Id, e.SourceTable, e.DestinationTable, f.FullFilePath
FROM load_entities e JOIN ({LISTED_CSV_SQL}) f ON f.FileName = e.SourceTable
"""

LATEST_FILE_PER_NAME_SQL = f"""
SELECT FileName, arg_max_null(FullFilePath, (LastModifiedDateTime, FullFilePath)) AS FullFilePath,
       max(LastModifiedDateTime) AS LastModifiedDateTime, count(*) AS Copies
FROM ({LISTED_CSV_SQL}) GROUP BY FileName
"""

LATE_FILE_DETECTION_SQL = f"""
WITH d AS (
  SELECT FullFilePath, FileName, LastModifiedDateTime,
         list_last(regexp_extract_all(FullFilePath || '/', '/(\\d{{4}}/\\d{{2}}/\\d{{2}}|load_date=\\d{{4}}-\\d{{2}}-\\d{{2}})/')) AS m
  FROM ({LISTED_SQL})),
p AS (
  SELECT *, TRY_CAST(substr(regexp_replace(m, '[^0-9]', '', 'g'), 1, 4) || '-' ||
                     substr(regexp_replace(m, '[^0-9]', '', 'g'), 5, 2) || '-' ||
                     substr(regexp_replace(m, '[^0-9]', '', 'g'), 7, 2) AS DATE) AS FolderDate
  FROM d WHERE m IS NOT NULL)
SELECT FullFilePath, FileName, FolderDate, LastModifiedDateTime,
       CAST(CAST(LastModifiedDateTime AS DATE) - FolderDate AS INT) AS DaysLate
FROM p WHERE FolderDate IS NOT NULL AND CAST(LastModifiedDateTime AS DATE) - FolderDate > 7
"""

ORPHAN_FILES_SQL = f"""
SELECT f.FullFilePath, f.FileName,
       (SELECT min(e.SourceTable) FROM load_entities e
         WHERE lower(trim(e.SourceTable)) = lower(trim(f.FileName))) AS Hint
FROM ({LISTED_CSV_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM load_entities e WHERE e.SourceTable = f.FileName)
"""

MISSING_SOURCE_FILES_SQL = f"""
SELECT s.Id, s.SourceTable, s.DestinationTable,
       (SELECT count(*) FROM ({LISTED_SQL}) l WHERE lower(trim(l.FileName)) = lower(trim(s.SourceTable))) AS NearMatches
FROM ({_SELECTED}) s
WHERE NOT EXISTS (SELECT 1 FROM ({LISTED_CSV_SQL}) f WHERE f.FileName = s.SourceTable)
"""

_PAIRS = f"""
SELECT s.Id, s.DestinationTable, f.FullFilePath, f.LastModifiedDateTime
FROM ({_SELECTED}) s JOIN ({LISTED_CSV_SQL}) f ON f.FileName = s.SourceTable
"""
_RUNS = "(SELECT DISTINCT * FROM load_audit)"

UNAUDITED_FILES_SQL = f"""
WITH p AS ({_PAIRS})
SELECT p.Id, p.DestinationTable, p.FullFilePath, count(a.RunId) AS Attempts,
       arg_max_null(a.Status, (a.LoadStartDate, a.RunId)) AS LastStatus
FROM p LEFT JOIN {_RUNS} a ON a.SourcePath = p.FullFilePath AND a.DestinationTable = p.DestinationTable
GROUP BY p.Id, p.DestinationTable, p.FullFilePath
HAVING count(*) FILTER (WHERE lower(trim(a.Status)) = 'success') = 0
"""

AUDIT_GAP_REPORT_SQL = f"""
WITH last AS (
  SELECT DestinationTable, SourceTable, max(LoadStartDate) AS LastSuccess
  FROM load_audit WHERE lower(trim(Status)) = 'success' GROUP BY ALL)
SELECT DISTINCT l.DestinationTable, l.SourceTable, f.FullFilePath, f.LastModifiedDateTime, l.LastSuccess
FROM last l JOIN ({LISTED_CSV_SQL}) f ON f.FileName = l.SourceTable AND f.LastModifiedDateTime > l.LastSuccess
WHERE NOT EXISTS (
  SELECT 1 FROM load_audit a WHERE a.DestinationTable = l.DestinationTable
    AND a.SourcePath = f.FullFilePath AND a.LoadStartDate > l.LastSuccess)
"""

TARGET_FRESHNESS_SQL = f"""
WITH p AS ({_PAIRS}),
n AS (SELECT DestinationTable, max(LastModifiedDateTime) AS NewestFile FROM p GROUP BY ALL),
l AS (SELECT DestinationTable, max(LoadEndDate) AS LastSuccessEnd FROM {_RUNS}
      WHERE lower(trim(Status)) = 'success' GROUP BY ALL)
SELECT n.DestinationTable, n.NewestFile, l.LastSuccessEnd,
       (l.LastSuccessEnd IS NULL OR l.LastSuccessEnd < n.NewestFile) AS Stale,
       CASE WHEN NOT (l.LastSuccessEnd IS NULL OR l.LastSuccessEnd < n.NewestFile) THEN 0.0
            WHEN l.LastSuccessEnd IS NOT NULL
              THEN (epoch_us(n.NewestFile) - epoch_us(l.LastSuccessEnd)) / 3600000000.0 END AS HoursBehind
FROM n LEFT JOIN l USING (DestinationTable)
"""

_PHYSICAL = """
SELECT f.FullFilePath, f.FileName, r.LineNo, u.part, u.text
FROM landed_records r JOIN landing_files f USING (FileId),
     LATERAL (SELECT generate_subscripts(string_split(r.Line, chr(10)), 1) AS part,
                     unnest(string_split(r.Line, chr(10))) AS text) u
"""

FILE_ROW_COUNTS_SQL = f"""
WITH ph AS ({_PHYSICAL})
SELECT c.FileName, c.FullFilePath,
       count(ph.text) FILTER (WHERE NOT regexp_matches(ph.text, '^\\s*$')) AS Records,
       count(ph.text) AS Lines
FROM ({LISTED_CSV_SQL}) c LEFT JOIN ph ON ph.FullFilePath = c.FullFilePath
GROUP BY c.FileName, c.FullFilePath
"""

SOURCE_TARGET_RECONCILIATION_SQL = f"""
WITH p AS ({_PAIRS}),
ph AS ({_PHYSICAL}),
rc AS (SELECT FullFilePath, count(*) FILTER (WHERE NOT regexp_matches(text, '^\\s*$')) AS n FROM ph GROUP BY ALL),
a AS (SELECT p.Id, p.FullFilePath,
             arg_max_null(r.SourceDataCount, (r.LoadStartDate, r.RunId)) AS AuditedCount,
             arg_max_null(r.DestinationDataCount, (r.LoadStartDate, r.RunId)) AS AuditedLoaded
      FROM p LEFT JOIN {_RUNS} r ON r.SourcePath = p.FullFilePath AND r.DestinationTable = p.DestinationTable
                                AND lower(trim(r.Status)) = 'success'
      GROUP BY ALL)
SELECT a.Id, a.FullFilePath, coalesce(rc.n, 0) AS ActualRecords, a.AuditedCount, a.AuditedLoaded,
       coalesce(a.AuditedCount = coalesce(rc.n, 0) AND a.AuditedLoaded = coalesce(rc.n, 0), false) AS Agrees
FROM a LEFT JOIN rc USING (FullFilePath)
"""

REDELIVERED_FILES_SQL = f"""
WITH c AS ({LISTED_CSV_SQL}),
content AS (
  SELECT c.FullFilePath, c.FileName, c.LastModifiedDateTime,
         string_agg(r.Line, chr(1) ORDER BY r.LineNo) AS body, count(*) AS n
  FROM c JOIN landed_records r USING (FileId) GROUP BY ALL),
g AS (SELECT body, n, count(*) AS Copies,
             arg_min(FullFilePath, (LastModifiedDateTime, FullFilePath)) AS Original
      FROM content GROUP BY body, n HAVING count(*) >= 2)
SELECT content.FullFilePath, content.FileName, g.Original, g.Copies
FROM content JOIN g USING (body, n)
"""


def view_sql_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The listed files queried in SQL: CSV files with their matching rules.

    The listing and the entities are passed to ``spark.sql`` as DataFrame parameters,
    so the query needs no session-wide view and Catalyst plans it like any other.
    """
    return spark.sql(
        """
        SELECT f.FileName, f.FullFilePath, f.LastModifiedDateTime, e.Id, e.DestinationTable
        FROM {files} f LEFT JOIN {entities} e ON e.SourceTable = f.FileName
        WHERE f.FileName LIKE '%.csv'
        """,
        files=listed_files(spark, folder), entities=tables.entities(spark, folder),
    )


VIEW_SQL_SCAN_SQL = f"""
SELECT f.FileName, f.FullFilePath, f.LastModifiedDateTime, e.Id, e.DestinationTable
FROM ({LISTED_SQL}) f LEFT JOIN load_entities e ON e.SourceTable = f.FileName
WHERE f.FileName LIKE '%.csv'
"""
