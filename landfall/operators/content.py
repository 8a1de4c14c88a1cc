"""Analyses of landed file contents: counts, headers, ragged rows, drift, inferred types.

Inputs are records as produced by :mod:`landfall.sources.records` (FullFilePath,
RecordNo or an order key, Text, Fields) and, for line counts, physical lines.  Per-file
facts are computed with partial aggregations (count, min/max over an order key), so a
huge file never has to be gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.csvtext import is_blank, join_fields

HEADER_TOKEN = r"^[A-Za-z][A-Za-z0-9_]*$"
FIELD_REF = r"_c(\d+)"


def csv_scan(records: DataFrame) -> DataFrame:
    return records.select("FullFilePath", "RecordNo", "Fields")


def file_row_counts(csv_files: DataFrame, physical: DataFrame) -> DataFrame:
    """Records (non-blank lines) and physical lines of each CSV file.

    ``physical`` holds one row per physical line: FullFilePath, Text.
    """
    counts = physical.groupBy("FullFilePath").agg(
        F.count_if(~is_blank(F.col("Text"))).alias("Records"),
        F.count(F.lit(1)).alias("Lines"),
    )
    return csv_files.select("FileName", "FullFilePath").join(counts, "FullFilePath", "left").select(
        "FileName", "FullFilePath",
        F.coalesce(F.col("Records"), F.lit(0)).cast("bigint").alias("Records"),
        F.coalesce(F.col("Lines"), F.lit(0)).cast("bigint").alias("Lines"),
    )


def record_counts(records: DataFrame) -> DataFrame:
    """Records per file: FullFilePath, Records."""
    return records.groupBy("FullFilePath").agg(F.count(F.lit(1)).alias("Records"))


def lines_of_first_records(lines: DataFrame) -> DataFrame:
    """(FullFilePath, LineNo) of the stored line that holds each file's first record.

    A smallest number takes a fixed place in a hash aggregation, whereas a smallest row has all rows sorted.
    """
    has_record = F.exists(F.split("Line", "\n", -1), lambda text: ~is_blank(text))
    return lines.where(has_record).groupBy("FullFilePath").agg(F.min("LineNo").alias("LineNo"))


def first_records(records: DataFrame, order: str = "RecordNo") -> DataFrame:
    """Each file's first record (FullFilePath, Fields), by a min over the order key."""
    return records.groupBy("FullFilePath").agg(F.min_by("Fields", order).alias("Fields"))


def header_line_detection(csv_files: DataFrame, records: DataFrame, order: str = "RecordNo") -> DataFrame:
    """Files whose first record looks like a header: 2+ fields, all identifier-like."""
    firsts = first_records(records, order)
    looks_like_header = (F.size("Fields") >= 2) & F.forall(
        "Fields", lambda x: x.isNotNull() & F.trim(x).rlike(HEADER_TOKEN)
    )
    return (
        firsts.where(looks_like_header)
        .join(csv_files.select("FileName", "FullFilePath"), "FullFilePath")
        .select(
            "FileName", "FullFilePath", join_fields(F.col("Fields")).alias("Header"),
            F.size("Fields").cast("int").alias("Width"),
        )
    )


def ragged_record_report(records: DataFrame) -> DataFrame:
    """Records whose field count differs from their file's first record."""
    widths = records.groupBy("FullFilePath").agg(
        F.size(F.min_by("Fields", "RecordNo")).cast("int").alias("Width")
    )
    return (
        records.select("FullFilePath", "RecordNo", F.size("Fields").cast("int").alias("Fields"))
        .join(widths, "FullFilePath")
        .where(F.col("Fields") != F.col("Width"))
        .select("FullFilePath", "RecordNo", "Width", "Fields")
    )


def needed_fields(columns: Column) -> Column:
    """One more than the highest N of any _cN in the mapping's SourceColumn texts (0 if none)."""
    refs = F.flatten(F.transform(
        columns,
        lambda c: F.transform(
            F.regexp_extract_all(F.coalesce(c["SourceColumn"], F.lit("")), F.lit(FIELD_REF), 1),
            lambda n: n.cast("int"),
        ),
    ))
    return F.coalesce(F.array_max(refs) + 1, F.lit(0)).cast("int")


def width_histogram(records: DataFrame) -> DataFrame:
    """Records per (file, field count): tiny next to the records themselves."""
    return records.groupBy("FullFilePath", F.size("Fields").alias("Width")).agg(
        F.count(F.lit(1)).alias("N")
    )


def schema_drift_by_file(pairs: DataFrame, histogram: DataFrame) -> DataFrame:
    """Per (entity, matched file): field-count range and records too short for the mapping.

    ``pairs`` holds Id, FullFilePath and Needed.
    """
    joined = pairs.join(histogram, "FullFilePath")
    per = joined.groupBy("Id", "FullFilePath", "Needed").agg(
        F.min("Width").cast("int").alias("MinFields"),
        F.max("Width").cast("int").alias("MaxFields"),
        F.sum(F.when(F.col("Width") < F.col("Needed"), F.col("N")).otherwise(0)).cast("bigint")
        .alias("ShortRecords"),
    )
    return per.select(
        "Id", "FullFilePath", "Needed", "MinFields", "MaxFields", "ShortRecords",
        ((F.col("MinFields") != F.col("MaxFields")) | (F.col("ShortRecords") > 0)).alias("Drifted"),
    )


# Inferred types, from narrow to wide; a column takes the narrowest type all values fit.
_INT = r"^\s*[+-]?\d+\s*$"
_DEC = r"^\s*[+-]?(\d+\.\d*|\.\d+)\s*$"
_BOOL = r"^\s*(?i:true|false)\s*$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"


def inferred_file_schema(records: DataFrame) -> DataFrame:
    """Infer a type per (file, field position) from all its values, as an inferring reader would.

    Each non-NULL value is classified (int, bigint, decimal, double, boolean, date,
    timestamp or text); a position takes the narrowest type every value fits, widening
    int → bigint → decimal → double and date → timestamp; anything else is string.
    """
    cells = records.select("FullFilePath", F.posexplode("Fields").alias("Position", "v"))
    v = F.col("v")
    is_int = v.rlike(_INT)
    fits_int = is_int & v.try_cast("int").isNotNull()
    fits_long = is_int & v.try_cast("bigint").isNotNull()
    fits_dec = v.rlike(_DEC) & v.try_cast("decimal(38,10)").isNotNull()
    fits_double = v.try_cast("double").isNotNull() & ~v.rlike(r"(?i)^\s*[+-]?(nan|inf|infinity)\s*$")
    fits_bool = v.rlike(_BOOL)
    fits_date = v.rlike(_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    fits_ts = F.try_to_timestamp(v).isNotNull() & v.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d")
    stats = cells.where(v.isNotNull()).groupBy("FullFilePath", "Position").agg(
        F.count(F.lit(1)).alias("Values"),
        F.count_if(fits_int).alias("i"), F.count_if(fits_long).alias("l"),
        F.count_if(fits_long | fits_dec).alias("d"),
        F.count_if(fits_long | fits_dec | fits_double).alias("f"),
        F.count_if(fits_bool).alias("b"), F.count_if(fits_date).alias("dt"),
        F.count_if(fits_date | fits_ts).alias("ts"),
    )
    n = F.col("Values")
    inferred = (
        F.when(F.col("i") == n, "int").when(F.col("l") == n, "bigint")
        .when(F.col("d") == n, "decimal").when(F.col("f") == n, "double")
        .when(F.col("b") == n, "boolean").when(F.col("dt") == n, "date")
        .when(F.col("ts") == n, "timestamp").otherwise("string")
    )
    positions = cells.groupBy("FullFilePath", "Position").agg(F.count(F.lit(1)).alias("Cells"))
    return positions.join(stats, ["FullFilePath", "Position"], "left").select(
        "FullFilePath", F.col("Position").cast("int").alias("Position"),
        F.concat(F.lit("_c"), F.col("Position")).alias("ColumnName"),
        F.coalesce(inferred, F.lit("string")).alias("InferredType"),
        F.coalesce(F.col("Values"), F.lit(0)).cast("bigint").alias("NonNullValues"),
        F.col("Cells").cast("bigint").alias("Cells"),
    )


def line_hashes(lines: DataFrame) -> DataFrame:
    """FullFilePath, LineNo and two independent 64-bit hashes in place of each line's text."""
    return lines.select("FullFilePath", "LineNo", F.xxhash64("Line").alias("_line1"),
                        F.xxhash64("Line", F.lit("second")).alias("_line2"))


def content_fingerprints(numbered_lines: DataFrame) -> DataFrame:
    """An order-sensitive fingerprint of each file's line sequence.

    ``numbered_lines`` holds FullFilePath, Pos (1-based line position) and the columns of
    :func:`line_hashes`.  Two independent 64-bit hashes of (position, line) are summed per file, together with the
    line count: equal sequences give equal fingerprints, and different ones collide with
    negligible probability.  The sums are partial aggregates, so no file is gathered.
    """
    h1 = F.xxhash64(F.col("Pos"), F.col("_line1")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("_line2"), F.col("Pos"), F.lit("second")).cast("decimal(38,0)")
    return numbered_lines.groupBy("FullFilePath").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )


def bag_fingerprints(lines: DataFrame) -> DataFrame:
    """An order-blind fingerprint per file (line count and two summed line hashes).

    Files with equal line sequences always share it, so only files sharing it need the
    order-sensitive comparison; computing it is a partial aggregation, with no shuffle of
    the lines themselves.
    """
    h1 = F.xxhash64(F.col("Line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("Line"), F.lit("second")).cast("decimal(38,0)")
    per_file = lines.groupBy("FullFilePath").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(h1).alias("_b1"), F.sum(h2).alias("_b2"))
    shared = per_file.groupBy("_lines", "_b1", "_b2").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    return per_file.join(shared, ["_lines", "_b1", "_b2"], "left_semi").select("FullFilePath")


def redelivered_files(csv_files: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Files whose content equals another file's, with the group's original and size."""
    keyed = csv_files.select("FullFilePath", "FileName", "LastModifiedDateTime").join(
        fingerprints, "FullFilePath"
    )
    groups = keyed.groupBy("_lines", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("Copies"),
        F.min(F.struct("LastModifiedDateTime", "FullFilePath")).alias("_orig"),
    ).where(F.col("Copies") >= 2)
    return keyed.join(groups, ["_lines", "_h1", "_h2"]).select(
        "FullFilePath", "FileName", F.col("_orig.FullFilePath").alias("Original"), "Copies"
    )
