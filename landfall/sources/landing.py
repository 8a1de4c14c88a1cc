"""The landing zone: which files exist and what lines they hold.

Two interchangeable sources describe a landing zone:

* an inventory table (FileId, FileName, FullFilePath, CreateDate, LastModifiedDateTime)
  with a lines table (FileId, LineNo, Line), as a catalog of landed files keeps them;
* a real folder, listed with Spark's file index (:func:`list_landing`) and read with the
  text source (:mod:`landfall.sources.records`).

Either way a file is *visible* to a load when it holds at least one byte and no folder or
name on its path starts with '_' or '.', the rule Spark's own listing applies.  A *CSV*
file is a visible file whose name ends in '.csv' exactly, case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN_SEGMENT = r"(^|/)[_.]"
CSV_SUFFIX = ".csv"
URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def hidden_path(path: Column) -> Column:
    return path.rlike(HIDDEN_SEGMENT)


def visible_files(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Inventory rows with at least one line and no hidden folder or name.

    The line table is reduced to its distinct FileIds before the semi-join, so only one
    small row per file crosses the shuffle.
    """
    with_lines = lines.select("FileId").distinct()
    return inventory.where(~hidden_path(F.col("FullFilePath"))).join(
        with_lines, "FileId", "left_semi"
    )


def csv_only(files: DataFrame) -> DataFrame:
    """Files whose name ends in '.csv' exactly (case-sensitive, no trimming)."""
    return files.where(F.col("FileName").endswith(CSV_SUFFIX))


def lines_with_paths(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines keyed by their file's FullFilePath: FullFilePath, FileId, LineNo, Line."""
    paths = inventory.select("FileId", "FullFilePath")
    return lines.select("FileId", "LineNo", "Line").join(paths, "FileId")


def path_from_uri(uri: Column, root_path: str) -> Column:
    """Root-relative, decoded path from a file URI such as ``_metadata.file_path``.

    ``root_path`` is the absolute path part of the landing root (no scheme).  A literal
    '+' is protected before decoding, since only %-escapes are encoded in file URIs.
    """
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    absolute = F.regexp_replace(decoded, URI_PREFIX, "")
    return F.substring(absolute, len(root_path.rstrip("/")) + 1, 1 << 30)


def root_path_of(spark: SparkSession, root: str) -> str:
    """Absolute path part of a (possibly relative or scheme-less) landing root."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/")


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List every visible file under ``root`` with Spark's parallel file index.

    Returns FileName, FullFilePath (root-relative, leading '/', not URL-encoded),
    CreateDate (NULL: file systems do not keep it) and LastModifiedDateTime.  The
    ``binaryFile`` source is used for its listing only: ``content`` is never selected,
    so no file is opened.
    """
    root_path = root_path_of(spark, root)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modificationTime", "length")
    )
    absolute = F.regexp_replace(F.col("path"), URI_PREFIX, "")
    rel = F.substring(absolute, len(root_path) + 1, 1 << 30)
    return listing.where((F.col("length") > 0) & ~hidden_path(rel)).select(
        F.substring_index(rel, "/", -1).alias("FileName"),
        rel.alias("FullFilePath"),
        F.lit(None).cast("timestamp_ntz").alias("CreateDate"),
        F.col("modificationTime").cast("timestamp_ntz").alias("LastModifiedDateTime"),
    )
