"""Reading the control, inventory and audit tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` under the folder.  Readers return lazy DataFrames,
so filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTITIES = "load_entities"
MAPPINGS = "field_mappings"
MARKERS = "job_markers"
FILES = "landing_files"
LINES = "landed_records"
AUDIT = "load_audit"
TARGET_COLUMNS = "target_columns"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def entities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ENTITIES)


def mappings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MAPPINGS)


def markers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MARKERS)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILES)


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AUDIT)


def target_columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TARGET_COLUMNS)
