"""Reading the corpus tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.session import scratch_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a re-computation,
    and gives the planner the table's true size.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
