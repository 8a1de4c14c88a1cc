"""Declared types resolve to Spark types; text converts by Spark's cast rules with NULL on failure."""

import pytest
from pyspark.sql import functions as F

from landfall.functions.types import resolve_type, resolve_type_col

TYPES = [
    ("smallint", "smallint"), ("INT", "int"), (" integer ", "int"), ("int4", "int"),
    ("bigint", "bigint"), ("int8", "bigint"), ("real", "float"), ("float", "double"),
    ("double precision", "double"), ("numeric(12,2)", "decimal(12,2)"),
    ("NUMERIC( 10 , 2 )", "decimal(10,2)"), ("decimal(5,0)", "decimal(5,0)"),
    ("numeric", "decimal(38,18)"), ("varchar(40)", "string"), ("char(2)", "string"),
    ("text", "string"), ("varchar", "string"), ("character varying(10)", "string"),
    ("uuid", "string"), ("json", "string"), ("jsonb", "string"), ("boolean", "boolean"),
    ("bool", "boolean"), ("date", "date"), ("timestamp", "timestamp_ntz"),
    ("timestamp without time zone", "timestamp_ntz"), ("timestamptz", "timestamp"),
    ("bytea", "binary"), ("money", None), ("serial", None), ("time", None),
    ("interval", None), ("int[]", None), ("numeric(40,2)", None), ("numeric(4,6)", None),
    ("double", None), ("string", None),
]


@pytest.mark.parametrize("declared,expected", TYPES)
def test_resolve_type(declared, expected):
    assert resolve_type(declared) == expected


def test_column_resolution_agrees(spark):
    df = spark.createDataFrame([(d,) for d, _ in TYPES], "d string")
    got = dict(df.select("d", resolve_type_col(F.col("d"))).collect())
    assert got == {d: e for d, e in TYPES}


CASTS = [
    ("abc", "int", None), (" 7 ", "int", "7"), ("1.9", "int", None), ("3000000000", "int", None),
    ("1.005", "decimal(12,2)", "1.01"), ("12345.6", "decimal(4,2)", None),
    ("2024-02-30", "date", None), ("01/31/2024", "date", None), ("20240131", "date", None),
    ("Y", "boolean", "true"), ("Yes", "boolean", "true"), ("1", "boolean", "true"),
    ("2", "boolean", None), ("abcdef", "string", "abcdef"),
    ("2024-01-02 03:04:05.123456", "timestamp_ntz", "2024-01-02 03:04:05.123456"),
]


@pytest.mark.parametrize("value,spark_type,expected", CASTS)
def test_try_cast_rules(spark, value, spark_type, expected):
    got = spark.createDataFrame([(value,)], "v string").select(
        F.col("v").try_cast(spark_type).cast("string")).first()[0]
    assert got == expected
