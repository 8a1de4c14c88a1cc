"""Failures inside mapping expressions, told apart from missing values."""

import pytest

from landfall.functions import convert

# Made-up records and, for each expression, the text of its value and whether it failed.
RECORDS = [["1.9", "2024-02-28", ""], ["7", "2024-02-30", None], [None, None, "x"]]
CASES = {
    "cast(_c0 as int) * 2": [(None, True), ("14", False), (None, False)],
    "_c0::int + 1": [(None, True), ("8", False), (None, False)],
    "int(_c0)": [(None, True), ("7", False), (None, False)],
    "nullif(_c2, '')": [(None, False), (None, False), ("x", False)],
    "datediff(to_date(_c1), date '2024-02-27')": [("1", False), (None, True), (None, False)],
    "datediff(to_date(_c2), to_date(_c1))": [(None, True), (None, True), (None, True)],
    "concat_ws('-', to_date(_c1), 'a')": [("2024-02-28-a", False), (None, True), ("a", False)],
    "case when _c0 = '7' then cast(_c0 as int) else 0 end": [("0", False), ("7", False), ("0", False)],
    "if(_c0 = '1.9', 'decimal', cast(_c0 as int))": [("decimal", False), ("7", False), (None, False)],
    "coalesce(_c0, cast(_c2 as int))": [("1.9", False), ("7", False), (None, True)],
    "10 / (cast(_c0 as double) - 7)": [("-1.9607843137254903", False), (None, True), (None, False)],
    "upper(_c2)": [("", False), (None, False), ("X", False)],
    "transform(split(_c1, '-'), x -> int(x))[1]": [("2", False), ("2", False), (None, False)],
    "no_such_function(_c0)": [(None, True)] * 3,
}


@pytest.mark.parametrize("expression", CASES)
def test_values_and_failures(spark, expression):
    column = convert.MappedColumn(0, "value", expression, "text", "string")
    records = spark.createDataFrame([(i, r) for i, r in enumerate(RECORDS)], "n int, Fields array<string>").coalesce(1)
    mapping = convert.EntityMapping([column])
    frame, broken = convert.evaluate_sources(spark, records, ["n"], mapping)
    rows = frame.select("n", convert.converted(column).alias("v"), convert.failed(column, broken[0]).alias("f")).orderBy("n").collect()
    assert [(r["v"], r["f"]) for r in rows] == CASES[expression]
