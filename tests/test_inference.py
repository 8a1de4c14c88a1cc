"""Per-position type inference widens from narrow to wide types across a file's values."""

from landfall.operators.content import inferred_file_schema


def test_inferred_types_widen(spark):
    # Made-up records of one file: each position mixes values of a few kinds.
    rows = [
        ("/f.csv", ["1", "10", "1.5", "x", "true", "2024-01-02", "2024-01-02", None]),
        ("/f.csv", ["2", "3000000000", "2", "y", "False", "2024-02-03", "2024-01-02 03:04:05", None]),
        ("/f.csv", ["3", "4", "-7.25", "1", "TRUE", "2024-03-04", "2024-01-03", None]),
    ]
    recs = spark.createDataFrame(rows, "FullFilePath string, Fields array<string>")
    got = {r.Position: (r.InferredType, r.NonNullValues) for r in inferred_file_schema(recs).collect()}
    assert got == {
        0: ("int", 3), 1: ("bigint", 3), 2: ("decimal", 3), 3: ("string", 3),
        4: ("boolean", 3), 5: ("date", 3), 6: ("timestamp", 3), 7: ("string", 0),
    }
