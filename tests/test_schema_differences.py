"""Declared columns against the columns that target tables have."""

import os

from landfall.jobs import inventory
from landfall.plans import control


def test_differences_of_names_and_types(spark):
    # Made-up entities, mapping and tables; the second entity's table doesn't exist.
    entities = spark.createDataFrame(
        [(1, "in", "dw", "T"), (2, "in", "dw", "None")],
        "Id int, SourceSchema string, DestinationSchema string, DestinationTable string")
    declared = [("T", "id", "int4"), ("T", "Name", "varchar(40)"), ("T", "note", "varchar(40)"), ("T", "sum", "numeric(12, 2)"),
                ("T", "gone", "date"), ("T", "paid", "numeric(5,2)"), ("None", "id", "int")]
    mappings = spark.createDataFrame(
        [("in", "dw", t, "_c0", c, d, i) for i, (t, c, d) in enumerate(declared)],
        "SourceSchema string, DestinationSchema string, DestinationTable string, SourceColumn string, "
        "DestinationColumn string, DestinationDataType string, ColumnSequence int")
    existing = spark.createDataFrame(
        [("dw", "T", c, d) for c, d in [("id", "integer"), (" name", "VARCHAR( 40 )"), ("note", "text"), ("sum", "decimal(12,2)"),
                                        ("paid", "money"), ("old", "int")]] + [("dw", "t", "id", "date")],
        "TableSchema string, TableName string, ColumnName string, DataType string")
    rows = control.schema_differences(entities, mappings, existing).collect()
    assert {(r.Id, r.MappedColumn, r.TableColumn, r.DeclaredType, r.TableType, r.Difference) for r in rows} == {
        (1, "note", "note", "varchar(40)", "text", "type"), (1, "gone", None, "date", None, "missing"),
        (1, "paid", "paid", "numeric(5,2)", "money", "type"), (1, None, "old", None, "int", "extra"),
        (2, "id", None, "int", None, "missing")}


def test_one_row_per_difference(spark, data_root):
    rows = inventory.target_schema_diff(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and len({(r.Id, r.MappedColumn, r.TableColumn) for r in rows}) == len(rows)
