"""The loader on a small made-up landing zone: order, recreate, append, rejects, reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.jobs import loads
from landfall.operators.store import ORIGIN, FolderStore
from landfall.sources.zones import TableZone

ENTITY_SCHEMA = (
    "Id int, SourceSystem string, DestinationSystem string, SourceSchema string, "
    "DestinationSchema string, SourceTable string, DestinationTable string, MainContainer string, "
    "SubContainer string, LoadType string, CreateTable boolean, SequenceofLoad int, IsActive boolean"
)
MAPPING_SCHEMA = (
    "SourceSchema string, DestinationSchema string, DestinationTable string, SourceColumn string, "
    "DestinationColumn string, DestinationDataType string, ColumnSequence int"
)


def entity(i, table, target, create, seq, active, system="AzureDatalake"):
    return (i, system, None, "landing", "dw", table, target, None, None, None, create, seq, active)


# Made-up control rows and file contents for the test.
ENTITIES = [
    entity(1, "MemberCoverage.csv", "MemberCoverage", False, 20, True),
    entity(2, "Member.csv", "Member", True, 10, True),
    entity(3, "Member.csv", "MemberArchive", True, 30, False),
    entity(4, "Missing.csv", "Missing", True, None, True),
    entity(5, "Member.csv", "Elsewhere", False, 20, True, system="Other"),
    entity(6, "Member.csv", "Unmapped", True, 40, None),
]
MAPPINGS = [
    ("landing", "dw", "Member", "_c0", "member_id", "int", 1),
    ("landing", "dw", "Member", "concat_ws(' ', _c1, _c2)", "full_name", "varchar(60)", 2),
    ("landing", "dw", "Member", "_c3", "birth_date", "date", 3),
    ("landing", "dw", "Member", "_c4", "zip", "varchar(5)", 4),
    ("landing", "dw", "Member", "_c5", "enrolled", "boolean", 5),
    ("landing", "dw", "MemberCoverage", "_c0", "member_id", "int", 1),
    ("landing", "dw", "MemberCoverage", "_c2", "premium", "numeric(10,2)", 2),
    ("landing", "dw", "MemberCoverage", "_c1", "plan_code", "varchar(8)", 3),
    ("landing", "dw", "MemberArchive", "_c0", "member_id", "int", 1),
    ("landing", "dw", "Elsewhere", "_c0", "member_id", "int", 1),
]
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
FILES = [
    (1, "Member.csv", "/a/Member.csv", None, T0),
    (2, "Member.csv", "/b/Member.csv", None, T0 + dt.timedelta(hours=1)),
    (3, "MemberCoverage.csv", "/MemberCoverage.csv", None, T0),
]
LINES = [
    (1, 1, 1, "1,Ada,Lane,1980-02-29,00501,Y"),
    (2, 1, 2, '2,Bo,"Ng, Jr",1975-12-01,10001,N'),
    (3, 1, 3, "3,Cy,,1990-07-15,02134,Y"),
    (4, 2, 1, "4,Di,Roy,2001-01-01,94105,N"),
    (5, 3, 1, "1,GOLD,120.50"),
    (6, 3, 2, "2,,80"),
]


@pytest.fixture()
def run(spark):
    zone = TableZone(
        spark,
        spark.createDataFrame(FILES, "FileId bigint, FileName string, FullFilePath string, "
                                     "CreateDate timestamp_ntz, LastModifiedDateTime timestamp_ntz"),
        spark.createDataFrame(LINES, "RecordId bigint, FileId bigint, LineNo bigint, Line string"),
    )
    return loads.Run.create(spark, zone, spark.createDataFrame(ENTITIES, ENTITY_SCHEMA),
                            spark.createDataFrame(MAPPINGS, MAPPING_SCHEMA))


def test_load_active_audits_each_file(run):
    result = loads.load_active_with(run)
    rows = sorted(tuple(r) for r in loads.loader.result_rows(result.audit).select(
        "Id", "FullFilePath", "SourceDataCount", "DestinationDataCount", "Status", "LoadPosition").collect())
    assert rows == [
        (1, "/MemberCoverage.csv", 2, 2, "Success", 2),
        (2, "/a/Member.csv", 3, 3, "Success", 1),
        (2, "/b/Member.csv", 1, 1, "Success", 1),
    ]


def test_recreate_keeps_every_file_and_converts(run):
    loads.load_active_with(run)
    member = run.store.read("dw", "Member")
    assert member.columns == ["member_id", "full_name", "birth_date", "zip", "enrolled"]
    rows = sorted(tuple(r) for r in member.select(
        "member_id", "full_name", F.col("birth_date").cast("string"), "zip", "enrolled").collect())
    assert rows == [
        (1, "Ada Lane", "1980-02-29", "00501", True),
        (2, "Bo Ng, Jr", "1975-12-01", "10001", False),
        (3, "Cy", "1990-07-15", "02134", True),
        (4, "Di Roy", "2001-01-01", "94105", False),
    ]
    cover = run.store.read("dw", "MemberCoverage")
    assert sorted((r[0], str(r[1]), r[2]) for r in cover.collect()) == [(1, "120.50", "GOLD"), (2, "80.00", None)]


def test_rerun_appends_but_recreates_do_not_grow(run):
    loads.load_active_with(run)
    loads.load_active_with(run)
    assert run.store.row_count("dw", "Member") == 4
    assert run.store.row_count("dw", "MemberCoverage") == 4


def test_named_load_ignores_active_flag(run):
    result = loads.load_named_with(run, "MemberArchive")
    assert {r.Status for r in result.audit.collect()} == {"Success"}
    assert run.store.row_count("dw", "MemberArchive") == 4


def test_unmapped_entity_is_rejected_before_any_write(run):
    result = loads.load_named_with(run, "Unmapped")
    assert {r.Status for r in result.audit.collect()} == {"Rejected"}
    assert run.store.read("dw", "Unmapped") is None


def test_load_order_sorts_missing_sequence_last(spark, run):
    order = [r.Id for r in run.plan().orderBy("LoadPosition").collect()]
    assert order == [2, 1, 5, 3, 6, 4]


def test_file_without_records_is_audited_and_appends_nothing(spark):
    # Made-up: one coverage file holding only blank lines.
    files = [(9, "MemberCoverage.csv", "/blank/MemberCoverage.csv", None, T0)]
    lines = [(90, 9, 1, "   "), (91, 9, 2, "")]
    zone = TableZone(
        spark,
        spark.createDataFrame(files, "FileId bigint, FileName string, FullFilePath string, "
                                     "CreateDate timestamp_ntz, LastModifiedDateTime timestamp_ntz"),
        spark.createDataFrame(lines, "RecordId bigint, FileId bigint, LineNo bigint, Line string"),
    )
    run = loads.Run.create(spark, zone, spark.createDataFrame(ENTITIES, ENTITY_SCHEMA),
                           spark.createDataFrame(MAPPINGS, MAPPING_SCHEMA))
    rows = loads.loader.result_rows(loads.load_active_with(run).audit).collect()
    assert [(r.Id, r.SourceDataCount, r.DestinationDataCount, r.Status) for r in rows] == [(1, 0, 0, "Success")]
    assert run.store.read("dw", "MemberCoverage") is None


class LosingStore(FolderStore):
    """Made up for the test: a store that loses one file's rows."""

    def replace(self, df, schema, table, by=()):
        return super().replace(df.where(F.col(ORIGIN[1]) != "/b/Member.csv"), schema, table, by)


def test_lost_rows_fail_only_their_file(run):
    run.store = LosingStore(run.spark, run.store.root)
    rows = {r["SourcePath"]: (r["SourceDataCount"], r["DestinationDataCount"], r["Status"]) for r in loads.load_active_with(run).audit.collect()}
    assert rows == {"/a/Member.csv": (3, 3, "Success"), "/b/Member.csv": (1, 0, "Failed"), "/MemberCoverage.csv": (2, 2, "Success")}


# Made up for the test: what a target held before its refresh.
OLD_ROWS = [(1, "old row"), (2, "older row")]


def refresh(run, entity_id, files=None):
    ents, matched = loads.selection(run, run.plan().where(F.col("Id") == entity_id))
    run.store.replace(run.spark.createDataFrame(OLD_ROWS, "legacy_key int, legacy_note string"), *ents[0].target)
    files = matched[entity_id] if files is None else files
    return loads.loader.refresh_target(run.spark, run.zone, ents[0], files, run.store)


def test_refresh_replaces_columns_and_rows(run):
    assert refresh(run, 1) == 2
    cover = run.store.read("dw", "MemberCoverage")
    assert cover.dtypes == [("member_id", "int"), ("premium", "decimal(10,2)"), ("plan_code", "string")]
    assert sorted((r[0], str(r[1]), r[2]) for r in cover.collect()) == [(1, "120.50", "GOLD"), (2, "80.00", None)]


def test_refresh_without_records_leaves_an_empty_table(run):
    assert refresh(run, 1, run.spark.createDataFrame([], "FullFilePath string")) == 0
    cover = run.store.read("dw", "MemberCoverage")
    assert (cover.columns, cover.count()) == (["member_id", "premium", "plan_code"], 0)


def test_failed_refresh_keeps_the_old_table(run):
    unreadable = run.spark.range(1).select(F.raise_error(F.lit("made up: unreadable")).cast("string").alias("FullFilePath"))
    with pytest.raises(Exception, match="unreadable"):
        refresh(run, 1, unreadable)
    with pytest.raises(ValueError, match="no_mapping"):
        refresh(run, 6)
    for table in ("MemberCoverage", "Unmapped"):
        assert sorted(tuple(r) for r in run.store.read("dw", table).collect()) == OLD_ROWS
