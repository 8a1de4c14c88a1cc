"""Laws the load variants must keep, checked on the small tables."""

import os

import pytest
from pyspark.sql import functions as F

from landfall import tables
from landfall.jobs import loads
from landfall.operators import load as loader


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def active(spark, folder):
    return loads.load_active(spark, folder).cache()


def test_cells_cover_every_record_and_column(spark, folder, active):
    counts = loads.cast_failure_counts(spark, folder)
    records = {r.Id: r.n for r in active.groupBy("Id").agg(F.sum("SourceDataCount").alias("n")).collect()}
    for r in counts.collect():
        assert r.Cells == records.get(r.Id, 0)
        assert r.Cells == r.SourceNulls + r.Failed + r.Converted


def test_strict_load_publishes_only_clean_entities(spark, folder):
    strict = {r.Id: r for r in loads.strict_cast_load(spark, folder).collect()}
    failed = {r.Id: 0 for r in strict.values()}
    for r in loads.cast_failure_counts(spark, folder).collect():
        failed[r.Id] = failed.get(r.Id, 0) + r.Failed
    for i, r in strict.items():
        if r.BadValues is not None:
            assert r.BadValues == failed[i]
        assert r.Published == (r.BadValues == 0)


def test_quarantine_and_load_account_for_every_record(spark, folder, active):
    quarantined = loads.quarantine_bad_records(spark, folder)
    held = {(r.Id, r.FullFilePath): r.n for r in
            quarantined.groupBy("Id", "FullFilePath").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in active.where(F.col("Status") == "Success").collect():
        assert held.get((r.Id, r.FullFilePath), 0) <= r.SourceDataCount
    short = quarantined.where(F.col("Reason") == "short_record")
    assert short.where(F.size("BadColumns") > 0).count() == 0
    bad = quarantined.where(F.col("Reason") == "bad_value")
    assert bad.where(F.size("BadColumns") == 0).count() == 0


def test_restart_with_its_own_audit_loads_nothing_new(spark, folder):
    run = loads.table_run(spark, folder)
    audit = tables.audit_log(spark, folder)
    first = loads.restart_after_stop_with(run, audit)
    assert first.count() > 0
    written = spark.read.parquet(run.audit_path).select(*audit.columns)
    again = loads.restart_after_stop_with(loads.table_run(spark, folder), audit.unionByName(written))
    assert again.where(~F.col("Status").isin("Failed", "Rejected")).count() == 0


def test_latest_file_load_takes_one_file_per_entity(spark, folder):
    latest = loads.load_latest_files(spark, folder)
    assert latest.groupBy("Id").count().where("count > 1").count() == 0


def test_incremental_takes_only_files_after_the_watermark(spark, folder):
    taken = loads.incremental_since_last_success(spark, folder)
    files = tables.landing_files(spark, folder).select("FullFilePath", "LastModifiedDateTime")
    marks = tables.audit_log(spark, folder).where(F.lower(F.col("Status")) == "success").groupBy(
        "DestinationTable").agg(F.max("LoadEndDate").alias("wm"))
    late = taken.join(files, "FullFilePath").join(marks, "DestinationTable", "left").where(
        F.col("wm").isNotNull() & (F.col("LastModifiedDateTime") <= F.col("wm")))
    assert late.count() == 0


def test_failure_counts_name_entities_without_files(spark, sf001):
    run = loads.table_run(spark, sf001)
    entities, matched = loads.selection(run, loads.lake_active(run))
    columns = {(e.id, c.name) for e in entities if e.valid for c in e.mapping.columns}
    rows = {(r.Id, r.DestinationColumn): r for r in loads.cast_failure_counts(spark, sf001).collect()}
    assert set(rows) == columns
    waiting = {key for key in columns if not matched.get(key[0])}
    assert waiting
    assert all(rows[key][3:] == (0, 0, 0, 0) for key in waiting)
