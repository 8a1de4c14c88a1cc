"""Work that must not grow faster than the landed files: batches, staged copies and shuffled text."""

import os

from pyspark.sql import functions as F

from landfall.functions import convert
from landfall.jobs import inventory, loads
from landfall.operators import content
from landfall.operators.load import Entity
from landfall.operators.store import FolderStore
from landfall.session import checkpoint_root
from landfall.sources import records
from landfall.streaming.incremental import arriving_lines, loaded_files, run_incremental


def staged_copies(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    return {name for name in os.listdir(root) if name.startswith("landfall-records-")}


def test_many_small_files_arrive_in_one_batch(spark, tmp_path):
    for i in range(12):
        (tmp_path / f"landing/{i}").mkdir(parents=True)
        (tmp_path / f"landing/{i}/Plan.csv").write_text(f"{i},a\n\n{i},b\n")
    mapping = convert.mapping_from_plan_columns([
        {"SourceColumn": "_c0", "DestinationColumn": "number", "DestinationDataType": "int"}])
    entity = Entity(1, "Plan.csv", "dw", "Plan", False, 1, mapping)
    store, audit = FolderStore(spark, f"{tmp_path}/store"), f"{tmp_path}/audit"
    for _ in range(2):  # the second run finds nothing new
        run_incremental(spark, f"{tmp_path}/landing", [entity], store, audit, f"{tmp_path}/checkpoint")
    assert spark.read.parquet(audit).select("BatchId").distinct().count() == 1
    got = loaded_files(spark, audit).select("FullFilePath", "SourceDataCount", "DestinationDataCount", "Status").collect()
    assert sorted(map(tuple, got)) == sorted((f"/{i}/Plan.csv", 2, 2, "Success") for i in range(12))
    assert sorted(r[0] for r in store.read("dw", "Plan").collect()) == sorted([*range(12)] * 2)


def test_paths_of_arriving_files_are_derived_by_file(spark, tmp_path):
    root = tmp_path / "_in box"
    name = "Plan a+b%41 é.csv"
    for folder in ("x+%20 y", "empty", "_old", "x/.kept"):
        (root / folder).mkdir(parents=True)
        (root / folder / name).write_text("\n \n" if folder == "empty" else "1\n\n2\nno number\n")
    (root / "empty" / "Other.csv").write_text("3\n")
    mapping = convert.mapping_from_plan_columns([
        {"SourceColumn": "_c0", "DestinationColumn": "number", "DestinationDataType": "int"}])
    entity = Entity(1, name, "dw", "Plan", False, 1, mapping)
    store, audit = FolderStore(spark, f"{tmp_path}/store"), f"{tmp_path}/audit"
    run_incremental(spark, str(root), [entity], store, audit, f"{tmp_path}/checkpoint")
    got = loaded_files(spark, audit).select("FullFilePath", "SourceDataCount", "DestinationDataCount", "Status").collect()
    assert sorted(map(tuple, got)) == [(f"/empty/{name}", 0, 0, "Success"), (f"/x+%20 y/{name}", 3, 3, "Success")]
    assert sorted(str(r[0]) for r in store.read("dw", "Plan").collect()) == ["1", "2", "None"]
    # A path is decoded once for its file, not for each of its lines.
    assert "FullFilePath" not in arriving_lines(spark, str(root), 1).columns


def test_both_runs_read_one_staged_copy_without_raw_text(spark, sf001):
    before = staged_copies(spark)
    loads.rerun_load_active(spark, sf001)
    new = staged_copies(spark) - before
    assert len(new) == 1
    assert "Text" not in spark.read.parquet(f"{checkpoint_root(spark)}/{new.pop()}").columns


def test_records_are_merged_without_being_numbered(spark, sf001, monkeypatch):
    numbered = []
    monkeypatch.setattr(records, "number_within_files", lambda *a, **k: numbered.append(a))
    assert loads.keyed_upsert_load(spark, sf001).count() and not numbered


def test_places_order_records_as_their_numbers_do(spark):
    lines = spark.createDataFrame([("/a", 2, "c"), ("/a", 1, "a\n\nb"), ("/a", 3, " "), ("/a", 4, "d")],
                                  "FullFilePath string, LineNo bigint, Line string")
    rows = records.records_from_lines(lines, placed=True).orderBy("Place").select("RecordNo", "Text").collect()
    assert [tuple(r) for r in rows] == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_lines_of_equal_files_are_numbered_without_their_text(spark, monkeypatch):
    number, seen = records.number_within_files, []
    monkeypatch.setattr(records, "number_within_files", lambda df, *a, **k: seen.append(df.columns) or number(df, *a, **k))
    texts = {"/a": ["x", "y"], "/b": ["x", "y"], "/c": ["y", "x"], "/d": ["z"]}
    lines = spark.createDataFrame([(p, i, t) for p, ts in texts.items() for i, t in enumerate(ts)],
                                  "FullFilePath string, LineNo bigint, Line string")
    found = {r["FullFilePath"]: (r["_h1"], r["_h2"]) for r in inventory.repeated_contents(lines).collect()}
    assert set(found) == {"/a", "/b", "/c"} and found["/a"] == found["/b"] != found["/c"]
    assert "Line" not in seen[0]


def test_only_lines_of_first_records_are_searched_for_headers(spark, sf001, monkeypatch):
    detect, seen = content.header_line_detection, []
    monkeypatch.setattr(content, "header_line_detection",
                        lambda files, recs, **k: seen.append(recs) or detect(files, recs, **k))
    inventory.header_line_detection(spark, sf001).collect()
    assert seen[0].groupBy("FullFilePath").agg(F.count_distinct("_order.LineNo").alias("n")).where("n > 1").isEmpty()
