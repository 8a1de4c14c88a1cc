"""Target analyses agree with direct computations over the loaded targets."""

import os
import re
from collections import Counter

import pytest

from landfall.jobs import loads, targets
from landfall.operators import targets as ops


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    run = loads.table_run(spark, folder)
    result = loads.load_active_with(run)
    return run, result


def test_identity_clusters_match_union_find(spark, data_root, loaded):
    run, _ = loaded
    members = run.store.read("dw", "Member")
    rows = [r for r in members.collect() if r.member_id is not None]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for r in rows:
        find(r.member_id)
        if r.email is not None:
            by_key.setdefault(("e", r.email.strip().lower()), []).append(r.member_id)
        if r.full_name is not None and r.birth_date is not None:
            name = re.sub(r"\s+", " ", r.full_name.strip().lower())
            by_key.setdefault(("n", name, r.birth_date), []).append(r.member_id)
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    want_label = {m: min(x for x in parent if find(x) == find(m)) for m in parent}
    sizes = Counter(want_label.values())
    want = sorted((m, c, sizes[c]) for m, c in want_label.items())
    got = sorted(tuple(r) for r in targets.member_identity_clusters(
        spark, os.path.join(data_root, "sf0.01")).collect())
    assert got == want


def test_top_values_match_counts(spark, loaded):
    run, result = loaded
    values = targets.target_values(run, result.written)
    top = ops.column_top_values(values).where("DestinationTable = 'Member' AND DestinationColumn = 'zip'")
    members = run.store.read("dw", "Member")
    counts = Counter(r.zip for r in members.collect() if r.zip is not None)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
    got = [(r.Value, r.Occurrences) for r in top.orderBy("Rank").collect()]
    assert got == want


def test_profile_counts(spark, loaded):
    run, result = loaded
    values = targets.target_values(run, result.written)
    prof = {r.DestinationColumn: r for r in ops.column_profile(values).where(
        "DestinationTable = 'Claim'").collect()}
    claims = run.store.read("dw", "Claim").collect()
    billed = [r.billed_amount for r in claims if r.billed_amount is not None]
    assert prof["billed_amount"].Rows == len(claims)
    assert prof["billed_amount"].Nulls == len(claims) - len(billed)
    assert prof["billed_amount"].Distinct == len(set(billed))
    assert prof["billed_amount"].MinValue == str(min(billed))
    assert prof["billed_amount"].MaxValue == str(max(billed))


def test_extreme_decimals_are_ordered_by_all_digits(spark):
    # Made-up values that differ after the tenth digit, are negative, or fill all 38 digits.
    values = ["0.000000000000000002", "0.000000000000000001", "-0.000000000000000003", "-7.5", None]
    small = spark.createDataFrame([(v,) for v in values], "v string").selectExpr("cast(v as decimal(38,18)) AS amount")
    large = spark.createDataFrame([("9" * 38,), ("1" + "0" * 37,), ("5",)], "v string").selectExpr("cast(v as decimal(38,0)) AS amount")
    found = ops.column_profile(ops.unpivot(small, "dw", "a").union(ops.unpivot(large, "dw", "b"))).orderBy("DestinationTable").collect()
    assert [(r["MinValue"], r["MaxValue"]) for r in found] == [("-7.500000000000000000", "0.000000000000000002"), ("5", "9" * 38)]


def test_top_values_read_columns_once(spark, tmp_path):
    # Made-up rows with NULLs, repeats and a column that has no value at all.
    spark.createDataFrame([(1, "a", None), (1, "b", None), (None, "a", None), (1, None, None)], "x int, y string, z date").write.parquet(f"{tmp_path}/few")
    spark.createDataFrame([], "x decimal(5,2)").write.parquet(f"{tmp_path}/none")
    few, none = (ops.unpivot(spark.read.parquet(f"{tmp_path}/{t}"), "dw", t) for t in ("few", "none"))
    found = ops.column_top_values(few.union(none))
    assert sorted((r.DestinationTable, r.DestinationColumn, r.Rank, r.Value, r.Occurrences, r.Share) for r in found.collect()) == [
        ("few", "x", 1, "1", 3, 0.75), ("few", "y", 1, "a", 2, 0.5), ("few", "y", 2, "b", 1, 0.25)]
    scans = re.findall(r"ReadSchema: (\S+)", ops.column_top_values(few)._jdf.queryExecution().executedPlan().toString())
    assert sorted(scans) == ["struct<>", "struct<x:int,y:string,z:date>"]


def test_loads_know_the_rows_of_their_targets(spark, loaded):
    run, result = loaded
    found = {(r.DestinationSchema, r.DestinationTable): r.Rows for r in targets.loaded_rows(spark, result).collect()}
    assert {t: found[t] for t in result.written} == {t: run.store.row_count(*t) for t in result.written}
    values = targets.target_values(run, result.written)
    given = ops.column_top_values(values, rows=targets.loaded_rows(spark, result))
    assert sorted(map(tuple, given.collect())) == sorted(map(tuple, ops.column_top_values(values).collect()))
