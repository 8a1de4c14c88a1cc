"""Member versions and withdrawn re-deliveries against plain loops, on rows made up here."""

import datetime as dt
import random

from landfall.jobs import deliveries, inventory, loads
from landfall.operators.history import version_intervals
from landfall.operators.store import ORIGIN
from landfall.sources.zones import TableZone
from tests.test_loader import ENTITIES, ENTITY_SCHEMA, MAPPING_SCHEMA, MAPPINGS, T0

FILE_SCHEMA = "FileId bigint, FileName string, FullFilePath string, CreateDate timestamp_ntz, LastModifiedDateTime timestamp_ntz"


def test_versions_against_a_loop(spark):
    pick = random.Random(2)
    rows = [(pick.choice([1, 1, 1, 2, 3, None]), T0 + dt.timedelta(hours=7 * pick.randrange(30)), n,
             pick.choice(["a", "b", None]), pick.choice([True, None])) for n in range(300)]
    found = version_intervals(spark.createDataFrame(rows, "k int, at timestamp_ntz, n int, x string, y boolean"), "k", "at", ["n"], ["x", "y"])
    expected = []
    for key in (1, 2, 3):
        states = {at: (x, y) for k, at, n, x, y in sorted(rows, key=lambda r: r[2]) if k == key}
        versions = []
        for at in sorted(states):
            if not versions or versions[-1][1] != states[at]:
                versions.append((at, states[at]))
        ends = [v[0] for v in versions[1:]] + [None]
        expected += [(key, at, end, *state) for (at, state), end in zip(versions, ends, strict=True)]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected


def made_up_run(spark, files):
    """A run over files given as (path, hour, lines)."""
    inventory_rows = [(i, path.rsplit("/", 1)[-1], path, None, T0 + dt.timedelta(hours=hour)) for i, (path, hour, _) in enumerate(files)]
    lines = [(0, i, n, line) for i, (_, _, own) in enumerate(files) for n, line in enumerate(own)]
    zone = TableZone(spark, spark.createDataFrame(inventory_rows, FILE_SCHEMA),
                     spark.createDataFrame(lines, "RecordId bigint, FileId bigint, LineNo bigint, Line string"))
    return loads.Run.create(spark, zone, spark.createDataFrame(ENTITIES, ENTITY_SCHEMA), spark.createDataFrame(MAPPINGS, MAPPING_SCHEMA))


def test_member_history(spark):
    run = made_up_run(spark, [
        ("/a/Member.csv", 0, ["1,Ada,Lane,1980-02-29,00501,Y", ",No,Key,,,"]),
        ("/b/Member.csv", 30, ["1,Ada,Lane,1980-02-29,00501,Y", "2,Bo,Ng,,,N"]),
        ("/c/Member.csv", 60, ["1,Old,Row,1980-02-29,00501,Y", "1,Ada,Ng,1980-02-29,00501,Y"]),
        ("/d/Member.csv", 90, ["1,Ada,Lane,1980-02-29,00501,Y"]),
    ])
    found = deliveries.member_history_with(run).orderBy("member_id", "ValidFrom").collect()
    hours = [(r["member_id"], r["full_name"], *[None if t is None else (t - T0).total_seconds() / 3600 for t in (r["ValidFrom"], r["ValidTo"])]) for r in found]
    assert hours == [(1, "Ada Lane", 0, 60), (1, "Ada Ng", 60, 90), (1, "Ada Lane", 90, None), (2, "Bo Ng", 30, None)]
    assert found[0]["email"] is None and found[0]["zip"] == "00501"


def test_changes_between_deliveries_against_a_loop(spark):
    # Made-up deliveries of members; one has only a row without a key.
    pick = random.Random(5)
    names, flags = ["Ada", "ada", "Bo", ""], ["Y", "N", "?"]
    files = [(f"/{pick.randrange(10**6)}/Member.csv", pick.randrange(4), [
        f"{pick.choice(['1', '01', '2', '3', '4', 'x'])},{pick.choice(names)},Lane,1980-02-29,00501,{pick.choice(flags)}"
        for _ in range(pick.randrange(1, 6))]) for _ in range(8)] + [("/none/Member.csv", 2, ["x,No,Key,,,"])]
    run = made_up_run(spark, files)
    found = {(r["FullFilePath"], r["Key"]): (r["Change"], r["ChangedColumns"]) for r in deliveries.delivery_changes_with(run).collect()}

    expected, before = {}, None
    for path, _, lines in sorted(files, key=lambda f: (f[1], f[0])):
        after = {}
        for line in lines:
            key, name, *_, flag = line.split(",")
            if key != "x":
                after[str(int(key))] = (name or None, {"Y": True, "N": False}.get(flag))
        for key in (before or {}).keys() | after.keys() if before is not None else ():
            old, new = before.get(key), after.get(key)
            if old is None or new is None:
                expected[path, key] = ("gone" if new is None else "new", [])
            elif old != new:
                expected[path, key] = ("changed", [c for c, a, b in zip(("full_name", "enrolled"), old, new) if a != b])
        before = after
    assert found == expected and {change for change, _ in found.values()} == {"new", "gone", "changed"}


def test_withdrawing_takes_only_later_copies(spark):
    own = ["1,Ada,Lane,1980-02-29,00501,Y", "1,Ada,Lane,1980-02-29,00501,Y"]
    run = made_up_run(spark, [
        ("/b/Member.csv", 1, own), ("/a/Member.csv", 1, own), ("/c/Member.csv", 2, own), ("/d/Member.csv", 3, own[:1]),
        ("/MemberCoverage.csv", 0, own)])
    which = loads.lake_active(run)
    pairs = run.pairs(which)
    run.load(which, pairs=pairs)
    copies = deliveries.redeliveries(pairs, inventory.repeated_contents(run.zone.line_table()))
    found = sorted((r["FullFilePath"], r["Original"], r["RowsRemoved"], r["TargetRows"]) for r in deliveries.withdraw(run, copies).collect())
    assert found == [("/b/Member.csv", "/a/Member.csv", 2, 3), ("/c/Member.csv", "/a/Member.csv", 2, 3)]
    left = run.store.read("dw", "Member", origin=True)
    assert sorted(r[ORIGIN[1]] for r in left.collect()) == ["/a/Member.csv", "/a/Member.csv", "/d/Member.csv"]
    assert run.store.row_count("dw", "MemberCoverage") == 2
    assert deliveries.withdraw(run, copies).count() == 0


def test_inferred_types_come_before_declared_ones(spark):
    run = made_up_run(spark, [
        ("/a/Member.csv", 0, ["01,Ada,Lane,1980-02-29,00501,true", "2,Bo,Ng,,10001,"]),
        ("/b/Member.csv", 1, ["3,Cy,,1990-07-15,0213x,Y", "4,Di,Roy,,00501,N"]),
        ("/MemberCoverage.csv", 0, ["1,007,120.50", "2,8,80"]),
    ])
    result = loads.load_with_inference_with(run)
    assert {r["Status"] for r in result.audit.collect()} == {"Success"}
    rows = run.store.read("dw", "Member").orderBy("member_id").collect()
    # Only the first file's codes are all whole numbers.
    assert [r["zip"] for r in rows] == ["501", "10001", "0213x", "00501"]
    assert [r["enrolled"] for r in rows] == [True, None, True, False] and str(rows[0]["birth_date"]) == "1980-02-29"
    cover = run.store.read("dw", "MemberCoverage").orderBy("member_id").collect()
    assert [(str(r["premium"]), r["plan_code"]) for r in cover] == [("120.50", "7"), ("80.00", "8")]
