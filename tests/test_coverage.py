"""Claims without coverage, against a comparison of every claim with every coverage row."""

import datetime as dt
import os

from landfall.jobs import loads, targets
from landfall.operators.targets import uncovered


def test_uncovered_days(spark):
    # Made-up claims and coverage: overlapping, repeated, open, and without a start or a member.
    day = lambda n: dt.date(2024, 1, n) if n else None
    claims = [(i, m, day(d)) for i, (m, d) in enumerate(
        [(1, 1), (1, 5), (1, 5), (1, 9), (2, 4), (2, 5), (3, 1), (None, 1), (1, None), (4, 7)])]
    coverage = [(m, day(a), day(b)) for m, a, b in
                [(1, 2, 5), (1, 2, 3), (1, 2, 3), (2, 5, None), (2, 5, 5), (3, None, 9), (None, 1, 9), (4, 8, 6)]]
    got = uncovered(
        spark.createDataFrame(claims, "claim_id int, member_id int, service_date date"),
        spark.createDataFrame(coverage, "member_id int, coverage_start date, coverage_end date"))
    want = [c for c, m, d in claims if m and d and not any(
        m == n and a and a <= d and (b is None or b >= d) for n, a, b in coverage)]
    assert sorted(r.claim_id for r in got.collect()) == want


def test_uncovered_claims_of_a_load(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cells = {}
    for r in loads.load_active_target_cells(spark, folder).where("DestinationTable IN ('Claim', 'MemberCoverage')").collect():
        cells.setdefault((r.DestinationTable, r.Id, r.FullFilePath, r.RecordNo), {})[r.DestinationColumn] = r.Value
    spans = {}
    for key, row in cells.items():
        if key[0] == "MemberCoverage" and row["coverage_start"]:
            spans.setdefault(row["member_id"], []).append((row["coverage_start"], row["coverage_end"]))
    want = {key[1:] for key, row in cells.items() if key[0] == "Claim" and row["member_id"] and row["service_date"]
            and not any(a <= row["service_date"] and (b is None or b >= row["service_date"])
                        for a, b in spans.get(row["member_id"], []))}
    rows = targets.uncovered_claims(spark, folder).collect()
    assert want and len(rows) == len(want)
    assert {(r.Id, r.FullFilePath, r.RecordNo) for r in rows} == want
