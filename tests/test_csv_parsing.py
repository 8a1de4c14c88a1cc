"""Record splitting and field parsing match a plain Python reading of the same rules."""

import os

import pytest
from pyspark.sql import functions as F

from landfall.functions.csvtext import is_blank, split_fields
from landfall.jobs import inventory


def parse_line(line: str) -> list:
    """Brute-force field split: quoted fields run to the next undoubled quote or the end."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            k = line.find(",", j)
            tail = line[j:] if k < 0 else line[j:k]
            value = "".join(buf) + tail
            i = n if k < 0 else k
        else:
            k = line.find(",", i)
            value = line[i:] if k < 0 else line[i:k]
            i = n if k < 0 else k
        fields.append(value if value != "" else None)
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


EDGE_LINES = [
    "a,b,c", "a,,b", "a,b,", ",a", '"x, y",z', '"Pruitt ""Doc""",1', '"unclosed, rest',
    'tail"', '"",x', " sp , q ", '"abc"def,g', 'x"y,z', "single", "Ünïcode,名前,",
    '"a""",b', ",,", '""""', "1,\"2,3\",4,\"\"",
]


@pytest.mark.parametrize("line", EDGE_LINES)
def test_split_fields_edge_cases(spark, line):
    got = spark.createDataFrame([(line,)], "l string").select(split_fields(F.col("l"))).first()[0]
    assert got == parse_line(line)


def test_blank_lines(spark):
    rows = spark.createDataFrame([("",), ("   ",), (" a ",), ("\t",)], "l string")
    assert [r[0] for r in rows.select(is_blank(F.col("l"))).collect()] == [True, True, False, True]


def brute_force_records(data_root: str, folder_name: str):
    import duckdb

    folder = os.path.join(data_root, folder_name)
    con = duckdb.connect()
    files = con.sql(
        f"SELECT FileId, FullFilePath FROM '{folder}/landing_files.parquet' "
        f"WHERE ends_with(FileName, '.csv') AND NOT regexp_matches(FullFilePath, '(^|/)[_.]')"
    ).fetchall()
    keep = dict(files)
    lines = con.sql(f"SELECT FileId, LineNo, Line FROM '{folder}/landed_records.parquet'").fetchall()
    by_file = {}
    for fid, no, line in lines:
        if fid in keep:
            by_file.setdefault(fid, []).append((no, line))
    out = []
    for fid, items in by_file.items():
        rec = 0
        for _, line in sorted(items):
            for part in line.split("\n"):
                if part.strip(" \t\r\f\v") == "":
                    continue
                rec += 1
                out.append((keep[fid], rec, tuple(parse_line(part))))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_csv_scan_matches_brute_force(spark, data_root, folder_name):
    got = inventory.csv_scan(spark, os.path.join(data_root, folder_name)).collect()
    got = sorted(((r[0], r[1], tuple(r[2])) for r in got), key=repr)
    assert got == brute_force_records(data_root, folder_name)
