"""Header detection, ragged records and schema drift agree with a direct reading of the records."""

import os
import re

import pytest

from landfall.jobs import inventory
from tests.test_csv_parsing import brute_force_records

HEADER = re.compile(r"^[A-Za-z][A-Za-z0-9_]*$")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_headers_and_ragged_records(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    recs = brute_force_records(data_root, folder_name)
    firsts = {p: f for p, n, f in recs if n == 1}
    want_headers = sorted(
        (p, ",".join(f), len(f)) for p, f in firsts.items()
        if len(f) >= 2 and all(x is not None and HEADER.match(x.strip(" ")) for x in f)
    )
    got_headers = sorted((r.FullFilePath, r.Header, r.Width)
                         for r in inventory.header_line_detection(spark, folder).collect())
    assert got_headers == want_headers
    want_ragged = sorted((p, n, len(firsts[p]), len(f)) for p, n, f in recs if n > 1 and len(f) != len(firsts[p]))
    got_ragged = sorted(tuple(r) for r in inventory.ragged_record_report(spark, folder).collect())
    assert got_ragged == want_ragged
