"""Load jobs report the per-file results their reference SQL states."""

import os

import pytest

from landfall.jobs import loads
from tests.compare import assert_same, duck

CASES = {
    "load_active": (loads.load_active, loads.LOAD_ACTIVE_SQL),
    "load_named": (loads.load_named, loads.LOAD_NAMED_SQL),
    "load_by_marker": (loads.load_by_marker, loads.LOAD_BY_MARKER_SQL),
    "load_latest_files": (loads.load_latest_files, loads.LOAD_LATEST_FILES_SQL),
    "incremental_since_last_success": (
        loads.incremental_since_last_success, loads.INCREMENTAL_SINCE_LAST_SUCCESS_SQL),
    "restart_after_stop": (loads.restart_after_stop, loads.RESTART_AFTER_STOP_SQL),
    "rerun_load_active": (loads.rerun_load_active, loads.RERUN_LOAD_ACTIVE_SQL),
    "parquet_target_write": (loads.parquet_target_write, loads.PARQUET_TARGET_WRITE_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_load_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
