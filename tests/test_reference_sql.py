"""Every job with a reference SQL statement returns the same rows as DuckDB does."""

import pytest

from landfall.jobs import audit, control, inventory
from tests.compare import assert_same, duck

CASES = {
    "active_entities": (control.active_entities, control.ACTIVE_ENTITIES_SQL),
    "entities_by_destination": (control.entities_by_destination, control.ENTITIES_BY_DESTINATION_SQL),
    "source_system_filter": (control.source_system_filter, control.SOURCE_SYSTEM_FILTER_SQL),
    "load_order": (control.load_order, control.LOAD_ORDER_SQL),
    "entity_field_join": (control.entity_field_join, control.ENTITY_FIELD_JOIN_SQL),
    "load_plan": (control.load_plan, control.LOAD_PLAN_SQL),
    "ddl_column_list": (control.ddl_column_list, control.DDL_COLUMN_LIST_SQL),
    "cast_select_list": (control.cast_select_list, control.CAST_SELECT_LIST_SQL),
    "type_resolution": (control.type_resolution, control.TYPE_RESOLUTION_SQL),
    "plan_validation": (control.plan_validation, control.PLAN_VALIDATION_SQL),
    "load_waves": (control.load_waves, control.LOAD_WAVES_SQL),
    "shared_targets": (control.shared_targets, control.SHARED_TARGETS_SQL),
    "audit_dedup": (audit.audit_dedup, audit.AUDIT_DEDUP_SQL),
    "last_successful_load": (audit.last_successful_load, audit.LAST_SUCCESSFUL_LOAD_SQL),
    "audit_failure_summary": (audit.audit_failure_summary, audit.AUDIT_FAILURE_SUMMARY_SQL),
    "audit_count_mismatch": (audit.audit_count_mismatch, audit.AUDIT_COUNT_MISMATCH_SQL),
    "load_duration_stats": (audit.load_duration_stats, audit.LOAD_DURATION_STATS_SQL),
    "audit_daily_volume": (audit.audit_daily_volume, audit.AUDIT_DAILY_VOLUME_SQL),
    "load_volume_anomaly": (audit.load_volume_anomaly, audit.LOAD_VOLUME_ANOMALY_SQL),
    "audit_path_backfill": (audit.audit_path_backfill, audit.AUDIT_PATH_BACKFILL_SQL),
    "file_extension_filter": (inventory.file_extension_filter, inventory.FILE_EXTENSION_FILTER_SQL),
    "entity_file_match": (inventory.entity_file_match, inventory.ENTITY_FILE_MATCH_SQL),
    "latest_file_per_name": (inventory.latest_file_per_name, inventory.LATEST_FILE_PER_NAME_SQL),
    "late_file_detection": (inventory.late_file_detection, inventory.LATE_FILE_DETECTION_SQL),
    "orphan_files": (inventory.orphan_files, inventory.ORPHAN_FILES_SQL),
    "missing_source_files": (inventory.missing_source_files, inventory.MISSING_SOURCE_FILES_SQL),
    "unaudited_files": (inventory.unaudited_files, inventory.UNAUDITED_FILES_SQL),
    "audit_gap_report": (inventory.audit_gap_report, inventory.AUDIT_GAP_REPORT_SQL),
    "target_freshness": (inventory.target_freshness, inventory.TARGET_FRESHNESS_SQL),
    "file_row_counts": (inventory.file_row_counts, inventory.FILE_ROW_COUNTS_SQL),
    "redelivered_files": (inventory.redelivered_files, inventory.REDELIVERED_FILES_SQL),
    "view_sql_scan": (inventory.view_sql_scan, inventory.VIEW_SQL_SCAN_SQL),
    "source_target_reconciliation": (
        inventory.source_target_reconciliation, inventory.SOURCE_TARGET_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    import os

    folder = os.path.join(data_root, folder_name)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
