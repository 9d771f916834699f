"""Registry, feed-health, landing and fleet reports agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from ridetime.operators import fleet_sql, monitoring_sql, registry_sql
from ridetime.plans import jobs
from tests.oracle import assert_same, duck

CASES = [
    ("load_watchlist", registry_sql.WATCHED_PAIRS_SQL, False),
    ("distinct_lines", registry_sql.SORTED_LINE_NAMES_SQL, True),
    ("split_line_names", registry_sql.SPLIT_LINE_NAMES_SQL, False),
    ("match_registry", registry_sql.REGISTRY_MATCHES_SQL, False),
    ("resolve_watchlist", registry_sql.RESOLVED_LINES_SQL, False),
    ("missing_lines", registry_sql.MISSING_LINES_SQL, True),
    ("poll_code_audit", registry_sql.POLL_CODE_AUDIT_SQL, False),
    ("watchlist_status", registry_sql.WATCHLIST_STATUS_SQL, False),
    ("collector_run_report", monitoring_sql.RUN_REPORT_SQL, False),
    ("feed_health_hourly", monitoring_sql.FEED_HEALTH_HOURLY_SQL, False),
    ("poll_outcomes", monitoring_sql.POLL_OUTCOMES_SQL, False),
    ("poll_errors_by_type", monitoring_sql.POLL_ERRORS_BY_TYPE_SQL, False),
    ("line_availability", monitoring_sql.LINE_AVAILABILITY_SQL, False),
    ("misfiled_snapshots", monitoring_sql.MISFILED_SNAPSHOTS_SQL, False),
    ("unreadable_snapshots", monitoring_sql.UNREADABLE_SNAPSHOTS_SQL, False),
    ("duplicate_snapshots", monitoring_sql.DUPLICATE_SNAPSHOTS_SQL, False),
    ("collector_timing", monitoring_sql.COLLECTOR_TIMING_SQL, False),
    ("sync_summary", monitoring_sql.SYNC_SUMMARY_SQL, False),
    ("raw_volume_daily", monitoring_sql.RAW_VOLUME_DAILY_SQL, False),
    ("late_files", monitoring_sql.LATE_FILES_SQL, False),
    ("collection_gaps", monitoring_sql.COLLECTION_GAPS_SQL, False),
    ("collection_gap_daily", monitoring_sql.MISSED_MINUTES_DAILY_SQL, False),
    ("reconcile_landing", monitoring_sql.RECONCILED_LANDING_SQL, False),
    ("bronze_ingest_log", monitoring_sql.INGEST_LOG_SQL, False),
    ("compact_landing", monitoring_sql.ARCHIVED_HOURS_SQL, False),
    ("reading_age_stats", fleet_sql.READING_AGE_STATS_SQL, False),
    ("repeated_readings", fleet_sql.REPEATED_READINGS_SQL, False),
    ("hourly_active_vehicles", fleet_sql.HOURLY_ACTIVE_VEHICLES_SQL, False),
    ("fleet_activity", fleet_sql.FLEET_ACTIVITY_SQL, False),
    ("accessible_share", fleet_sql.ACCESSIBLE_SHARE_SQL, False),
    ("positions_per_minute", fleet_sql.POSITIONS_PER_MINUTE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, sql, ordered, scale):
    folder = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), sql, ordered=ordered)
