"""Equipment staging, timeline, features and assertions against their SQL statements."""

from __future__ import annotations

import pytest

from millrace.plans import equipment as EP
from oracle import assert_same

CASES = [
    (EP.equipment_staging, EP.EQUIPMENT_STAGING_SQL, False),
    (EP.maintenance_timeline, EP.MAINTENANCE_TIMELINE_SQL, False),
    (EP.maintenance_stats, EP.MAINTENANCE_STATS_SQL, False),
    (EP.equipment_type_risk, EP.EQUIPMENT_TYPE_RISK_SQL, False),
    (EP.equipment_feature_snapshot, EP.EQUIPMENT_FEATURE_SNAPSHOT_SQL, False),
    (EP.equipment_feature_backfill, EP.EQUIPMENT_FEATURE_BACKFILL_SQL, False),
    (EP.failure_labels, EP.FAILURE_LABELS_SQL, False),
    (EP.reasonable_values_check, EP.REASONABLE_VALUES_CHECK_SQL, False),
    (EP.feature_completeness_check, EP.FEATURE_COMPLETENESS_CHECK_SQL, False),
    (EP.foreign_key_orphans, EP.FOREIGN_KEY_ORPHANS_SQL, False),
    (EP.sensor_activity, EP.SENSOR_ACTIVITY_SQL, True),
    (EP.load_audit, EP.LOAD_AUDIT_SQL, False),
    (EP.sensor_events_timeseries_load, EP.SENSOR_EVENTS_TIMESERIES_LOAD_SQL, False),
    (EP.null_check, EP.NULL_CHECK_SQL, False),
    (EP.unique_check, EP.UNIQUE_CHECK_SQL, False),
    (EP.accepted_values_check, EP.ACCEPTED_VALUES_CHECK_SQL, False),
    (EP.expression_check, EP.EXPRESSION_CHECK_SQL, False),
    (EP.equipment_master_load, EP.EQUIPMENT_MASTER_LOAD_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, ordered):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d, ordered)
