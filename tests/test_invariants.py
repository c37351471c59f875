"""Invariants: results do not depend on partitioning, and later events never reach a snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from millrace.operators import equipment as E
from millrace.sources.tables import read_table
from millrace.streaming import consumer as C


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_message_checks_ignore_partitioning(spark, small_dir):
    msgs = read_table(spark, small_dir, "sensor_messages")
    a = C.validated(C.check_batch(msgs.coalesce(1)))
    b = C.validated(C.check_batch(msgs.repartition(5, "key")))
    assert _rows(a) == _rows(b)


def test_later_events_never_change_a_snapshot(spark, small_dir):
    equipment = read_table(spark, small_dir, "equipment")
    maint = read_table(spark, small_dir, "maintenance_history")
    fail = read_table(spark, small_dir, "failure_history")
    as_of = "2026-09-15"
    dates = E.as_of_list(spark, [as_of])
    run = F.lit(dt.datetime(2026, 10, 1, 4))
    before = E.equipment_features(equipment, E.maintenance_timeline(maint, fail), dates, run)
    # Made-up events for the test, all dated after the as-of date.
    later_fail = fail.limit(20).withColumn("failure_date", F.lit(dt.datetime(2026, 9, 20)))
    later_maint = maint.limit(20).withColumn("maintenance_date", F.lit(dt.date(2026, 9, 16)))
    after = E.equipment_features(
        equipment, E.maintenance_timeline(maint.unionByName(later_maint),
                                          fail.unionByName(later_fail)), dates, run)
    assert _rows(before) == _rows(after)
