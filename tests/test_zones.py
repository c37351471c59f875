"""Product zones, landing and the daily run; master-data load and feature backfill resume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from millrace.plans import equipment as EP
from millrace.sources.tables import read_table


def _records(spark, rows):
    return spark.createDataFrame(rows, "id bigint, batch_id string, raw_data string")


def test_master_reload_inserts_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "masters")
    first = {r.table_name: r for r in EP.equipment_master_load(spark, small_dir, root).collect()}
    second = {r.table_name: r for r in EP.equipment_master_load(spark, small_dir, root).collect()}
    assert first["equipment"].inserted == read_table(spark, small_dir, "equipment").count()
    assert all(r.inserted == 0 for r in second.values())
    assert spark.read.parquet(f"{root}/equipment").count() == first["equipment"].inserted


def test_backfill_resumes_and_never_sees_the_future(spark, small_dir, tmp_path):
    store = str(tmp_path / "offline")
    assert EP.backfill(spark, small_dir, store, "2026-09-25", "2026-09-27") == \
        ["2026-09-25", "2026-09-26", "2026-09-27"]
    assert EP.backfill(spark, small_dir, store, "2026-09-25", "2026-09-29") == \
        ["2026-09-28", "2026-09-29"]
    stored = EP.read_store(spark, store).filter(F.col("feature_date") == "2026-09-26")
    fresh = EP.snapshot_at(spark, small_dir, "2026-09-26")
    cols = [c for c in fresh.columns if c != "feature_timestamp"]
    assert sorted(map(tuple, stored.select(cols).collect()), key=str) == \
        sorted(map(tuple, fresh.select(cols).collect()), key=str)
