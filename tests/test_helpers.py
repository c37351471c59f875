"""Feed union, view/table publication and the suite gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.operators import checks as C
from millrace.plans import models
from millrace.sources import lake
from millrace.sources.tables import read_table


def test_materialize_view_and_table(spark, small_dir, tmp_path):
    clean = read_table(spark, small_dir, "clean_products")
    view = lake.materialize(clean, "stg_clean", "view")
    assert spark.table("stg_clean").count() == view.count() == clean.count()
    table = lake.materialize(clean.limit(3), "mart_clean", "table", str(tmp_path / "mart"))
    assert table.count() == 3
    # A rebuild that stopped leaves a folder without its marker.
    (tmp_path / "mart" / "v=00002").mkdir()
    assert lake.read_model(spark, "mart_clean", str(tmp_path / "mart")).count() == 3
    assert lake.materialize(clean.limit(2), "mart_clean", "table", str(tmp_path / "mart")).count() == 2
    assert spark.table("mart_clean").count() == 2
    with pytest.raises(ValueError):
        lake.materialize(clean, "x", "table")


def test_a_view_follows_its_source(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(3).write.parquet(source)
    assert lake.materialize(spark.read.parquet(source), "followed", "view").count() == 3
    spark.range(4).write.mode("append").parquet(source)
    assert lake.read_model(spark, "followed").count() == 7


def test_all_models_are_published_with_their_rows(spark, small_dir, tmp_path):
    first, again = (models.warehouse_publish(spark, small_dir, str(tmp_path)).collect() for _ in range(2))
    assert first == again
    count = lambda table: read_table(spark, small_dir, table).count()
    distinct = read_table(spark, small_dir, "sensor_readings").distinct().count()
    events = count("maintenance_history") + count("failure_history")
    rows = {r.model_name: (r.layer, r.kind, r.row_count) for r in first}
    installed = rows["stg_equipment"][2]
    assert 0 < installed <= count("equipment")
    assert rows == {
        "stg_products": ("staging", "view", count("clean_products")),
        "stg_sensor_readings": ("staging", "view", count("sensor_readings")),
        "stg_equipment": ("staging", "view", installed), "stg_maintenance_events": ("staging", "view", events),
        "dim_products": ("marts", "table", count("clean_products")), "fct_sensor_readings": ("marts", "table", distinct),
        "batch_equipment_features": ("features", "table", installed)}


def test_suite_gate(spark):
    # Made-up suite reports for the test.
    ok = spark.createDataFrame([("a.b.not_null", 0, "pass")], "check_name string, failures bigint, status string")
    bad = spark.createDataFrame([("a.b.unique", 2, "fail")], "check_name string, failures bigint, status string")
    assert C.require_passing(ok).count() == 1
    with pytest.raises(C.SuiteFailed):
        C.require_passing(bad)
