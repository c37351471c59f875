"""Stores that grow by one day at a time: they read only what is new and agree with a full computation."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from millrace.operators import feature_store as S
from millrace.plans import features, warehouse
from millrace.sources import lake
from oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stored_days_give_the_pattern_of_all_readings(spark, request, which):
    data = request.getfixturevalue(which)
    assert_same(warehouse.hourly_pattern_by_day(spark, data), warehouse.HOURLY_SENSOR_PATTERN_SQL, data, True)


def test_a_new_day_is_added_without_the_old_ones(spark, small_dir, tmp_path):
    readings = spark.read.parquet(f"{small_dir}/sensor_readings.parquet")
    root = str(tmp_path / "hours")
    for name, days in (("old", "time < '2026-09-29'"), ("new", "time >= '2026-09-29'")):
        readings.where(days).write.parquet(str(tmp_path / name / "sensor_readings.parquet"))
        found = warehouse.hourly_pattern_by_day(spark, str(tmp_path / name), root).collect()
    assert found == warehouse.hourly_sensor_pattern(spark, small_dir).collect()
    os.makedirs(f"{root}/days/through=2026-12-01")  # as a stopped run leaves it
    assert warehouse.hourly_pattern_by_day(spark, str(tmp_path / "new"), root).collect() == found


def test_history_gives_the_newest_features_of_any_date(spark, tmp_path):
    rows = [("a", "2026-01-01", 1), ("b", "2026-01-01", 2), ("a", "2026-01-05", 3), ("c", "2026-01-09", 4), ("a", "2026-01-09", 5)]
    store = spark.createDataFrame(rows, "equipment_id string, day string, n int").select(
        "equipment_id", F.col("day").cast("date").alias("feature_date"), "n")
    history = features.FeatureHistory(spark, str(tmp_path / "history"))
    for day in ("2026-01-01", "2026-01-05", "2026-01-09"):
        history.add(store.where(F.col("feature_date") == F.lit(day).cast("date")), day)
    lake.write_table(store, str(tmp_path / "history/closed/valid_until=2026-02-01"))  # as a stopped run leaves it
    for day in ("2025-12-31", "2026-01-01", "2026-01-04", "2026-01-05", "2026-01-20", "2026-03-01"):
        wanted = S.features_as_of(store, day, names=["feature_date", "n"]).collect()
        assert sorted(S.valid_at(history.read(), day, names=["feature_date", "n"]).collect()) == sorted(wanted)
    with pytest.raises(ValueError):
        history.add(store, "2026-01-09")


def test_a_lookup_opens_only_the_folder_of_its_key(spark, tmp_path):
    store = features.OnlineStore(spark, str(tmp_path / "store"))
    rows = [(f"equipment:{i}", "{}") for i in range(200)]
    store.write(spark.createDataFrame(rows, "key string, value string").withColumn("expires_at", F.lit(None).cast("timestamp")))
    assert store.read().count() == 200
    one = store.read(["equipment:7", "equipment:none"])
    assert [r.key for r in one.collect()] == ["equipment:7"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan)


def test_a_version_looks_at_the_marker_not_at_each_file(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(100).repartition(9).write.parquet(path)
    first = lake.input_version(spark, str(tmp_path), ["t"])
    assert first == lake.input_version(spark, str(tmp_path), ["t"]) and "part-" not in first
    spark.range(5).write.mode("append").parquet(path)
    second = lake.input_version(spark, str(tmp_path), ["t"])
    lake.write_partitions(spark.range(5).withColumn("day", F.lit(1)), path, "day")
    assert len({first, second, lake.input_version(spark, str(tmp_path), ["t"])}) == 3
    assert "missing" in lake.input_version(spark, str(tmp_path), ["none"])
