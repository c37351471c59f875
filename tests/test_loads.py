"""Manual loads, vendor feeds, product versions, thresholds, gated releases and forecasts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.operators import dashboard as D
from millrace.operators import equipment as E
from millrace.plans import features as FP
from millrace.plans import ml as MP

NOW = "2026-10-01 02:30:00"


def _raw(spark, rows):
    """Made-up raw records ``(id, batch_id, time, payload)``, none processed."""
    return spark.createDataFrame([(i, "form", t, p, b, False) for i, b, t, p in rows],
                                 "id bigint, source string, ingestion_time string, raw_data string, "
                                 "batch_id string, processed boolean") \
        .withColumn("ingestion_time", F.col("ingestion_time").cast("timestamp_ntz"))


def _payload(pid, name, price, stock):
    return f'{{"product_id": "{pid}", "name": "{name}", "price": {price}, "stock": {stock}}}'


def test_only_values_beyond_a_limit_breach_it(spark):
    # Made-up sensors and readings.
    sensors = spark.createDataFrame(
        [("t", "E1", "Temperature", 0, 50, 60), ("v", "E1", "vibration", 0, 1, 2), ("p", None, "pressure", None, None, 1000)],
        "sensor_id string, equipment_id string, sensor_type string, normal_range_min int, normal_range_max int, "
        "critical_threshold int")
    readings = spark.createDataFrame(
        [(s, t, 5.0, p) for s, t, p in [("t", 50.0, 9.0), ("t", 51.0, 9.0), ("t", 61.0, 9.0), ("t", None, 9.0),
                                        ("v", 99.0, 9.0), ("p", 99.0, 1001.0), ("p", 99.0, 1000.0), ("u", 99.0, 9.0)]],
        "sensor_id string, temperature double, humidity double, pressure double") \
        .withColumn("reading_timestamp", F.current_timestamp())
    got = D.threshold_breaches(readings, sensors).collect()
    assert sorted((r.sensor_id, float(r.value), r.severity) for r in got) == [
        ("p", 1001.0, "critical"), ("t", 51.0, "warning"), ("t", 61.0, "critical")]


def test_requests_do_not_depend_on_each_other(spark, small_dir):
    every = {r.equipment_id: r for r in MP.equipment_risk_requests(spark, small_dir).collect()}
    known = next(k for k, r in every.items() if r.found)
    got = {r.equipment_id: r for r in
           MP.equipment_risk_requests(spark, small_dir, [known, "no such unit", known]).collect()}
    assert set(got) == {known, "no such unit"} and got[known] == every[known]
    assert tuple(got["no such unit"])[1:] == (False, None, None, None, None)


def test_one_failing_row_holds_back_the_release(spark, small_dir, tmp_path):
    held = FP.daily_feature_release(spark, small_dir, root=str(tmp_path / "a"))
    failing = held.filter(F.size("failed_checks") > 0).count()
    assert [r.released for r in held.select("released").distinct().collect()] == [failing == 0]
    assert bool(FP.OnlineStore(spark, str(tmp_path / "a/store")).versions()) == (failing == 0)
    # Before any equipment was installed there are no features, so every row fails.
    with pytest.raises(ValueError):
        FP.daily_feature_release(spark, small_dir, "1900-01-01", str(tmp_path / "b"), strict=True)
    assert not FP.OnlineStore(spark, str(tmp_path / "b/store")).versions()


def test_forecast_labels_look_only_ahead(spark):
    features = spark.createDataFrame([(e, "2025-01-10") for e in "abcde"], "equipment_id string, d string") \
        .select("equipment_id", F.to_date("d").alias("feature_date"))
    failures = spark.createDataFrame([("a", "2025-01-10"), ("b", "2025-01-11"), ("b", "2025-01-11"),
                                      ("c", "2025-01-20"), ("d", "2025-01-21"), (None, "2025-01-12")],
                                     "equipment_id string, failure_date string") \
        .withColumn("failure_date", F.to_date("failure_date"))
    got = {r.equipment_id: r.label for r in E.forecast_labels(features, failures, 10).collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 0}


def test_backtest_keeps_its_runs_apart_and_refuses_unknown_outcomes(spark, small_dir, tmp_path):
    got = MP.failure_forecast_backtest(spark, small_dir, registry_root=str(tmp_path / "runs")).collect()
    assert {(r.side, r.feature_date == dt.date(2025, 10, 1)) for r in got} == {("train", False), ("test", True)}
    assert all(0 <= r.probability <= 1 for r in got)
    assert MP.RunRegistry(spark, str(tmp_path / "runs")).runs() == [1]
    with pytest.raises(ValueError):
        MP.failure_forecast_backtest(spark, small_dir, train_dates=["2025-01-01"])
