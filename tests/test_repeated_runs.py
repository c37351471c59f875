"""Jobs that run again: changed input, folders of files, landings after a run, stopped writes."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from millrace.plans import features, warehouse
from millrace.sources import lake

NOW = "2026-10-01 03:00:00"


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_results_follow_the_input(spark, small_dir, tmp_path, mode):
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for name in ("sensor_readings", "equipment", "maintenance_history", "failure_history"):
            shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
        data = str(tmp_path)
        readings = spark.read.parquet(f"{small_dir}/sensor_readings.parquet")
        warehouse.sensor_fact_build(spark, data)
        before = warehouse.quality_kpis(spark, data).first()[0]
        ids = features.online_entities(spark, data).count()
        readings.where("hour(time) < 6").coalesce(1).write.parquet(f"{data}/new")
        part = next(x for x in os.listdir(f"{data}/new") if x.endswith(".parquet"))
        shutil.copyfile(f"{data}/new/{part}", f"{data}/sensor_readings.parquet")
        more = spark.read.parquet(f"{small_dir}/equipment.parquet")
        more = more.union(more.withColumn("equipment_id", F.concat("equipment_id", F.lit("b"))))
        more.coalesce(1).write.parquet(f"{data}/more")
        part = next(x for x in os.listdir(f"{data}/more") if x.endswith(".parquet"))
        shutil.copyfile(f"{data}/more/{part}", f"{data}/equipment.parquet")
        assert 0 < warehouse.quality_kpis(spark, data).first()[0] < before
        assert features.online_entities(spark, data).count() > ids
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)


def test_replaced_tables_keep_no_old_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string")
    lake.write_table(rows, str(tmp_path / "t"), "day")
    lake.write_table(rows.where("n = 1"), str(tmp_path / "t"), "day")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1
    for part in (rows, rows.where("n > 5")):
        lake.snapshot_export(part, str(tmp_path), "export", "2026-10-01")
    assert lake.lake_scan(spark, str(tmp_path / "export"), "n int, day string").count() == 0


def landed(spark, prices):
    """Made-up feed lines, one product each."""
    lines = [(i, "vendor", '{"product_id": "p%d", "name": "n", "category": "c", "price": %s, "stock": 1, '
              '"source": "v", "scraped_at": "2026-10-01"}' % (i, price)) for i, price in enumerate(prices)]
    feed = spark.createDataFrame(lines, "line_id bigint, feed string, payload string")
    return feed.withColumn("fetched_at", F.lit(NOW).cast("timestamp_ntz"))
