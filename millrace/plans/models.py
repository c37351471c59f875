"""Publication of the warehouse and feature models under their names.

Staging models are views over the operational tables; marts and features are rebuilt tables, each a
folder of numbered versions of which readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import warehouse as wh
from millrace.plans import equipment as EP
from millrace.plans.warehouse import RUN_ID, RUN_TIME
from millrace.session import scratch_path
from millrace.sources import lake
from millrace.sources.tables import read_table


def models(spark: SparkSession, data_dir: str) -> dict[str, tuple[str, str, DataFrame]]:
    """Layer, kind and defining frame of each model."""
    clean, readings = read_table(spark, data_dir, "clean_products"), read_table(spark, data_dir, "sensor_readings")
    return {
        "stg_products": ("staging", "view", wh.stg_products(clean, RUN_TIME, RUN_ID)),
        "stg_sensor_readings": ("staging", "view", wh.named_readings(readings, RUN_TIME, RUN_ID)),
        "stg_equipment": ("staging", "view", EP.equipment_staging(spark, data_dir)),
        "stg_maintenance_events": ("staging", "view", EP.maintenance_timeline(spark, data_dir)),
        "dim_products": ("marts", "table", wh.product_dimension(clean, RUN_TIME, RUN_ID)),
        "fct_sensor_readings": ("marts", "table", wh.sensor_fact(readings, RUN_TIME, RUN_ID)),
        "batch_equipment_features": ("features", "table", EP.snapshot_at(spark, data_dir)),
    }


def warehouse_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish all models and count the rows that each has when read by its name."""
    root = root or scratch_path(spark, "models")
    rows = []
    for name, (layer, kind, frame) in models(spark, data_dir).items():
        path = f"{root}/{name}" if kind == "table" else None
        rows.append((name, layer, kind, lake.materialize(frame, name, kind, path).count()))
    return spark.createDataFrame(rows, "model_name string, layer string, kind string, row_count bigint")
