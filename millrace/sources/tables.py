"""Declared read schemas of the operational tables.

Every job reads its inputs with one of these schemas rather than inferring them, so that a
changed or damaged file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import use_utc

SCHEMAS: dict[str, str] = {
    "product_feed": "line_id bigint, feed string, payload string, fetched_at timestamp_ntz",
    "raw_products": (
        "id bigint, source string, ingestion_time timestamp_ntz, raw_data string, "
        "batch_id string, processed boolean"
    ),
    "clean_products": (
        "product_id string, name string, price decimal(10,2), stock int, source string, "
        "category string, loaded_at timestamp_ntz"
    ),
    "quarantine_products": "id bigint, raw_data string, issues string, quarantined_at timestamp_ntz",
    "sensor_messages": (
        "key string, value string, msg_partition int, msg_offset bigint, ingest_ts timestamp"
    ),
    "sensor_readings": (
        "time timestamp, sensor_id string, temperature decimal(5,2), humidity decimal(5,2), "
        "pressure decimal(6,2), location string"
    ),
    "sensor_readings_invalid": "time timestamp, sensor_id string, raw_data string, issues string",
    "sensor_events": (
        "event_id string, sensor_id string, timestamp timestamp, temperature decimal(6,2), "
        "created_at timestamp"
    ),
    "sensors": (
        "sensor_id string, equipment_id string, sensor_type string, measurement_unit string, "
        "normal_range_min decimal(10,2), normal_range_max decimal(10,2), "
        "critical_threshold decimal(10,2), created_at timestamp_ntz"
    ),
    "equipment": (
        "equipment_id string, equipment_type string, location string, installation_date date, "
        "manufacturer string, model string, rated_capacity int, last_maintenance_date date, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "maintenance_history": (
        "maintenance_id bigint, equipment_id string, maintenance_date date, "
        "maintenance_type string, description string, cost decimal(10,2), performed_by string, "
        "created_at timestamp_ntz"
    ),
    "failure_history": (
        "failure_id bigint, equipment_id string, failure_date timestamp_ntz, failure_type string, "
        "severity string, downtime_hours decimal(6,2), repair_cost decimal(10,2), "
        "root_cause string, created_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one operational table from ``data_dir`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def first_column(name: str) -> str:
    """The identifying first column of a table, as the assertions report it."""
    return SCHEMAS[name].split(",")[0].split()[0]
