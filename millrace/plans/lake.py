"""Lake export, storage inventory and relational extraction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import ts_utc
from millrace.plans import products as PP
from millrace.session import scratch_path, shared_path
from millrace.sources import lake
from millrace.sources.tables import SCHEMAS, read_table

EXPORT_TIME = "2026-10-01 01:00:00"
LOOKBACK_DAYS = 7
SOURCE_NAME = "operational_pipeline"
INVENTORY_TABLES = ["raw_products", "clean_products", "quarantine_products", "sensor_readings",
                    "sensor_readings_invalid", "sensor_events"]


def export_run(spark: SparkSession, data_dir: str, lake_root: str, now: str = EXPORT_TIME,
               days: int = LOOKBACK_DAYS) -> DataFrame:
    """Export the four operational tables as ``now``'s dated snapshots, then the manifest.

    Products are copied in full, newest first; readings and rejected readings only for the
    look-back window. A same-day rerun replaces that day's partition.
    """
    now_col = ts_utc(now)
    export_date = now[:10]
    lake.snapshot_export(read_table(spark, data_dir, "clean_products"), lake_root,
                         "clean_products", export_date, sort_cols=[F.desc("loaded_at")])
    lake.snapshot_export(read_table(spark, data_dir, "quarantine_products"), lake_root,
                         "quarantine_products", export_date, sort_cols=[F.desc("quarantined_at")])
    for t in ["sensor_readings", "sensor_readings_invalid"]:
        lake.lookback_export(read_table(spark, data_dir, t), lake_root, t, now_col, days,
                             export_date)
    lake.append_manifest(spark, lake_root, now_col, SOURCE_NAME, lake_root)
    parts = []
    for t in ["clean_products", "quarantine_products", "sensor_readings", "sensor_readings_invalid"]:
        snap = lake.lake_scan(spark, f"{lake_root}/{t}", SCHEMAS[t])
        parts.append(snap.filter(F.col("export_date") == F.lit(export_date).cast("date"))
                     .agg(F.lit(t).alias("table_name"),
                          F.lit(export_date).cast("date").alias("export_date"),
                          F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lake_export_run(spark, data_dir, lake_root: str | None = None):
    return export_run(spark, data_dir, lake_root or scratch_path(spark, "lake"))


def store_tables(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Store the operational tables that ``root`` lacks; returns table -> folder."""
    zones = PP.ProductZones(f"{root}/zones")
    if not lake.path_exists(spark, f"{zones.root}/{lake.COMMITTED}"):
        PP.import_zones(spark, data_dir, zones.root)
        lake.commit(spark, zones.root)
    paths = {"raw_products": zones.raw, "clean_products": zones.clean_version(1),
             "quarantine_products": zones.quarantine}
    for t, col in [("sensor_readings", "time"), ("sensor_readings_invalid", "time"),
                   ("sensor_events", "timestamp")]:
        path = paths[t] = f"{root}/timeseries/{t}"
        if lake.path_exists(spark, f"{path}/{lake.COMMITTED}"):
            continue
        dated = read_table(spark, data_dir, t).withColumn("date", F.to_date(col))
        sort = ["sensor_id", col]
        lake.write_partitions(dated, path, "date", sort_within=sort)
        lake.commit(spark, path)
    return paths


def table_inventory(spark, data_dir, root: str | None = None):
    """Rows, bytes and partitions of the stored tables; the same input is stored only once."""
    version = lake.input_version(spark, data_dir, INVENTORY_TABLES)
    paths = store_tables(spark, data_dir, root or shared_path(spark, "stored", version))
    return lake.table_inventory(spark, {t: paths[t] for t in INVENTORY_TABLES})


def extract_table(spark: SparkSession, source: str, table: str, split_col: str,
                  partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a relational table in parallel.

    ``source`` is a JDBC URL (one range query for each of ``partitions`` slices of ``split_col``,
    bounds taken from the table) or a folder of Parquet tables exported from the database, whose
    scan is parallel as it is.
    """
    if source.startswith("jdbc:"):
        bounds = spark.read.jdbc(
            source, f"(SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}) b",
            properties=properties or {}).first()
        return lake.jdbc_extract(spark, source, table, split_col, int(bounds.lo or 0),
                                 int(bounds.hi or 0) + 1, partitions, properties)
    return read_table(spark, source, table)


def relational_table_extract(spark, data_dir, table: str = "raw_products",
                             split_col: str = "id", partitions: int = 8):
    """The rows of ``table`` with the number of the range of ``split_col`` that each lies in, for writers that split by it."""
    out = extract_table(spark, data_dir, table, split_col, partitions)
    low, high = out.agg(F.min(split_col), F.max(split_col)).first()
    number = F.width_bucket(split_col, F.lit(low), F.lit((high or 0) + 1), F.lit(partitions)) - 1
    return out.select(F.coalesce(number, F.lit(0)).cast("int").alias("slice"), *out.columns)


# ---------------------------------------------------------------- the same results in SQL

LAKE_EXPORT_RUN_SQL = """
SELECT 'clean_products' AS table_name, DATE '2026-10-01' AS export_date, count(*) AS rows
FROM clean_products
UNION ALL SELECT 'quarantine_products', DATE '2026-10-01', count(*) FROM quarantine_products
UNION ALL SELECT 'sensor_readings', DATE '2026-10-01', count(*) FROM sensor_readings
  WHERE time >= TIMESTAMPTZ '2026-10-01 01:00:00+00' - INTERVAL 7 DAYS
UNION ALL SELECT 'sensor_readings_invalid', DATE '2026-10-01', count(*) FROM sensor_readings_invalid
  WHERE time >= TIMESTAMPTZ '2026-10-01 01:00:00+00' - INTERVAL 7 DAYS
"""
