"""Warehouse queries: the reading fact, the product dimension and the dashboards over them.

Each query is a function of ``(spark, data_dir)`` that reads the operational tables in
``data_dir`` and returns a DataFrame. The marts are composed into each dashboard plan rather
than materialised, so Catalyst prunes the scan to the columns a dashboard needs and the only
exchanges are the fact's de-duplication and the final aggregate.

The ``*_SQL`` constants state the same results in plain SQL over the tables (registered as
views under their names); the tests compare each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import ts_utc
from millrace.operators import dashboard as dash
from millrace.operators import rollups
from millrace.operators import warehouse as wh
from millrace.session import scratch_path, shared_path
from millrace.sources import lake
from millrace.sources.tables import SCHEMAS, read_table, table_path

RUN_TIME = "2026-10-01 03:00:00"
RUN_ID = "run_0001"
DASHBOARD_NOW = "2026-10-01 00:00:00"


def fact_path(spark: SparkSession, data_dir: str) -> str:
    """Where ``sensor_fact_build`` publishes the fact of ``data_dir`` by default."""
    return f"{shared_path(spark, 'marts', lake.input_version(spark, data_dir, ['sensor_readings']))}/fct_sensor_readings"


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading fact: the published table when there is one, else built in the plan.

    Reading the published fact (partitioned by date) skips the removal of exact repeats, the
    one full shuffle of the readings, and lets date filters prune partitions.
    """
    path = fact_path(spark, data_dir)
    if lake.path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path).select(*wh.FACT_COLUMNS)
    return wh.sensor_fact(read_table(spark, data_dir, "sensor_readings"), RUN_TIME, RUN_ID)


def sensor_threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.threshold_breaches(_fact(spark, data_dir), read_table(spark, data_dir, "sensors"))


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.product_dimension(read_table(spark, data_dir, "clean_products"), RUN_TIME, RUN_ID)


# ---------------------------------------------------------------- mart builds


def sensor_fact_build(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the reading fact and publish it as a fully rebuilt table partitioned by date.

    By default it is published where the fact dashboards of the same input look for it.

    The readings folder holds only accepted readings (rejects live in their own table), and it
    is read with the declared schema. The published table is read back and returned.
    """
    readings = spark.read.schema(SCHEMAS["sensor_readings"]).parquet(
        table_path(data_dir, "sensor_readings"))
    fact = wh.sensor_fact(readings, RUN_TIME, RUN_ID)
    out = f"{out_root}/fct_sensor_readings" if out_root else fact_path(spark, data_dir)
    lake.write_table(fact, out, partition_col="reading_date")
    return spark.read.parquet(out).select(*wh.FACT_COLUMNS)


def product_dimension_build(spark: SparkSession, data_dir: str,
                            lake_root: str | None = None) -> DataFrame:
    """Export the clean zone as today's snapshot, then build the dimension from the latest one.

    A same-day rerun of the export replaces that day's snapshot. The dimension is published as
    a fully rebuilt table and read back.
    """
    root = lake_root or scratch_path(spark, "lake")
    clean = read_table(spark, data_dir, "clean_products")
    lake.snapshot_export(clean, root, "clean_products", RUN_TIME[:10],
                         sort_cols=[F.desc("loaded_at")])
    snapshot = lake.lake_scan(spark, f"{root}/clean_products", SCHEMAS["clean_products"],
                              latest_only=True)
    dim = wh.product_dimension(snapshot.drop("export_date"), RUN_TIME, RUN_ID)
    out = f"{root}/marts/dim_products"
    lake.write_table(dim, out)
    return spark.read.parquet(out).select(*wh.DIM_COLUMNS)


# ---------------------------------------------------------------- fact dashboards


def daily_quality(spark, data_dir):
    return dash.daily_quality(_fact(spark, data_dir))


def overview_kpis(spark, data_dir):
    return dash.overview_kpis(_fact(spark, data_dir), _dim(spark, data_dir))


def temperature_distribution(spark, data_dir):
    return dash.temperature_distribution(_fact(spark, data_dir))


def sensor_kpis(spark, data_dir, sensor: str | None = None):
    return dash.sensor_kpis(_fact(spark, data_dir), sensor)


def hourly_temperature(spark, data_dir, sensor: str | None = None):
    return dash.hourly_temperature(_fact(spark, data_dir), sensor)


def location_distribution(spark, data_dir, sensor: str | None = None):
    return dash.location_distribution(_fact(spark, data_dir), sensor)


def quality_kpis(spark, data_dir):
    return dash.quality_kpis(_fact(spark, data_dir))


def anomalies_by_sensor(spark, data_dir):
    return dash.anomalies_by_sensor(_fact(spark, data_dir))


def completeness_split(spark, data_dir):
    return dash.completeness_split(_fact(spark, data_dir))


def temperature_category_stats(spark, data_dir):
    return dash.temperature_category_stats(_fact(spark, data_dir))


def hourly_sensor_pattern(spark, data_dir):
    return dash.hourly_sensor_pattern(_fact(spark, data_dir))


def hourly_pattern_by_day(spark, data_dir, root: str | None = None):
    """The hourly sensor pattern from stored daily figures; only days after the last stored one are read.

    ``root`` is where the figures are kept from run to run. A day must be complete when it is added.
    Each run adds one folder, which counts once its marker is written; a repeated run replaces what a
    stopped one has left.
    """
    if root is None:
        root = shared_path(spark, "hours", lake.input_version(spark, data_dir, ["sensor_readings"]))
    loads = lake.committed_values(spark, f"{root}/days", "through")
    stored = lambda name, schema: (
        spark.read.schema(schema).parquet(*[f"{root}/{name}/through={x}" for x in loads]) if loads
        else spark.createDataFrame([], schema))
    fact = _fact(spark, data_dir)
    if loads:
        fact = fact.where(F.col("reading_date") > F.lit(loads[-1]).cast("date"))
    last = fact.agg(F.max("reading_date")).first()[0]
    if last is not None:
        lake.write_table(rollups.new_numbers(fact, stored("numbers", rollups.NUMBERS)), f"{root}/numbers/through={last}")
        loads.append(str(last))
        lake.write_table(rollups.hours_by_day(fact, stored("numbers", rollups.NUMBERS)), f"{root}/days/through={last}")
        lake.commit(spark, f"{root}/days/through={last}")
    return rollups.pattern_of_days(stored("days", rollups.DAYS))


def latest_readings(spark, data_dir, n: int = 10):
    """The newest readings; only the newest rows are de-duplicated, never the whole history."""
    readings = read_table(spark, data_dir, "sensor_readings").select(*wh.READING_COLUMNS)
    newest = wh.top_distinct(readings, n, "time", F.date_trunc("minute", "time"), [F.asc("sensor_id")])
    return dash.latest_readings(wh.sensor_fact(newest, RUN_TIME, RUN_ID), n)


def sensor_time_series(spark, data_dir, sensor: str | None = None):
    return dash.sensor_time_series(_fact(spark, data_dir), sensor)


def distinct_sensors(spark, data_dir):
    """Sensor ids of the fact; repeats do not change the set, so no row de-duplication runs."""
    return dash.distinct_sensors(read_table(spark, data_dir, "sensor_readings"))


def sensor_daily_rollup(spark, data_dir):
    return dash.sensor_daily_rollup(_fact(spark, data_dir))


def equipment_sensor_health(spark, data_dir, since: str = "2026-09-30 00:00:00"):
    return dash.equipment_sensor_health(_fact(spark, data_dir),
                                        read_table(spark, data_dir, "sensors"), ts_utc(since))


# ---------------------------------------------------------------- raw reading history


def recent_sensor_stats(spark, data_dir, now: str = DASHBOARD_NOW):
    return dash.recent_sensor_stats(read_table(spark, data_dir, "sensor_readings"), now)


def time_bucket_stats(spark, data_dir, now: str = DASHBOARD_NOW):
    return dash.time_bucket_stats(read_table(spark, data_dir, "sensor_readings"), now)


def hourly_volume(spark, data_dir):
    return dash.hourly_volume(read_table(spark, data_dir, "sensor_readings"))


def approx_hourly_distinct_sensors(spark, data_dir):
    return dash.approx_hourly_distinct_sensors(read_table(spark, data_dir, "sensor_readings"))


def location_comparison(spark, data_dir):
    return dash.location_comparison(read_table(spark, data_dir, "sensor_readings"))


# ---------------------------------------------------------------- products


def available_in_tier(spark, data_dir, tier: str = "budget"):
    return wh.available_in_tier(_dim(spark, data_dir), tier)


def product_kpis(spark, data_dir):
    return dash.product_kpis(_dim(spark, data_dir))


def price_tier_summary(spark, data_dir):
    return dash.price_tier_summary(_dim(spark, data_dir))


def stock_status_summary(spark, data_dir):
    return dash.stock_status_summary(_dim(spark, data_dir))


def category_breakdown(spark, data_dir):
    return dash.category_breakdown(_dim(spark, data_dir))


def inventory_summary(spark, data_dir):
    return dash.inventory_summary(read_table(spark, data_dir, "clean_products"))


def price_range_summary(spark, data_dir):
    return dash.price_range_summary(read_table(spark, data_dir, "clean_products"))


def inventory_value_by_category(spark, data_dir):
    return dash.inventory_value_by_category(read_table(spark, data_dir, "clean_products"))


def products_by_price(spark, data_dir):
    return dash.products_by_price(read_table(spark, data_dir, "clean_products"))


def recent_load_summary(spark, data_dir, now: str = DASHBOARD_NOW):
    return dash.recent_load_summary(read_table(spark, data_dir, "clean_products"), now)


def raw_processing_status(spark, data_dir):
    return dash.raw_processing_status(read_table(spark, data_dir, "raw_products"))


def zone_funnel(spark, data_dir, now: str = DASHBOARD_NOW):
    return dash.zone_funnel(read_table(spark, data_dir, "raw_products"),
                            read_table(spark, data_dir, "clean_products"),
                            read_table(spark, data_dir, "quarantine_products"), now)


def rejection_reason_share(spark, data_dir, now: str = DASHBOARD_NOW):
    return dash.rejection_reason_share(read_table(spark, data_dir, "quarantine_products"), now)


# ---------------------------------------------------------------- the same results in SQL

# The reading fact in SQL: exact repeats once, UTC time parts, bands and flags.
FACT_SQL = """
WITH fct AS (
  SELECT time AS reading_timestamp,
         CAST(time AT TIME ZONE 'UTC' AS DATE) AS reading_date,
         CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS reading_hour,
         sensor_id, temperature, humidity, pressure, location,
         CASE WHEN temperature < 0 THEN 'freezing' WHEN temperature < 15 THEN 'cold'
              WHEN temperature < 25 THEN 'comfortable' WHEN temperature < 35 THEN 'warm'
              ELSE 'hot' END AS temperature_category,
         CASE WHEN humidity < 30 THEN 'dry' WHEN humidity < 60 THEN 'comfortable'
              WHEN humidity < 80 THEN 'humid' ELSE 'very_humid' END AS humidity_category,
         (temperature IS NULL OR humidity IS NULL OR pressure IS NULL) AS has_missing_data,
         (coalesce(temperature < -50 OR temperature > 60, false)
          OR coalesce(humidity < 0 OR humidity > 100, false)
          OR coalesce(pressure < 900 OR pressure > 1100, false)) AS is_anomaly
  FROM (SELECT DISTINCT time, sensor_id, temperature, humidity, pressure, location
        FROM sensor_readings)
), fv AS (
  SELECT *, NOT has_missing_data AND NOT is_anomaly AS is_valid_reading FROM fct
)
"""

# The product dimension in SQL.
DIM_SQL = """
WITH dim AS (
  SELECT md5(product_id) AS product_key, product_id, name AS product_name, price,
         stock AS stock_quantity, source AS source_system, category,
         CASE WHEN price < 50 THEN 'budget' WHEN price < 200 THEN 'mid-range'
              WHEN price < 500 THEN 'premium' ELSE 'luxury' END AS price_tier,
         CASE WHEN stock = 0 THEN 'out_of_stock' WHEN stock < 10 THEN 'low_stock'
              WHEN stock < 50 THEN 'normal_stock' ELSE 'high_stock' END AS stock_status,
         coalesce(stock > 0, false) AS is_available,
         loaded_at AS source_loaded_at, TIMESTAMP '2026-10-01 03:00:00' AS updated_at
  FROM clean_products
)
"""


def _mean(col: str, places: int) -> str:
    return f"round((sum({col}) / count({col}))::DECIMAL(38,10), {places})::DOUBLE"


def _pct(part: str, whole: str, places: int) -> str:
    return (f"CASE WHEN {whole} = 0 THEN 0.0 ELSE "
            f"round((100.0 * {part} / {whole})::DECIMAL(38,10), {places})::DOUBLE END")


SENSOR_FACT_BUILD_SQL = FACT_SQL + """
SELECT reading_timestamp, reading_date, reading_hour, sensor_id, temperature, humidity, pressure,
       location, temperature_category, humidity_category, has_missing_data, is_anomaly,
       is_valid_reading, TIMESTAMP '2026-10-01 03:00:00' AS updated_at, 'run_0001' AS run_id
FROM fv
"""

DAILY_QUALITY_SQL = FACT_SQL + f"""
SELECT reading_date, count(*) AS total_readings,
       count_if(is_valid_reading) AS valid_readings, count_if(is_anomaly) AS anomaly_count,
       {_pct('count_if(is_valid_reading)', 'count(*)', 2)} AS valid_pct
FROM fv GROUP BY reading_date ORDER BY reading_date DESC
"""

OVERVIEW_KPIS_SQL = FACT_SQL + f"""
SELECT count(DISTINCT sensor_id) AS total_sensors, count(*) AS total_readings,
       (SELECT count(*) FROM clean_products) AS total_products,
       {_pct('count_if(is_valid_reading)', 'count(*)', 1)} AS valid_pct
FROM fv
"""

TEMPERATURE_DISTRIBUTION_SQL = FACT_SQL + """
SELECT temperature_category, count(*) AS count FROM fv GROUP BY temperature_category
ORDER BY list_position(['freezing','cold','comfortable','warm','hot'], temperature_category)
"""

SENSOR_KPIS_SQL = FACT_SQL + f"""
SELECT count(*) AS total_readings, {_mean('temperature', 1)} AS avg_temperature,
       {_mean('humidity', 1)} AS avg_humidity, count_if(is_anomaly) AS anomaly_count
FROM fv
"""

HOURLY_TEMPERATURE_SQL = FACT_SQL + f"""
SELECT reading_hour, {_mean('temperature', 1)} AS avg_temperature
FROM fv GROUP BY reading_hour ORDER BY reading_hour
"""

LOCATION_DISTRIBUTION_SQL = FACT_SQL + """
SELECT location, count(*) AS count FROM fv GROUP BY location
ORDER BY count DESC, location ASC NULLS LAST
"""

QUALITY_KPIS_SQL = FACT_SQL + f"""
SELECT count(*) AS total_readings, count_if(is_valid_reading) AS valid_readings,
       count_if(is_anomaly) AS anomaly_count, count_if(has_missing_data) AS missing_data_count,
       {_pct('count_if(is_valid_reading)', 'count(*)', 1)} AS valid_pct
FROM fv
"""

ANOMALIES_BY_SENSOR_SQL = FACT_SQL + """
SELECT sensor_id, count(*) AS anomaly_count FROM fv WHERE is_anomaly
GROUP BY sensor_id ORDER BY anomaly_count DESC, sensor_id
"""

COMPLETENESS_SPLIT_SQL = FACT_SQL + """
SELECT CASE WHEN has_missing_data THEN 'Incomplete' ELSE 'Complete' END AS status,
       count(*) AS count
FROM fv GROUP BY 1
"""

TEMPERATURE_CATEGORY_STATS_SQL = FACT_SQL + f"""
SELECT temperature_category, count(*) AS reading_count, {_mean('temperature', 2)} AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM fv WHERE is_valid_reading GROUP BY temperature_category
ORDER BY list_position(['freezing','cold','comfortable','warm','hot'], temperature_category)
"""

HOURLY_SENSOR_PATTERN_SQL = FACT_SQL + f"""
SELECT reading_hour, count(DISTINCT sensor_id) AS active_sensors,
       {_mean('temperature', 2)} AS avg_temp, {_mean('humidity', 2)} AS avg_humidity
FROM fv WHERE is_valid_reading GROUP BY reading_hour ORDER BY reading_hour
"""

LATEST_READINGS_SQL = FACT_SQL + """
SELECT reading_timestamp, sensor_id, temperature, humidity, pressure, location, is_valid_reading
FROM fv ORDER BY reading_timestamp DESC, sensor_id ASC LIMIT 10
"""

SENSOR_TIME_SERIES_SQL = FACT_SQL + """
SELECT reading_timestamp, temperature, humidity, sensor_id FROM fv
ORDER BY reading_timestamp, sensor_id
"""

DISTINCT_SENSORS_SQL = FACT_SQL + """
SELECT DISTINCT sensor_id FROM fv WHERE sensor_id IS NOT NULL ORDER BY sensor_id
"""

RECENT_SENSOR_STATS_SQL = f"""
SELECT sensor_id, count(*) AS readings, {_mean('temperature', 2)} AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp,
       {_mean('humidity', 2)} AS avg_humidity
FROM sensor_readings
WHERE time > TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY sensor_id ORDER BY sensor_id
"""

TIME_BUCKET_STATS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket,
       sensor_id, {_mean('temperature', 2)} AS avg_temp, count(*) AS reading_count
FROM sensor_readings
WHERE time > TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 30 MINUTES
GROUP BY 1, 2 ORDER BY bucket DESC, sensor_id ASC LIMIT 15
"""

HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS reading_count
FROM sensor_readings GROUP BY 1 ORDER BY hour DESC
"""

LOCATION_COMPARISON_SQL = f"""
SELECT location, count(DISTINCT sensor_id) AS sensor_count, count(*) AS reading_count,
       {_mean('temperature', 2)} AS avg_temp, {_mean('humidity', 2)} AS avg_humidity
FROM sensor_readings GROUP BY location ORDER BY location ASC NULLS LAST
"""

PRODUCT_DIMENSION_BUILD_SQL = DIM_SQL + "SELECT * FROM dim"

AVAILABLE_IN_TIER_SQL = DIM_SQL + """
SELECT product_id, product_name, price, stock_quantity, category FROM dim
WHERE price_tier = 'budget' AND is_available
"""

PRODUCT_KPIS_SQL = DIM_SQL + f"""
SELECT count(*) AS total_products, {_mean('price', 2)} AS avg_price,
       sum(stock_quantity)::BIGINT AS total_stock,
       count_if(stock_status IN ('low_stock', 'out_of_stock')) AS low_stock_count
FROM dim
"""

PRICE_TIER_SUMMARY_SQL = DIM_SQL + f"""
SELECT price_tier, count(*) AS product_count, {_mean('price', 2)} AS avg_price,
       sum(stock_quantity)::BIGINT AS total_stock, {_mean('stock_quantity', 2)} AS avg_stock
FROM dim GROUP BY price_tier
ORDER BY list_position(['budget','mid-range','premium','luxury'], price_tier)
"""

STOCK_STATUS_SUMMARY_SQL = DIM_SQL + """
SELECT stock_status, count(*) AS product_count FROM dim GROUP BY stock_status
ORDER BY list_position(['out_of_stock','low_stock','normal_stock','high_stock'], stock_status)
"""

CATEGORY_BREAKDOWN_SQL = DIM_SQL + f"""
SELECT category, count(*) AS product_count, {_mean('price', 2)} AS avg_price,
       sum(stock_quantity)::BIGINT AS total_stock
FROM dim GROUP BY category ORDER BY product_count DESC, category ASC NULLS LAST
"""

INVENTORY_SUMMARY_SQL = """
SELECT sum(price * stock)::DECIMAL(38,2) AS total_inventory_value, count(*) AS total_products,
       avg(price)::DOUBLE AS avg_price
FROM clean_products
"""

PRICE_RANGE_SUMMARY_SQL = """
SELECT CASE WHEN price < 20 THEN 'Budget (<$20)' WHEN price < 60 THEN 'Mid-range ($20-60)'
            ELSE 'Premium (>$60)' END AS price_category,
       count(*) AS product_count, sum(stock)::BIGINT AS total_stock
FROM clean_products GROUP BY 1 ORDER BY product_count DESC, price_category
"""

INVENTORY_VALUE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS products, sum(price * stock)::DECIMAL(38,2) AS total_value,
       avg(price)::DOUBLE AS avg_price
FROM clean_products GROUP BY category ORDER BY total_value DESC NULLS LAST, category
"""

PRODUCTS_BY_PRICE_SQL = """
SELECT product_id, name, price, stock, source FROM clean_products
ORDER BY price DESC NULLS LAST, product_id
"""

RECENT_LOAD_SUMMARY_SQL = """
SELECT count(*) AS total, max(loaded_at) AS last_load FROM clean_products
WHERE loaded_at > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 1 HOUR
"""

RAW_PROCESSING_STATUS_SQL = """
SELECT count(*) AS total, count_if(processed) AS processed, count_if(NOT processed) AS pending
FROM raw_products
"""

ZONE_FUNNEL_SQL = """
SELECT (SELECT count(*) FROM raw_products WHERE starts_with(batch_id, 'manual')) AS total_raw,
       (SELECT count(*) FROM clean_products
        WHERE loaded_at > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 1 HOUR) AS clean,
       (SELECT count(*) FROM quarantine_products
        WHERE quarantined_at > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 1 HOUR) AS quarantined
"""

REJECTION_REASON_SHARE_SQL = f"""
WITH recent AS (
  SELECT issues FROM quarantine_products
  WHERE quarantined_at > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 24 HOURS
), g AS (SELECT issues, count(*) AS count FROM recent GROUP BY issues)
SELECT issues, count, {_pct('count', '(SELECT count(*) FROM recent)', 2)} AS percentage
FROM g ORDER BY count DESC, issues
"""

SENSOR_DAILY_ROLLUP_SQL = FACT_SQL + f"""
SELECT sensor_id, reading_date, count(*) AS readings, {_mean('temperature', 2)} AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp,
       {_mean('humidity', 2)} AS avg_humidity, {_mean('pressure', 2)} AS avg_pressure,
       count_if(is_anomaly) AS anomaly_count, count_if(is_valid_reading) AS valid_readings
FROM fv GROUP BY sensor_id, reading_date ORDER BY sensor_id, reading_date
"""

EQUIPMENT_SENSOR_HEALTH_SQL = FACT_SQL + """
, per_sensor AS (
  SELECT sensor_id, count(*) AS readings, count_if(is_valid_reading) AS valid,
         count_if(is_anomaly) AS anomalies
  FROM fv WHERE reading_timestamp >= TIMESTAMPTZ '2026-09-30 00:00:00+00' GROUP BY sensor_id
), agg AS (
  SELECT s.equipment_id, count(*) AS sensors, count_if(p.readings > 0) AS reporting_sensors,
         coalesce(sum(p.readings), 0)::BIGINT AS readings,
         coalesce(sum(p.valid), 0)::BIGINT AS valid_readings,
         coalesce(sum(p.anomalies), 0)::BIGINT AS anomaly_count
  FROM sensors s LEFT JOIN per_sensor p ON s.sensor_id = p.sensor_id
  WHERE s.equipment_id IS NOT NULL GROUP BY s.equipment_id
)
SELECT *, CASE WHEN readings = 0 THEN NULL
          ELSE round((100.0 * valid_readings / readings)::DECIMAL(38,10), 2)::DOUBLE END AS valid_pct
FROM agg ORDER BY equipment_id
"""
