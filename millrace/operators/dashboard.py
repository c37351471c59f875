"""Analytic queries over the reading fact, the product dimension and the clean zone.

Every function is one declarative plan: filters and projections fuse into the scan, and each
aggregate is a partial (map-side) aggregate followed by one small exchange on its grouping key.
Means and shares are taken from exact decimal sums and counts and rounded half-up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import bands
from millrace.functions.numeric import avg_half_up, pct_half_up, ts_ntz, ts_utc


def _for_sensor(fct: DataFrame, sensor: str | None) -> DataFrame:
    return fct if sensor is None else fct.filter(F.col("sensor_id") == F.lit(sensor))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


# ---------------------------------------------------------------- reading fact


def daily_quality(fct: DataFrame) -> DataFrame:
    """Per UTC date: readings, valid readings, anomalies and the valid share (2 dp)."""
    agg = fct.groupBy("reading_date").agg(
        F.count(F.lit(1)).alias("total_readings"),
        _count_if(F.col("is_valid_reading")).alias("valid_readings"),
        _count_if(F.col("is_anomaly")).alias("anomaly_count"),
    )
    return (agg.select("reading_date", "total_readings", "valid_readings", "anomaly_count",
                       pct_half_up(F.col("valid_readings"), F.col("total_readings"), 2)
                       .alias("valid_pct"))
            .orderBy(F.desc("reading_date")))


def overview_kpis(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Dashboard headline: sensors, readings, products and valid share (1 dp).

    Both sides are one-row aggregates, so the cross join is a one-by-one row product.
    """
    readings = fct.agg(
        F.count_distinct("sensor_id").alias("total_sensors"),
        F.count(F.lit(1)).alias("total_readings"),
        _count_if(F.col("is_valid_reading")).alias("valid"),
    )
    products = dim.agg(F.count(F.lit(1)).alias("total_products"))
    return readings.crossJoin(products).select(
        "total_sensors", "total_readings", "total_products",
        pct_half_up(F.col("valid"), F.col("total_readings"), 1).alias("valid_pct"))


def temperature_distribution(fct: DataFrame) -> DataFrame:
    """Reading count per temperature band, freezing to hot."""
    return (fct.groupBy("temperature_category").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(bands.order_of(bands.TEMPERATURE_CATEGORIES, F.col("temperature_category"))))


def sensor_kpis(fct: DataFrame, sensor: str | None = None) -> DataFrame:
    """Reading count, mean temperature and humidity (1 dp) and anomaly count."""
    return _for_sensor(fct, sensor).agg(
        F.count(F.lit(1)).alias("total_readings"),
        avg_half_up("temperature", 1).alias("avg_temperature"),
        avg_half_up("humidity", 1).alias("avg_humidity"),
        _count_if(F.col("is_anomaly")).alias("anomaly_count"),
    )


def hourly_temperature(fct: DataFrame, sensor: str | None = None) -> DataFrame:
    """Mean temperature (1 dp) per hour of day."""
    return (_for_sensor(fct, sensor).groupBy("reading_hour")
            .agg(avg_half_up("temperature", 1).alias("avg_temperature"))
            .orderBy("reading_hour"))


def location_distribution(fct: DataFrame, sensor: str | None = None) -> DataFrame:
    """Reading count per location, most first; null is its own group and sorts last."""
    return (_for_sensor(fct, sensor).groupBy("location").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("location")))


def quality_kpis(fct: DataFrame) -> DataFrame:
    """Totals of valid, anomalous and incomplete readings, and the valid share (1 dp)."""
    agg = fct.agg(
        F.count(F.lit(1)).alias("total_readings"),
        _count_if(F.col("is_valid_reading")).alias("valid_readings"),
        _count_if(F.col("is_anomaly")).alias("anomaly_count"),
        _count_if(F.col("has_missing_data")).alias("missing_data_count"),
    )
    return agg.select("*", pct_half_up(F.col("valid_readings"), F.col("total_readings"), 1)
                      .alias("valid_pct"))


def anomalies_by_sensor(fct: DataFrame) -> DataFrame:
    """Anomalous readings per sensor, most first; sensors with none are absent."""
    return (fct.filter(F.col("is_anomaly")).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("anomaly_count"))
            .orderBy(F.desc("anomaly_count"), F.asc("sensor_id")))


def completeness_split(fct: DataFrame) -> DataFrame:
    """Count of complete and incomplete readings."""
    status = F.when(F.col("has_missing_data"), "Incomplete").otherwise("Complete")
    return fct.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("count"))


def temperature_category_stats(fct: DataFrame) -> DataFrame:
    """Valid readings only: count, mean (2 dp), min and max temperature per band."""
    return (fct.filter(F.col("is_valid_reading")).groupBy("temperature_category")
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 avg_half_up("temperature", 2).alias("avg_temp"),
                 F.min("temperature").alias("min_temp"),
                 F.max("temperature").alias("max_temp"))
            .orderBy(bands.order_of(bands.TEMPERATURE_CATEGORIES, F.col("temperature_category"))))


def hourly_sensor_pattern(fct: DataFrame) -> DataFrame:
    """Valid readings only: active sensors and mean temperature and humidity per hour of day."""
    return (fct.filter(F.col("is_valid_reading")).groupBy("reading_hour")
            .agg(F.count_distinct("sensor_id").alias("active_sensors"),
                 avg_half_up("temperature", 2).alias("avg_temp"),
                 avg_half_up("humidity", 2).alias("avg_humidity"))
            .orderBy("reading_hour"))


def latest_readings(fct: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` readings; a top-k, so each task keeps only its own best ``n``."""
    return (fct.orderBy(F.desc("reading_timestamp"), F.asc("sensor_id")).limit(n)
            .select("reading_timestamp", "sensor_id", "temperature", "humidity", "pressure",
                    "location", "is_valid_reading"))


def threshold_breaches(fact: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings outside their sensor's normal range or above its critical threshold.

    The sensor's type names the measure to judge; sensors of other types give no rows.
    """
    kind = F.lower("sensor_type")
    value = (F.when(kind == "temperature", F.col("temperature")).when(kind == "humidity", F.col("humidity"))
             .when(kind == "pressure", F.col("pressure")).cast("decimal(6,2)"))
    limits = ["normal_range_min", "normal_range_max", "critical_threshold"]
    rows = fact.join(sensors.select("sensor_id", "equipment_id", "sensor_type", *limits), "sensor_id") \
        .withColumn("value", value)
    critical = F.coalesce(F.col("value") > F.col("critical_threshold"), F.lit(False))
    outside = (F.col("value") < F.col("normal_range_min")) | (F.col("value") > F.col("normal_range_max"))
    return rows.filter(critical | outside).select(
        "reading_timestamp", "sensor_id", "equipment_id", "sensor_type", "value", *limits,
        F.when(critical, "critical").otherwise("warning").alias("severity"))


def sensor_time_series(fct: DataFrame, sensor: str | None = None) -> DataFrame:
    """Temperature and humidity over time in time order (a range-partitioned global sort)."""
    return (_for_sensor(fct, sensor)
            .select("reading_timestamp", "temperature", "humidity", "sensor_id")
            .orderBy("reading_timestamp", "sensor_id"))


def distinct_sensors(fct: DataFrame) -> DataFrame:
    """Sorted distinct non-null sensor ids."""
    return (fct.select("sensor_id").filter(F.col("sensor_id").isNotNull()).distinct()
            .orderBy("sensor_id"))


# ---------------------------------------------------------------- raw readings


def recent_sensor_stats(readings: DataFrame, now: str = "2026-10-01 00:00:00") -> DataFrame:
    """Per sensor over the hour before ``now`` (open above): count, temperature stats, humidity."""
    recent = readings.filter(F.col("time") > ts_utc(now) - F.expr("INTERVAL 1 HOUR"))
    return (recent.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 avg_half_up("temperature", 2).alias("avg_temp"),
                 F.min("temperature").alias("min_temp"),
                 F.max("temperature").alias("max_temp"),
                 avg_half_up("humidity", 2).alias("avg_humidity"))
            .orderBy("sensor_id"))


def time_bucket_stats(readings: DataFrame, now: str = "2026-10-01 00:00:00",
                      width: str = "5 minutes", minutes: int = 30, limit: int = 15) -> DataFrame:
    """Mean temperature and count per epoch-aligned bucket and sensor over the last half hour."""
    recent = readings.filter(F.col("time") > ts_utc(now) - F.expr(f"INTERVAL {minutes} MINUTES"))
    return (recent.groupBy(F.window("time", width).start.alias("bucket"), "sensor_id")
            .agg(avg_half_up("temperature", 2).alias("avg_temp"),
                 F.count(F.lit(1)).alias("reading_count"))
            .orderBy(F.desc("bucket"), F.asc("sensor_id")).limit(limit))


def hourly_volume(readings: DataFrame) -> DataFrame:
    """Stored readings per calendar hour (UTC), newest first."""
    return (readings.groupBy(F.date_trunc("hour", "time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reading_count"))
            .orderBy(F.desc("hour")))


def approx_hourly_distinct_sensors(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct sensors per calendar hour by HyperLogLog++ sketch, with the exact row count.

    The sketch is merged map-side, so a hot hour or a hot sensor never gathers its ids in one
    task; ``rsd`` 0.01 keeps nearly every hour within a few percent of the exact count.
    """
    return (readings.groupBy(F.date_trunc("hour", "time").alias("hour"))
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("approx_sensors"),
                 F.count(F.lit(1)).alias("readings"))
            .orderBy("hour"))


def location_comparison(readings: DataFrame) -> DataFrame:
    """Per location: distinct sensors, readings and mean temperature and humidity (2 dp)."""
    return (readings.groupBy("location")
            .agg(F.count_distinct("sensor_id").alias("sensor_count"),
                 F.count(F.lit(1)).alias("reading_count"),
                 avg_half_up("temperature", 2).alias("avg_temp"),
                 avg_half_up("humidity", 2).alias("avg_humidity"))
            .orderBy(F.asc_nulls_last("location")))


# ---------------------------------------------------------------- products


def _stock_value() -> Column:
    return F.sum(F.col("price") * F.col("stock")).cast("decimal(38,2)")


def _mean_double(col: str) -> Column:
    """Unrounded mean of non-null values, from the exact decimal sum."""
    return F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)")).cast("double")


def inventory_summary(clean: DataFrame) -> DataFrame:
    """Total stock value, product count and mean price of the clean zone."""
    return clean.agg(_stock_value().alias("total_inventory_value"),
                     F.count(F.lit(1)).alias("total_products"),
                     _mean_double("price").alias("avg_price"))


def price_range_summary(clean: DataFrame) -> DataFrame:
    """Products and stock in three fixed price ranges, largest range first."""
    return (clean.groupBy(bands.price_range(F.col("price")).alias("price_category"))
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("stock").cast("bigint").alias("total_stock"))
            .orderBy(F.desc("product_count"), F.asc("price_category")))


def inventory_value_by_category(clean: DataFrame) -> DataFrame:
    """Per category: count, stock value and mean price; by value descending."""
    return (clean.groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"),
                 _stock_value().alias("total_value"),
                 _mean_double("price").alias("avg_price"))
            .orderBy(F.desc_nulls_last("total_value"), F.asc("category")))


def products_by_price(clean: DataFrame) -> DataFrame:
    """Every clean product, most expensive first."""
    return (clean.select("product_id", "name", "price", "stock", "source")
            .orderBy(F.desc_nulls_last("price"), F.asc("product_id")))


def product_kpis(dim: DataFrame) -> DataFrame:
    """Count, mean price (2 dp), total stock and low-or-out-of-stock count."""
    return dim.agg(
        F.count(F.lit(1)).alias("total_products"),
        avg_half_up("price", 2).alias("avg_price"),
        F.sum("stock_quantity").cast("bigint").alias("total_stock"),
        _count_if(F.col("stock_status").isin("low_stock", "out_of_stock")).alias("low_stock_count"),
    )


def price_tier_summary(dim: DataFrame) -> DataFrame:
    """Per price tier, cheapest first: count, mean price, total and mean stock."""
    return (dim.groupBy("price_tier")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 avg_half_up("price", 2).alias("avg_price"),
                 F.sum("stock_quantity").cast("bigint").alias("total_stock"),
                 avg_half_up("stock_quantity", 2).alias("avg_stock"))
            .orderBy(bands.order_of(bands.PRICE_TIERS, F.col("price_tier"))))


def stock_status_summary(dim: DataFrame) -> DataFrame:
    """Products per stock status, out of stock first."""
    return (dim.groupBy("stock_status").agg(F.count(F.lit(1)).alias("product_count"))
            .orderBy(bands.order_of(bands.STOCK_STATUSES, F.col("stock_status"))))


def category_breakdown(dim: DataFrame) -> DataFrame:
    """Per category: count, mean price (2 dp), total stock; most products first."""
    return (dim.groupBy("category")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 avg_half_up("price", 2).alias("avg_price"),
                 F.sum("stock_quantity").cast("bigint").alias("total_stock"))
            .orderBy(F.desc("product_count"), F.asc_nulls_last("category")))


def recent_load_summary(clean: DataFrame, now: str = "2026-10-01 00:00:00") -> DataFrame:
    """Clean rows loaded in the hour before ``now`` (open above) and the latest load time."""
    recent = clean.filter(F.col("loaded_at") > ts_ntz(now) - F.expr("INTERVAL 1 HOUR"))
    return recent.agg(F.count(F.lit(1)).alias("total"), F.max("loaded_at").alias("last_load"))


def raw_processing_status(raw: DataFrame) -> DataFrame:
    """Raw records in total, processed and pending; a null flag counts in the total only."""
    return raw.agg(F.count(F.lit(1)).alias("total"),
                   _count_if(F.col("processed") == F.lit(True)).alias("processed"),
                   _count_if(F.col("processed") == F.lit(False)).alias("pending"))


def zone_funnel(raw: DataFrame, clean: DataFrame, quarantine: DataFrame,
                now: str = "2026-10-01 00:00:00") -> DataFrame:
    """Manual raw records beside clean and quarantine rows written in the last hour.

    Three one-row aggregates joined as scalars.
    """
    since = ts_ntz(now) - F.expr("INTERVAL 1 HOUR")
    raw_n = raw.agg(_count_if(F.col("batch_id").startswith("manual")).alias("total_raw"))
    clean_n = clean.agg(_count_if(F.col("loaded_at") > since).alias("clean"))
    quar_n = quarantine.agg(_count_if(F.col("quarantined_at") > since).alias("quarantined"))
    return raw_n.crossJoin(clean_n).crossJoin(quar_n)


def rejection_reason_share(quarantine: DataFrame, now: str = "2026-10-01 00:00:00",
                           hours: int = 24) -> DataFrame:
    """Count and share (2 dp) per whole issues string over the last ``hours``.

    The share's denominator is a window over the already-aggregated groups, so the single
    partition it needs holds one row per distinct issues string, never the raw rows.
    """
    recent = quarantine.filter(
        F.col("quarantined_at") > ts_ntz(now) - F.expr(f"INTERVAL {hours} HOURS"))
    counts = recent.groupBy("issues").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.select("issues", "count", pct_half_up(F.col("count"), total, 2)
                          .alias("percentage"))
            .orderBy(F.desc("count"), F.asc("issues")))


# ---------------------------------------------------------------- trends and health


def sensor_daily_rollup(fct: DataFrame) -> DataFrame:
    """Per sensor and UTC day: readings, measure means (2 dp) and extremes, anomalies."""
    return (fct.groupBy("sensor_id", "reading_date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 avg_half_up("temperature", 2).alias("avg_temp"),
                 F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
                 avg_half_up("humidity", 2).alias("avg_humidity"),
                 avg_half_up("pressure", 2).alias("avg_pressure"),
                 _count_if(F.col("is_anomaly")).alias("anomaly_count"),
                 _count_if(F.col("is_valid_reading")).alias("valid_readings"))
            .orderBy("sensor_id", "reading_date"))


def equipment_sensor_health(fct: DataFrame, sensors: DataFrame, since: Column) -> DataFrame:
    """Per equipment: its listed sensors, and their readings, valid share and anomalies since ``since``.

    Readings are aggregated per sensor before the join, so a sensor holding a large share of
    the readings becomes one row on the probe side instead of a hot join key.
    """
    per_sensor = (fct.filter(F.col("reading_timestamp") >= since).groupBy("sensor_id")
                  .agg(F.count(F.lit(1)).alias("readings"),
                       _count_if(F.col("is_valid_reading")).alias("valid"),
                       _count_if(F.col("is_anomaly")).alias("anomalies")))
    listed = sensors.filter(F.col("equipment_id").isNotNull()).select("sensor_id", "equipment_id")
    j = listed.join(per_sensor, "sensor_id", "left")
    agg = j.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.count_if(F.col("readings") > 0).cast("bigint").alias("reporting_sensors"),
        F.coalesce(F.sum("readings"), F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint").alias("valid_readings"),
        F.coalesce(F.sum("anomalies"), F.lit(0)).cast("bigint").alias("anomaly_count"))
    return (agg.select("*", pct_half_up(F.col("valid_readings"), F.col("readings"), 2, None)
                       .alias("valid_pct"))
            .orderBy("equipment_id"))
