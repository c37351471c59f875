"""Warehouse staging and marts: the product dimension and the sensor reading fact.

Both marts are single projections over their staging frames, so Catalyst fuses them into the
scan; the only exchange in the fact is the removal of exact repeated readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import bands
from millrace.functions.numeric import ts_ntz

READING_COLUMNS = ["time", "sensor_id", "temperature", "humidity", "pressure", "location"]

FACT_COLUMNS = [
    "reading_timestamp", "reading_date", "reading_hour", "sensor_id", "temperature", "humidity",
    "pressure", "location", "temperature_category", "humidity_category", "has_missing_data",
    "is_anomaly", "is_valid_reading", "updated_at", "run_id",
]

DIM_COLUMNS = [
    "product_key", "product_id", "product_name", "price", "stock_quantity", "source_system",
    "category", "price_tier", "stock_status", "is_available", "source_loaded_at", "updated_at",
]


def stg_sensor_readings(readings: DataFrame, now: str, run_id: str) -> DataFrame:
    """Staged readings: one row per distinct reading with UTC time parts and audit columns.

    Exports overlap (each export carries a look-back window), so a reading can arrive more
    than once; exact repeats are kept once.
    """
    return named_readings(readings.select(*READING_COLUMNS).dropDuplicates(), now, run_id)


def named_readings(readings: DataFrame, now: str, run_id: str) -> DataFrame:
    """Every reading, repeats included, with the fact's column names, time parts and audit columns."""
    return readings.select(
        F.col("time").alias("reading_timestamp"),
        F.to_date("time").alias("reading_date"),
        F.hour("time").cast("int").alias("reading_hour"),
        "sensor_id", "temperature", "humidity", "pressure", "location",
        ts_ntz(now).alias("updated_at"),
        F.lit(run_id).alias("run_id"),
    )


def fct_sensor_readings(stg: DataFrame) -> DataFrame:
    """The reading fact: bands and never-null quality flags on top of the staged readings."""
    t, h, p = F.col("temperature"), F.col("humidity"), F.col("pressure")
    missing = bands.has_missing_data(t, h, p)
    anomaly = bands.is_anomaly(t, h, p)
    return stg.select(
        "reading_timestamp", "reading_date", "reading_hour", "sensor_id", "temperature",
        "humidity", "pressure", "location",
        bands.temperature_category(t).alias("temperature_category"),
        bands.humidity_category(h).alias("humidity_category"),
        missing.alias("has_missing_data"),
        anomaly.alias("is_anomaly"),
        (~missing & ~anomaly).alias("is_valid_reading"),
        "updated_at", "run_id",
    )


def sensor_fact(readings: DataFrame, now: str = "2026-10-01 03:00:00",
                run_id: str = "run_0001") -> DataFrame:
    """Readings -> staged readings -> fact, in one plan."""
    return fct_sensor_readings(stg_sensor_readings(readings, now, run_id))


def stg_products(clean: DataFrame, now: str, run_id: str) -> DataFrame:
    """Staged products: warehouse column names plus audit columns."""
    return clean.select(
        "product_id",
        F.col("name").alias("product_name"),
        "price",
        F.col("stock").alias("stock_quantity"),
        F.col("source").alias("source_system"),
        "category",
        F.col("loaded_at").alias("source_loaded_at"),
        ts_ntz(now).alias("updated_at"),
        F.lit(run_id).alias("run_id"),
    )


def surrogate_key(*cols: str) -> F.Column:
    """Lower-case hex MD5 of the UTF-8 key text (several parts joined by '-')."""
    if len(cols) == 1:
        return F.md5(F.col(cols[0]).cast("string"))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("_null_")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def dim_products(stg: DataFrame) -> DataFrame:
    """Type-1 product dimension: hashed key, price tier, stock status and availability."""
    price, qty = F.col("price"), F.col("stock_quantity")
    return stg.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id", "product_name", "price", "stock_quantity", "source_system", "category",
        bands.price_tier(price).alias("price_tier"),
        bands.stock_status(qty).alias("stock_status"),
        bands.is_available(qty).alias("is_available"),
        "source_loaded_at", "updated_at",
    )


def product_dimension(clean: DataFrame, now: str = "2026-10-01 03:00:00",
                      run_id: str = "run_0001") -> DataFrame:
    """Clean products -> staged products -> dimension, in one plan."""
    return dim_products(stg_products(clean, now, run_id))


def available_in_tier(dim: DataFrame, tier: str = "budget") -> DataFrame:
    """In-stock products of one price tier."""
    return (dim.filter((F.col("price_tier") == tier) & F.col("is_available"))
            .select("product_id", "product_name", "price", "stock_quantity", "category"))


def top_distinct(df: DataFrame, n: int, column: str, step: Column, ties: list) -> DataFrame:
    """The first ``n`` distinct rows by ``column`` descending, then ``ties``.

    ``step`` rounds ``column`` down, such as to the minute. Each step in use holds at least one
    distinct row, so the highest ``n`` steps hold the answer: one small aggregate finds where they
    begin, and only rows from there on are read in full and freed of repeats.
    """
    steps = df.select(step.alias("step")).distinct().orderBy(F.desc("step")).limit(n)
    start = steps.agg(F.when(F.count("step") == n, F.min("step"))).first()[0]
    head = df if start is None else df.filter(F.col(column) >= F.lit(start))
    return head.dropDuplicates().orderBy(F.desc(column), *ties).limit(n)
