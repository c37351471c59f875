"""Daily figures that add up: distinct counts and means of any set of days from one small row group per day.

Distinct counts cannot be added, but sets can be merged. Sensors are numbered once, and a day keeps
the numbers it saw as bitmaps, so the exact count over many days needs no reading of them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["temperature", "humidity"]
NUMBERS = "sensor_id string, number bigint"
DAYS = ("reading_date date, reading_hour int, bucket bigint, sensors binary, "
        + ", ".join(f"{m}_sum decimal(25,2), {m}_count bigint" for m in MEASURES))


def new_numbers(readings: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers for the sensors of ``readings`` that ``known`` lacks; to be written before they are used.

    Numbers are consecutive within a task, so that they share bitmaps, and never given twice.
    """
    start = known.agg(F.max("number")).first()[0]
    ids = readings.where("sensor_id is not null").select("sensor_id").distinct()
    return ids.join(known, "sensor_id", "left_anti").select(
        "sensor_id", (F.monotonically_increasing_id() + F.lit(0 if start is None else start + 1)).alias("number"))


def hours_by_day(fact: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per day and hour of valid readings: the sensors seen, and sums and counts of the measures.

    Readings are added up per sensor before numbers are looked up, so a busy sensor is one row there.
    """
    per_sensor = fact.where("is_valid_reading").groupBy("reading_date", "reading_hour", "sensor_id").agg(
        *[f(m).alias(f"{m}_{name}") for m in MEASURES for name, f in (("sum", F.sum), ("count", F.count))])
    return (per_sensor.join(numbers, "sensor_id", "left")
            .groupBy("reading_date", "reading_hour", F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("sensors"),
                 *[F.sum(f"{m}_{name}").cast(kind).alias(f"{m}_{name}")
                   for m in MEASURES for name, kind in (("sum", "decimal(25,2)"), ("count", "bigint"))]))


def pattern_of_days(days: DataFrame) -> DataFrame:
    """Active sensors and mean temperature and humidity per hour of day, over all rows of ``days``."""
    sums = [F.sum(f"{m}_{name}").alias(f"{m}_{name}") for m in MEASURES for name in ("sum", "count")]
    merged = days.groupBy("reading_hour", "bucket").agg(F.bitmap_or_agg("sensors").alias("sensors"), *sums)
    mean = lambda m: F.round(F.try_divide(F.sum(f"{m}_sum").cast("decimal(25,2)"),
                                          F.sum(f"{m}_count").cast("decimal(20,0)")), 2).cast("double")
    return (merged.groupBy("reading_hour")
            .agg(F.sum(F.bitmap_count("sensors")).alias("active_sensors"),
                 mean("temperature").alias("avg_temp"), mean("humidity").alias("avg_humidity"))
            .orderBy("reading_hour"))
