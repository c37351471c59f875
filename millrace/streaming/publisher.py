"""Encode stored readings as keyed JSON messages and publish them to a message sink.

The file sink writes the broker's record shape ``(key, value, msg_partition, msg_offset,
ingest_ts)``, which the consumer reads back. Against a Kafka cluster the same ``key`` and
``value`` columns go to ``df.write.format("kafka")``, which assigns partitions and offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sources.lake import write_table

ISO_LOCAL_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_readings(readings: DataFrame) -> DataFrame:
    """One message per reading: key = sensor id (``unknown`` when absent), JSON value."""
    value = F.to_json(F.struct(
        F.col("sensor_id"), F.col("location"),
        F.date_format("time", ISO_LOCAL_MICROS).alias("timestamp"),
        F.col("temperature"), F.col("humidity"), F.col("pressure")),
        {"ignoreNullFields": "false"})
    return readings.select(F.coalesce(F.col("sensor_id"), F.lit("unknown")).alias("key"),
                           value.alias("value"))


def to_records(messages: DataFrame, partitions: int, arrival) -> DataFrame:
    """Broker record shape for a file sink: partition by key hash, offsets rising within it."""
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    return messages.select("key", "value", part.alias("msg_partition"),
                           F.monotonically_increasing_id().alias("msg_offset"),
                           arrival.alias("ingest_ts"))


def publish_files(messages: DataFrame, path: str, partitions: int = 16,
                  arrival: Column | None = None) -> None:
    """Write messages as they would have arrived: at ``arrival``, or at each reading's own time.

    A rerun replaces the messages published to ``path`` before.
    """
    own_time = F.get_json_object("value", "$.timestamp").try_cast("timestamp")
    write_table(to_records(messages, partitions, own_time if arrival is None else arrival), path)


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish to Kafka (needs the Kafka connector on the classpath)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
