"""Sensor stream: batch checks and the streaming consumer against SQL, multi-batch and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from millrace.sources.tables import read_table
from millrace.streaming import consumer as C


def _split_messages(spark, data_dir, out, parts):
    """Write the stored messages as ``parts`` files in arrival order (one micro-batch each)."""
    msgs = read_table(spark, data_dir, "sensor_messages")
    ranked = msgs.withColumn("_part", F.ntile(parts).over(Window.orderBy(*C.arrival_order())))
    for i in range(1, parts + 1):
        (ranked.filter(F.col("_part") == i).drop("_part").coalesce(1)
         .write.parquet(os.path.join(out, f"batch_{i:03d}")))
    return [os.path.join(out, f"batch_{i:03d}") for i in range(1, parts + 1)]


@pytest.mark.parametrize("tasks", [8, 12, 16])
def test_buckets_of_the_duplicate_memory_spread_over_tasks(spark, tasks):
    """Tasks get whole buckets, so few buckets leave one task with far more messages than the others."""
    buckets = spark.range(C.MEMORY_BUCKETS).select(F.expr(f"pmod(hash(id), {tasks})").alias("task"))
    assert buckets.groupBy("task").count().agg(F.max("count")).first()[0] <= 1.5 * C.MEMORY_BUCKETS / tasks


def test_buckets_of_the_duplicate_memory_stay_small():
    """A task holds all messages of a bucket at once: of 100 million, no more than some 200,000."""
    assert 100_000_000 / C.MEMORY_BUCKETS <= 200_000


def test_message_fields_are_looked_up_once(spark, small_dir):
    """Looking a field up anew for each of its uses costs more than all other steps together."""
    checked = C.judged(C.flag_resends(read_table(spark, small_dir, "sensor_messages")))
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    # Once to tell re-sends, by two fields, and once to judge.
    assert plan.count("$.temperature, VariantType") == 1
    assert plan.count("$.timestamp, VariantType") == 2


def test_late_row_is_quarantined_not_dropped(spark, tmp_path):
    # Made-up messages for the test: one on time, one late re-send pair, one malformed.
    rows = [
        ("s1", '{"sensor_id": "s1", "timestamp": "2026-09-20T10:00:00", "temperature": 20, '
               '"humidity": 50, "pressure": 1000}', 0, 1, "2026-09-20 10:00:05"),
        ("s1", '{"sensor_id": "s1", "timestamp": "2026-09-20T10:00:00", "temperature": 20, '
               '"humidity": 50, "pressure": 1000}', 0, 2, "2026-09-20 10:00:09"),
        ("s2", '{"sensor_id": "s2", "timestamp": "2026-09-20T08:00:00", "temperature": 99, '
               '"humidity": 50, "pressure": 1000}', 1, 1, "2026-09-20 10:00:00"),
        ("unknown", '{"sensor_id": "s3", "timestamp": "2026', 1, 2, "2026-09-20 10:01:00"),
    ]
    df = spark.createDataFrame(rows, "key string, value string, msg_partition int, "
                                     "msg_offset bigint, ingest_ts string") \
        .withColumn("ingest_ts", F.to_timestamp("ingest_ts"))
    checked = C.check_batch(df)
    got = {(r.msg_partition, r.msg_offset): (r.is_duplicate, r.issues) for r in checked.collect()}
    assert got[(0, 1)] == (False, [])
    assert got[(0, 2)][0] is True
    assert got[(1, 1)][1] == ["Late data: 120.0 minutes old",
                              "Temperature out of range: 99°C (expected -40 to 85)"]
    assert got[(1, 2)][1] == ["Malformed message"]


def R_reading(field: str):
    """A published text field as read back (JSON null stays null)."""
    return F.when(F.col(f"k_{field}") != "null", F.col(f"t_{field}")).alias(field)
