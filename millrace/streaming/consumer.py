"""The sensor stream consumer: de-duplicate, validate and route messages, with counters.

``readStream`` feeds messages to a keyed state that knows the last arrival of each ``(sensor_id,
timestamp text)`` pair and flags re-sends. ``foreachBatch`` judges the flagged messages with the same
rules as stored messages, so a stream and a replay agree.

The pairs lie in Spark's state store, dealt to hash buckets. Each bucket forgets pairs that arrived
longer ago than the horizon, so the state is bounded by arrival time, not by key count.

Every sink of a micro-batch -- accepted readings, rejects and counters -- is written to
partitions keyed by the micro-batch id with dynamic overwrite, so a retried micro-batch
replaces its own output instead of appending it twice, and the streaming checkpoint resumes
after a stop without losing or repeating a micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from millrace.functions import stream_rules as R
from millrace.functions.numeric import pct_half_up
from millrace.session import use_utc
from millrace.sources import lake
from millrace.sources.tables import SCHEMAS

DEDUP_HORIZON_HOURS = 24
READING_COLUMNS = ["time", "sensor_id", "temperature", "humidity", "pressure", "location"]
REJECT_COLUMNS = ["msg_partition", "msg_offset", "time", "sensor_id", "raw_data", "issues"]
ARRIVAL_COLUMNS = ["msg_partition", "msg_offset", "ingest_ts"]
COUNTER_COLUMNS = ["processed", "valid", "duplicates", "missing_fields", "out_of_range",
                   "late_data", "other_errors"]
# Buckets that share out the memory of arrivals; more buckets keep each small in a busier stream.
MEMORY_BUCKETS = 512
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arrival_order() -> list:
    return ["ingest_ts", "msg_partition", "msg_offset"]


def with_pairs(batch: DataFrame) -> DataFrame:
    """Messages with their fields, and the pair of texts that a re-send repeats.

    Messages lacking either text get their own pair, so they never collide (and never form a hot key).
    """
    p = batch
    for columns in R.field_stages(F.col("value")):
        p = p.select("*", *columns)
    paired, sensor, stamp = R.dedup_pair()
    own = F.concat_ws(":", F.lit("#"), F.col("msg_partition"), F.col("msg_offset"))
    return p.select("*", paired.alias("_paired"),
                    F.when(paired, sensor).otherwise(own).alias("pair_sensor"),
                    F.when(paired, stamp).otherwise(F.lit("")).alias("pair_time"))


def flag_resends(batch: DataFrame, horizon_hours: int = DEDUP_HORIZON_HOURS) -> DataFrame:
    """Messages of one batch with ``is_duplicate``.

    A message is a re-send when its ``(sensor_id, timestamp)`` strings were seen on a message
    that arrived at most ``horizon_hours`` earlier.
    """
    w = Window.partitionBy("pair_sensor", "pair_time").orderBy(*arrival_order())
    p = with_pairs(batch).select(*batch.columns, "_paired", F.lag("ingest_ts").over(w).alias("_prev"))
    dup = F.col("_paired") & F.col("_prev").isNotNull() & (
        F.col("ingest_ts") <= F.col("_prev") + F.expr(f"INTERVAL {int(horizon_hours)} HOURS"))
    return p.select(*batch.columns, dup.alias("is_duplicate"))


def judged(flagged: DataFrame) -> DataFrame:
    """Messages with ``is_duplicate``, their fields, and the issues of those that are no re-sends."""
    p = with_pairs(flagged).select("*", R.event_time().alias("event_time"), R.missing_issues().alias("missing"))
    issues = F.when(~F.col("is_duplicate"), R.message_issues(F.col("ingest_ts"), F.col("value")))
    fields = [c for c in p.columns if c[:2] in ("k_", "t_", "n_")] + ["is_obj", "missing"]
    return p.select("key", "value", "msg_partition", "msg_offset", "ingest_ts", "event_time", *fields, "is_duplicate",
                    issues.alias("issues"))


def check_batch(batch: DataFrame, horizon_hours: int = DEDUP_HORIZON_HOURS) -> DataFrame:
    """Flag re-sends within one batch of stored messages and validate the others."""
    return judged(flag_resends(batch, horizon_hours))


def validated(checked: DataFrame) -> DataFrame:
    """Non-duplicate messages with their issues and validity."""
    return checked.filter(~F.col("is_duplicate")).select(
        "msg_partition", "msg_offset", "issues", (F.size("issues") == 0).alias("is_valid"))


def accepted_readings(checked: DataFrame) -> DataFrame:
    ok = checked.filter(~F.col("is_duplicate") & (F.size("issues") == 0))
    return ok.select(*R.reading_columns(), *ARRIVAL_COLUMNS)


def rejects(checked: DataFrame) -> DataFrame:
    bad = checked.filter(~F.col("is_duplicate") & (F.size("issues") > 0))
    sid = F.when(R.k("sensor_id") == "string", R.t("sensor_id"))
    return bad.select(
        *ARRIVAL_COLUMNS,
        F.coalesce(F.col("event_time"), F.col("ingest_ts")).alias("time"),
        F.coalesce(sid, F.lit("unknown")).alias("sensor_id"),
        F.col("value").alias("raw_data"), F.array_join("issues", ", ").alias("issues"))


def counters(checked: DataFrame) -> DataFrame:
    """The seven running counters of one batch."""
    kept = ~F.col("is_duplicate")

    def has(prefix: str):
        return F.exists("issues", lambda x: x.startswith(prefix))

    other = has(R.MALFORMED) | has(R.BAD_TIME_PREFIX)
    out_of_range = F.exists("issues", lambda x: x.contains("out of range"))
    return checked.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(kept & (F.size("issues") == 0)).alias("valid"),
        F.count_if(F.col("is_duplicate")).alias("duplicates"),
        F.count_if(kept & has(R.MISSING_PREFIX)).alias("missing_fields"),
        F.count_if(kept & out_of_range).alias("out_of_range"),
        F.count_if(kept & has(R.LATE_PREFIX)).alias("late_data"),
        F.count_if(kept & other).alias("other_errors"))


def counter_report(per_batch: DataFrame) -> DataFrame:
    """Totals over all micro-batches, with invalid count and valid share (1 dp)."""
    tot = per_batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                          for c in COUNTER_COLUMNS])
    return tot.select(
        "processed", "valid",
        (F.col("processed") - F.col("valid") - F.col("duplicates")).alias("invalid"),
        "duplicates", "missing_fields", "out_of_range", "late_data", "other_errors",
        pct_half_up(F.col("valid"), F.col("processed"), 1).alias("valid_pct"))


class ArrivalMemory(StatefulProcessor):
    """Flags re-sends in one bucket of pairs by the last arrival of each pair.

    A bucket's pairs are one state value, read and written once per micro-batch, however many
    messages it gets.
    """

    PAIR = ["pair_sensor", "pair_time"]

    def __init__(self, horizon_hours: int) -> None:
        self.horizon = pd.Timedelta(hours=horizon_hours)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pairs = handle.getValueState("pairs", "packed binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True)
        both = new[[*self.PAIR, *arrival_order()]]
        if self.pairs.exists():
            known = pa.ipc.open_stream(self.pairs.get()[0]).read_pandas()
            both = pd.concat([both, known], ignore_index=True)
        # Known arrivals have no offset and come first among equal times.
        both = both.sort_values(arrival_order(), na_position="first", kind="stable")
        before = both.groupby(self.PAIR, sort=False)["ingest_ts"].shift()
        again = (both["ingest_ts"] - before <= self.horizon).sort_index()
        yield new.drop(columns=["bucket", *self.PAIR]).assign(is_duplicate=again[:len(new)].to_numpy())
        last = both.drop_duplicates(self.PAIR, keep="last")
        last = last[last["ingest_ts"] >= last["ingest_ts"].max() - self.horizon]
        last = pa.Table.from_pandas(last.assign(msg_partition=None, msg_offset=None), preserve_index=False)
        packed = pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, last.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
            out.write_table(last)
        self.pairs.update((packed.getvalue().to_pybytes(),))

    def close(self) -> None:
        pass


def remember_arrivals(messages: DataFrame, horizon_hours: int = DEDUP_HORIZON_HOURS,
                      buckets: int = MEMORY_BUCKETS) -> DataFrame:
    """A stream of messages with ``is_duplicate``, told by what arrived in earlier micro-batches too."""
    bucket = F.pmod(F.xxhash64("pair_sensor", "pair_time"), F.lit(buckets)).alias("bucket")
    schema = messages.withColumn("is_duplicate", F.lit(False)).schema
    pairs = with_pairs(messages).select(*messages.columns, "pair_sensor", "pair_time", bucket)
    return pairs.groupBy("bucket").transformWithStateInPandas(
        ArrivalMemory(horizon_hours), schema, outputMode="append", timeMode="None")


# ---------------------------------------------------------------- the streaming job


@dataclass(frozen=True)
class ConsumerTables:
    """Folders of the consumer's sinks and state under ``root``."""

    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/sensor_readings"

    @property
    def rejects(self) -> str:
        return f"{self.root}/sensor_readings_invalid"

    @property
    def counters(self) -> str:
        return f"{self.root}/quality_counters"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def process_micro_batch(tables: ConsumerTables):
    """The ``foreachBatch`` body: judge one micro-batch of flagged messages and write every sink for it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        # Kept for three writes: only rejects need the message itself, and no sink needs what judging alone read.
        checked = (judged(batch).withColumn("value", F.when(F.size("issues") > 0, F.col("value")))
                   .drop("key", "is_obj", "missing", "k_timestamp", "t_timestamp", *(f"k_{f}" for f, _, _, _ in R.RANGES))
                   .persist())
        try:
            bid = F.lit(batch_id).cast("bigint")
            lake.write_partitions(
                accepted_readings(checked).withColumn("date", F.to_date("time"))
                .withColumn("batch_id", bid), tables.readings, ["date", "batch_id"])
            lake.write_partitions(
                rejects(checked).withColumn("date", F.to_date("time")).withColumn("batch_id", bid),
                tables.rejects, ["date", "batch_id"])
            lake.write_partitions(counters(checked).withColumn("batch_id", bid),
                                  tables.counters, ["batch_id"])
        finally:
            checked.unpersist()

    return handle


def message_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Messages read as a stream (oldest files first) with the declared message schema."""
    use_utc(spark)
    reader = (spark.readStream.schema(SCHEMAS["sensor_messages"])
              .option("pathGlobFilter", pattern).option("latestFirst", "false"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Messages of a Kafka topic from the earliest offset, in the consumer's record shape.

    Needs the Kafka connector on the classpath; offsets are tracked by the query checkpoint.
    """
    use_utc(spark)
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("ingest_ts"))


def run_consumer(spark: SparkSession, source_dir: str, tables: ConsumerTables,
                 pattern: str = "*.parquet", files_per_trigger: int | None = None,
                 horizon_hours: int = DEDUP_HORIZON_HOURS) -> None:
    """Consume every message available now, then stop (a restart resumes from the checkpoint)."""
    flagged = remember_arrivals(message_stream(spark, source_dir, pattern, files_per_trigger), horizon_hours)
    writer = (flagged.writeStream.foreachBatch(process_micro_batch(tables))
              .option("checkpointLocation", tables.checkpoint).trigger(availableNow=True))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # a query keeps the setting that it started with
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def read_readings(spark: SparkSession, tables: ConsumerTables) -> DataFrame:
    if not lake.path_exists(spark, tables.readings):
        return spark.createDataFrame([], SCHEMAS["sensor_readings"])
    return spark.read.parquet(tables.readings).select(*READING_COLUMNS)


def read_rejects(spark: SparkSession, tables: ConsumerTables) -> DataFrame:
    if not lake.path_exists(spark, tables.rejects):
        return spark.createDataFrame(
            [], "msg_partition int, msg_offset bigint, time timestamp, sensor_id string, "
                "raw_data string, issues string")
    return spark.read.parquet(tables.rejects).select(*REJECT_COLUMNS)


def read_arrivals(spark: SparkSession, tables: ConsumerTables) -> DataFrame:
    """Where and when each message arrived that is not a re-send, accepted or not."""
    sinks = [spark.read.parquet(path).select(*ARRIVAL_COLUMNS)
             for path in (tables.readings, tables.rejects) if lake.path_exists(spark, path)]
    empty = spark.createDataFrame([], "msg_partition int, msg_offset bigint, ingest_ts timestamp")
    return reduce(DataFrame.unionByName, sinks, empty)


def read_counters(spark: SparkSession, tables: ConsumerTables) -> DataFrame:
    if not lake.path_exists(spark, tables.counters):
        schema = ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS)
        return counter_report(spark.createDataFrame([], schema))
    return counter_report(spark.read.parquet(tables.counters))


# Arrival-delay bands, in minutes of arrival after the event time (upper bounds, inclusive).
DELAY_BANDS = [(0, "early_or_on_time"), (30, "within_30m"), (120, "30m_to_2h"),
               (1440, "2h_to_24h")]


def lateness_profile(checked: DataFrame) -> DataFrame:
    """Per arrival hour: non-duplicate messages by delay band, and those without event time."""
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("event_time")) / F.lit(60_000_000)
    band = F.when(F.col("event_time").isNull(), F.lit("no_event_time"))
    for bound, name in DELAY_BANDS:
        band = band.when(delay <= bound, F.lit(name))
    band = band.otherwise(F.lit("over_24h"))
    kept = checked.filter(~F.col("is_duplicate"))
    return (kept.groupBy(F.date_trunc("hour", "ingest_ts").alias("arrival_hour"),
                         band.alias("delay_band"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .orderBy("arrival_hour", "delay_band"))
