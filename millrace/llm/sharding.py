"""Contiguous shards of near equal bytes, cut from global prefix sums.

Rows are put in order and dealt to ranges; each range's total gives the bytes before it, and a
running sum inside the range gives the bytes before each row. The row's shard follows from that
alone, so shards are stretches of the order whose sizes differ by about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from millrace.llm.common import read_table, written

SHARDS = 8


ORDER = ["text_crc32", "doc_id", "size"]


def running_sums(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``before`` and ``rank``: the sum of ``size``, and the rows, that come first.

    Only one total per range reaches the driver.
    """
    ranged = written(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    starts, total, rank = [], 0, 0
    for row in (ranged.groupBy("range").agg(F.sum(size).alias("total"), F.count("*").alias("rows"))
                .orderBy("range").collect()):
        starts.append((row["range"], total, rank))
        total, rank = total + row["total"], rank + row["rows"]
    offsets = rows.sparkSession.createDataFrame(starts, "range int, start long, first long")
    inside = Window.partitionBy("range").orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "range")
            .withColumn("before", F.col("start") + F.coalesce(F.sum(size).over(earlier), F.lit(0)))
            .withColumn("rank", F.col("first") + F.row_number().over(inside) - 1)
            .drop("range", "start", "first"))


def order_keys() -> list[Column]:
    """What places a document: the checksum of its text, so that copies lie together, and its id.

    ``size`` is the bytes of its line in a file of one text per line; a null text is an empty line.
    """
    return [F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).cast("long").alias("text_crc32"),
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")]


def placed(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``text_crc32``, ``doc_id``, ``size``, ``shard`` and ``slot`` for every row of ``docs``.

    A row goes where its middle byte falls, so each cut lies at the row end nearest to its target.
    Slots count from 0 in each shard. Repeated rows and rows without ``doc_id`` have places too.
    """
    rows = running_sums(docs.select(*order_keys()), ORDER, "size")
    total = docs.agg(F.sum(order_keys()[2])).first()[0] or 1
    middle = F.col("before") * 2 + F.col("size")
    rows = written(rows.withColumn(
        "shard", F.floor(middle * shards / F.lit(2 * total)).cast("int")), "placed")
    firsts = rows.groupBy("shard").agg(F.min("rank").alias("first"))
    return (rows.join(F.broadcast(firsts), "shard")
            .select("text_crc32", "doc_id", "size", "shard", (F.col("rank") - F.col("first")).alias("slot")))


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard``: texts are compared with the first keys of the shards, not moved."""
    cuts = (placed(docs, shards).where("slot = 0 and shard > 0").orderBy("shard")
            .select(*ORDER, "shard").collect())
    shard = F.lit(0)
    for cut in cuts:
        key = F.struct(*(F.lit(cut[name]).cast("long").alias(name) for name in ORDER))
        shard = F.when(F.struct(*order_keys()) >= key, cut["shard"]).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, with each document's place in its shard."""
    return placed(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
