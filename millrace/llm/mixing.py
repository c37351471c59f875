"""Mix sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies that each of its documents should
get, a whole part and a fraction. Rounding pairs two fractions at a time and moves words between
them at random until one is whole, so every document keeps its expected copies and the source keeps
its words. Blocks of a source are rounded in parallel; the one fraction each leaves goes to the next
level of a reduction tree. Of the document that keeps a fraction at the end, the mix takes the first
words of a copy, so that each source gives as many words as its target asks for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from millrace.llm.common import packed, read_table, small_side, unpacked, written

#: Documents that one task rounds at a time.
BLOCK = 20_000
#: A source is repeated at most this often.
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
#: A word and the white space before it.
SPACED_WORD = r"[\x20\x09-\x0D]*" + WORD


def pivotal_rounding(parts: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round fractions to 0 or 1, but for one that may stay a fraction.

    The sum of ``parts * sizes`` is kept, and each fraction is the expected value of its result.
    ``sizes`` are above 0, and ``draws`` holds one uniform number for each.
    """
    out, eps = parts.tolist(), 1e-9
    left = -1
    for i, (size, draw) in enumerate(zip(sizes.tolist(), draws.tolist())):
        if left >= 0 and eps < out[i] < 1 - eps:
            other = sizes[left]
            gain = min((1 - out[left]) * other, out[i] * size)
            loss = min(out[left] * other, (1 - out[i]) * size)
            moved = gain if draw * (gain + loss) < loss else -loss
            out[left] += moved / other
            out[i] -= moved / size
            if not eps < out[left] < 1 - eps:
                out[left], left = round(out[left]), -1
        if not eps < out[i] < 1 - eps:
            out[i] = round(out[i])
        elif left < 0:
            left = i
    return np.array(out, float)


def with_targets(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``, ``rows``).

    Sources weigh ``weights`` in turn, in the order of their names by code point, null last, and
    share the total by weight. Where a target exceeds ``MOST_COPIES`` times its source, the excess
    goes to the others by weight, until none does.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    most = F.col("source_size") * MOST_COPIES
    sources = written(
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.pmod(turn, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("full", F.lit(False)), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        taken, shares = sources.agg(F.sum(F.when(F.col("full"), most).otherwise(0)),
                                    F.sum(F.when(~F.col("full"), F.col("weight")))).first()
        each = F.lit((total - taken) / shares if shares else 0.0)
        above = ~F.col("full") & (F.col("weight") * each > most)
        if sources.where(above).isEmpty():
            return sources.withColumn("target", F.when(F.col("full"), most.cast("double"))
                                      .otherwise(F.col("weight") * each)).drop("full", "weight")
        sources = written(sources.withColumn("full", F.col("full") | above), "sources")


def uniform(*columns: object) -> F.Column:
    """A number in (0, 1) that depends on nothing but the given values."""
    return (F.pmod(F.xxhash64(*columns), F.lit(2**40)) + 0.5) / 2.0**40


def round_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Round one block; large documents come first, so that those that trade words are of like size."""
    rows = rows.sort_values(["size", "draw", "doc_id"], ascending=False, kind="stable")
    random = np.random.default_rng((rows["draw"].to_numpy() * 2**40).astype(np.int64))
    parts = pivotal_rounding(rows["part"].to_numpy(), np.maximum(rows["size"].to_numpy(), 0.001), random.random(len(rows)))
    return rows.assign(part=parts).drop(columns="block")


def planned_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``words`` per row of ``docs``.

    ``size`` is the number of words, 0 for a null text; rows without a source form a source of
    their own. ``copies`` are whole, and ``words`` is how many words of one more copy are taken, above 0
    for one document of a source at most. The same rows and seed give the same plan. Documents of a
    source without any words get no copy.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = written(docs.select(F.col("doc_id").cast("long"), "source", size.alias("size")), "sizes")
    sources = written(with_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                               F.count("*").alias("rows")), weights), "targets")
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    named = sources.withColumnRenamed("source", "name")
    rows = (sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("whole", F.floor(copies)).withColumn("part", copies - F.floor(copies)))
    left = sources.agg(F.max("rows")).first()[0] or 0
    done, level = [], 0
    while left:
        blocks = F.ceil(F.col("rows") / BLOCK)
        rows = (rows.withColumn("draw", uniform("doc_id", "size", F.lit(seed), F.lit(level)))
                .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), blocks)))
        fields = rows.drop("block").schema
        rows = written(rows.groupBy("source", "block").applyInPandas(round_block, fields), "rounded")
        done.append(rows.where("part in (0, 1)"))
        rows = rows.where("part not in (0, 1)").drop("draw").withColumn("rows", blocks)
        left, level = 0 if left <= BLOCK else -(-left // BLOCK), level + 1
    for level_rows in done:
        rows = rows.unionByName(level_rows.drop("draw"))
    words = F.round(F.col("size") * (F.col("part") % 1)).cast("long")
    full = (words > 0) & (words == F.col("size"))
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       (F.floor(F.col("whole") + F.col("part")) + full.cast("int")).cast("int").alias("copies"),
                       F.when(full, 0).otherwise(words).alias("words"))


def dealt(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the ``copies`` and ``words`` of each group ``planned`` dealt over its ``alike`` rows.

    Large groups are numbered in parts, so that no task holds one alone.
    """
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "alike-rows")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.ceil(F.col("alike") / BLOCK)))
    before = Window.partitionBy("planned").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written(rows.groupBy("planned", "part").agg(F.count("*").alias("n"))
                    .select(F.struct("planned", "part").alias("place"),
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")), "alike-parts")
    within = Window.partitionBy("planned", "part").orderBy(F.xxhash64("text", F.lit(seed)), "row")
    number = F.col("earlier") + F.col("number")
    return (rows.withColumn("number", F.row_number().over(within))
            .join(small_side(parts, parts.count()), F.struct("planned", "part").eqNullSafe(F.col("place")))
            .withColumn("words", F.when(number == F.col("copies") % F.col("alike") + 1, F.col("words")).otherwise(0))
            .withColumn("copies", F.floor(F.col("copies") / F.col("alike"))
                        + (number <= F.col("copies") % F.col("alike")).cast("long")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """Each row of ``docs`` as often as its source's target asks for, with its own columns.

    Rows alike in ``doc_id``, ``source`` and number of words share the copies planned for them. One
    document of a source can come once more with only its first words, to meet the target.
    """
    plan = written(planned_copies(docs, weights, seed).groupBy("doc_id", "source", "size")
                   .agg(F.sum("copies").alias("copies"), F.sum("words").alias("words"), F.count("*").alias("alike"))
                   .where("copies > 0 or words > 0"), "copies")
    several = not plan.where("alike > 1").isEmpty()
    plan = small_side(plan.select(F.struct("doc_id", "source", "size").alias("planned"), "copies", "words", "alike"),
                      plan.count())
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    own = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "source", size)
    columns, used = docs.columns, ("doc_id", "source", "text")
    docs = packed(docs, *used)
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)), F.lit(1),
                                       F.col("words").cast("int")), "")
    times = F.col("copies") + (F.col("words") > 0).cast("long")
    repeated = lambda rows: (rows.where(times > 0).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), times)))
                             .withColumn("text", F.when(F.col("copy") > F.col("copies"), first_words).otherwise(F.col("text")))
                             .select(*docs.columns))
    result = lambda rows: unpacked(rows, columns, *used)
    rows = docs.join(plan, own.eqNullSafe(F.col("planned")))
    if not several:
        return result(repeated(rows))
    return result(repeated(rows.where("alike = 1")).unionByName(repeated(dealt(rows.where("alike > 1"), seed))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each, sources weighing 1, 2 and 3 in turn."""
    plan = planned_copies(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies") + F.col("words")).alias("taken"), "source", "copies")
