"""Near-duplicate documents by bottom-k sketches, with exact Jaccard confirmation.

Each document keeps the ``SKETCH`` smallest hashes of its word shingles, all from one hash
function. Inverted lists of the retained values find documents whose sketches overlap, the
sketch of their union estimates their similarity, and full shingle sets confirm it.

Nothing is capped: identical sets count once, documents choose their rarest retained values as
list keys, and long lists and large groups are compared block by block, each pair of blocks in
its own task, which returns links rather than pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.common import (WordHashes, by_rows, connected_components, local_roots, packed, read_table,
                                 shared_counts, shingle_hashes, small_side, unpacked, written)

SHINGLE = 5
SKETCH = 40
#: Inverted lists of up to this many documents are joined with themselves.
SHORT_LIST = 40
#: Documents, and shingles, that one block of a comparison holds.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 4_000_000


def least_shared(similarity: float, size: int = SKETCH) -> int:
    """Retained values that two sketches of similar documents share, six deviations below the mean."""
    return max(1, math.floor(size * similarity - 6 * math.sqrt(size * similarity * (1 - similarity))))


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of shingles, a fingerprint of the set, and its smallest hashes."""
    def sketch(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, kept = [], [], []
            for text in batch.column("text"):
                values = shingle_hashes(text.as_py(), SHINGLE, hashes)
                sizes.append(len(values))
                prints.append(xxhash.xxh128_digest(values.tobytes()))
                kept.append(values[:SKETCH].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(kept, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "fingerprint", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, fingerprint binary, sketch array<long>")


def list_keys(distinct: DataFrame, similarity: float) -> DataFrame:
    """``(value, doc_id, n_shingles)``: the lists in which a document looks for similar ones.

    Similar sketches share at least ``need`` values, so in one global order, rarest first, their
    prefixes of ``size - need + 1`` values meet. A document that shares fewer has no partner.
    """
    values = distinct.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    known = written(values.groupBy("value").agg(F.count("*").alias("times")).where("times > 1"), "values")
    need = (F.when(F.col("n_shingles") < SKETCH, F.ceil(F.col("n_shingles") * F.lit(similarity) - 1e-9))
            .otherwise(least_shared(similarity)))
    return (values.join(known, "value").groupBy("doc_id", "n_shingles")
            .agg(F.array_sort(F.collect_list(F.struct("times", "value"))).alias("shared"))
            .withColumn("meet", F.size("shared") - F.least(need, F.lit(least_shared(similarity))) + 1)
            .where("meet > 0")
            .select("doc_id", "n_shingles", F.explode(F.expr("slice(shared, 1, int(meet))")).alias("key"))
            .select("key.value", "doc_id", "n_shingles"))


def in_blocks(rows: DataFrame, own: Column, first: Column, blocks: Column) -> DataFrame:
    """Repeat each row for every pair of its ``own`` block with one of the blocks from ``first`` on."""
    return (rows.withColumn("own", own.cast("long"))
            .withColumn("other", F.explode(F.sequence(first.cast("long"), blocks.cast("long") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))


def dealt(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.greatest(F.col(blocks), F.lit(1)))


def candidate_links(keys: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """Links between documents whose sketches suggest ``similarity``; a superset of the real ones."""
    lists = written(keys.groupBy("value").agg(F.count("*").alias("members")).where("members > 1"), "lists")
    left = keys.join(lists.where(F.col("members") <= SHORT_LIST), "value")
    right = left.select("value", F.col("doc_id").alias("other"), F.col("n_shingles").alias("other_n"))
    pairs = (left.join(right, "value").where("doc_id < other")
             .where(F.least("n_shingles", "other_n") >= F.greatest("n_shingles", "other_n") * similarity - 1e-6)
             .select("doc_id", "other").distinct())
    mine = distinct.select("doc_id", F.col("sketch").alias("mine"))
    theirs = distinct.select(F.col("doc_id").alias("other"), F.col("sketch").alias("theirs"))
    # The smallest values of both sketches together are the sketch of the union.
    union = F.slice(F.array_sort(F.array_union("mine", "theirs")), 1, SKETCH)
    near = (pairs.join(mine, "doc_id").join(theirs, "other").withColumn("both", union)
            .where(F.size(F.array_intersect("both", F.array_intersect("mine", "theirs")))
                   >= F.least(F.lit(least_shared(similarity)), F.floor(F.size("both") * F.lit(similarity))))
            .select(F.col("doc_id").alias("a"), F.col("other").alias("b")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id")
        kept = [np.unique(x) for x in rows["sketch"]]
        sizes = np.array([len(x) for x in kept])
        shared = shared_counts(kept)
        need = lambda part: np.minimum(least_shared(similarity), np.floor(np.maximum.outer(sizes[part], sizes) * similarity))
        linked = by_rows(lambda part: shared[part] >= need(part), len(sizes))
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": local_roots(linked, ids), "b": ids}).query("a != b")

    long_lists = (keys.join(lists.where(F.col("members") > SHORT_LIST), "value")
                  .withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS)))
    cells = in_blocks(long_lists, dealt("blocks"), F.lit(0), F.col("blocks")).join(distinct.select("doc_id", "sketch"), "doc_id")
    return near.union(cells.select("value", "low", "high", "doc_id", "sketch")
                      .groupBy("value", "low", "high").applyInPandas(compare, "a long, b long"))


def blocks_of(chosen: Column) -> Column:
    """Blocks that the ``chosen`` documents of a group fill."""
    return F.greatest(F.ceil(F.count_if(chosen) / BLOCK_ROWS),
                      F.ceil(F.sum(F.when(chosen, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES))


def links_to_first(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: documents ``b`` linked with the first one of their group, ``a``, itself included."""
    first = written(docs.join(groups.where("node = component").select("node"), F.col("doc_id") == F.col("node"))
                    .select(F.col("node").alias("component"), F.col("text").alias("first"))
                    .dropDuplicates(["component"]), "first-texts")

    def compare(batches):
        hashes = WordHashes()
        shingles = lru_cache(16)(lambda text: shingle_hashes(text, SHINGLE, hashes))
        for batch in batches:
            linked = []
            for text, other in zip(batch.column("text"), batch.column("first")):
                mine, theirs = shingle_hashes(text.as_py(), SHINGLE, hashes), shingles(other.as_py())
                shared = len(np.intersect1d(mine, theirs, assume_unique=True))
                linked.append(100 * shared >= percent * (len(mine) + len(theirs) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (docs.join(groups, F.col("doc_id") == F.col("node")).join(first, "component")
            .select(F.col("component").alias("a"), F.col("node").alias("b"), "text", "first")
            .mapInArrow(compare, "a long, b long").distinct())


def confirmed_links(docs: DataFrame, groups: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """Links between documents of one candidate group whose full shingle sets are similar enough.

    In a group of several blocks, each document is compared with the first one. Those linked with
    it need no comparison among themselves, only with the others.
    """
    percent = round(similarity * 100)
    groups = groups.join(distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    large = groups.groupBy("component").agg(blocks_of(F.lit(True)).alias("blocks")).where("blocks > 1")
    large = written(groups.join(large, "component").select("node", "component"), "large-groups")
    near = written(links_to_first(docs, large, percent), "links-to-first")
    groups = (groups.join(near.select(F.col("b").alias("node"), F.lit(True).alias("near")), "node", "left")
              .withColumn("near", F.col("near").isNotNull()))
    sizes = groups.groupBy("component").agg(blocks_of(F.col("near")).alias("near_blocks"),
                                            blocks_of(~F.col("near")).alias("other_blocks")).where("other_blocks > 0")
    groups = written(groups.join(sizes, "component")
                     .select("node", "component", "near", "near_blocks", "other_blocks"), "groups")
    texts = docs.join(small_side(groups, groups.count()), F.col("doc_id") == F.col("node"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id")
        hashes = WordHashes()
        sets = [shingle_hashes(x, SHINGLE, hashes) for x in rows["text"]]
        sizes = np.array([len(x) for x in sets])
        shared = shared_counts(sets)
        # Similar sets share at least ``percent`` of the union, so of both sizes together less what is shared.
        linked = by_rows(lambda part: (100 + percent) * shared[part].astype(np.int64)
                         >= percent * np.add.outer(sizes[part], sizes), len(sizes))
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": local_roots(linked, ids), "b": ids}).query("a != b")

    # Blocks of documents near the first one come before those of the others.
    own = F.when(F.col("near"), dealt("near_blocks")).otherwise(F.col("near_blocks") + dealt("other_blocks"))
    partners = F.when(F.col("near"), F.col("near_blocks")).otherwise(0)
    cells = in_blocks(texts, own, partners, F.col("near_blocks") + F.col("other_blocks"))
    return near.where("a != b").union(
        cells.select("component", "low", "high", "doc_id", "text")
        .groupBy("component", "low", "high").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their sets of five-word shingles have at least ``similarity``
    (in whole per cent); ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    that are null or hold no words link with nothing. Rows with the same ``doc_id`` count as one
    document; a row without ``doc_id`` links with nothing, has no component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profile = written(sketches(docs), "sketches")
    equal = written(profile.where("n_shingles > 0 and doc_id is not null").groupBy("fingerprint")
                    .agg(F.min("doc_id").alias("first_id")), "equal-sets")
    distinct = written(
        profile.where("n_shingles > 0").join(equal.select("first_id"), F.col("doc_id") == F.col("first_id"),
                                             "left_semi")
        .select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"]), "distinct-sets")
    keys = written(list_keys(distinct, similarity), "list-keys")
    groups = connected_components(candidate_links(keys, distinct, similarity))
    components = connected_components(confirmed_links(docs, groups, distinct, similarity))
    named = (profile.drop("sketch").join(equal, "fingerprint", "left")
             .join(components, F.col("first_id") == F.col("node"), "left")
             .withColumn("component_id", F.when(F.col("doc_id").isNull(), None)
                         .when(F.col("n_shingles") == 0, F.col("doc_id"))
                         .otherwise(F.coalesce("component", "first_id"))))
    return named.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and near copies among all documents, linked at 85 per cent shared shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 0.85)


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that a linked one with a smaller ``doc_id`` stands for.

    Of rows equal in ``doc_id`` and text one is kept. A row without ``doc_id`` is dropped if a
    row with one has its text, and of several such rows with equal texts one is kept; those that hold
    no words all stay.
    """
    columns, used = docs.columns, ("doc_id", "text")
    docs = packed(docs, *used)
    copies = written(near_duplicates(docs, similarity).where("not kept").select("doc_id").distinct(), "copies")
    left = docs.join(small_side(copies, copies.count()), "doc_id", "left_anti").select(*docs.columns)
    own = F.struct(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.md5("text"), F.lit("")).alias("print"))
    compared = F.col("doc_id").isNotNull() | F.coalesce(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    texts = docs.where(compared).select(own.alias("own")).select("own.*")
    repeated = written(texts.groupBy("id", "print").agg(F.count("*").alias("times"))
                       .where("times > 1 or id is null"), "repeated-rows")
    rows = repeated.count()
    if not rows:
        return unpacked(left, columns, *used)
    nameless = repeated.where("id is null").select("print")
    named = written(texts.where("id is not null").join(small_side(nameless, rows), "print", "left_semi")
                    .select("print").distinct().withColumn("named", F.lit(True)), "named-texts")
    repeated = written(repeated.join(named, "print", "left").select(
        F.struct("id", "print").alias("same"), (F.col("id").isNull() & F.col("named").isNotNull()).alias("stood_for")), "repeated-rows")
    left = left.withColumn("own", F.when(compared, own))
    same = F.col("own").eqNullSafe(F.col("same"))
    several = (left.join(small_side(repeated, rows), same).where("not stood_for").drop("same", "stood_for")
               .dropDuplicates(["own"]))
    rest = left.join(small_side(repeated, rows), same, "left_anti").unionByName(several)
    return unpacked(rest, columns, *used)
