"""Exact highest inner products for many queries, by a uniform threshold in three phases.

First a part of the candidates is scored, and every partition gives the ``k`` best of its own; the
k-th best of all of them is a safe cutoff for a query. Then every partition collects those of the
other candidates that reach the cutoff, so few entries travel. At last what floating point could
round is added up in whole numbers, and the best are kept. No pair is scored in two phases.

Queries are taken in large blocks, and each block meets all candidates where these lie.
"""

from __future__ import annotations

import itertools
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from millrace.llm.common import read_table, written

#: Components of the queries sent to the executors at a time.
QUERY_VALUES = 4_000_000
#: Queries and candidates multiplied at a time.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 1024
#: One candidate in this many, by a hash of its id, is scored in the first phase.
FIRST_SHARE = 16
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53


def scaled(vector: str, factor: int) -> Column:
    """Whole numbers ``floor(factor * x)``; null if the vector or a component is null or not finite.

    Numbers beyond the range of a long become the nearest long.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * factor))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, whole)


def chunks(batches, width: int):
    """Ids and vectors of the candidates that have ``width`` components."""
    for batch in batches:
        lists = batch.column("vector")
        ids, offsets = batch.column("vec_id").to_numpy(), lists.offsets.to_numpy()
        wide = np.flatnonzero(np.diff(offsets) == width)
        values = lists.values.to_numpy(zero_copy_only=False)
        for low in range(0, len(wide), CANDIDATE_BLOCK):
            part = wide[low:low + CANDIDATE_BLOCK]
            yield ids[part], values[offsets[part, None] + np.arange(width)]


def best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each owner, ties to the smaller id."""
    order = np.lexsort((ids, ~scores, owner))
    owner, ids, scores = owner[order], ids[order], scores[order]
    first = np.searchsorted(owner, owner)
    kept = np.arange(len(owner)) - first < k
    return owner[kept], ids[kept], scores[kept]


def exact_score(query: np.ndarray, vector: np.ndarray) -> int:
    """The inner product in whole numbers, or the nearest long."""
    return min(max(sum(map(mul, query.tolist(), vector.tolist())), -2**63), 2**63 - 1)


def reaching(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, cutoffs: np.ndarray, k: int):
    """Query, place and exact score of all pairs that can be among a query's ``k`` best.

    ``own`` marks pairs that do not count. Where floating point can round, a pair stays if it
    reaches the cutoff within the possible error.
    """
    width = queries.shape[1]
    sizes = [np.abs(x.astype(float)).max(axis=1, initial=0) for x in (queries, vectors)]
    most = sizes[0].max(initial=0) * sizes[1].max(initial=0) * width
    kind = np.float32 if most < 2**24 else np.float64
    scores = queries.astype(kind) @ vectors.T.astype(kind)
    scores[own] = -np.inf
    error = 0 if most < EXACT else np.outer(*sizes) * ((width + 4)**2 / EXACT)
    if scores.shape[1] > k and np.isneginf(cutoffs).any():
        cutoffs = np.maximum(cutoffs, np.partition(scores - error if most >= EXACT else scores, -k, axis=1)[:, -k])
    highest = scores + error if most >= EXACT else scores
    query, place = np.nonzero((highest >= cutoffs.astype(kind)[:, None]) & ~own)
    rounded = sizes[0][query] * sizes[1][place] * width >= EXACT
    found = np.where(rounded, 0, scores[query, place]).astype(np.int64)
    found[rounded] = [exact_score(queries[q], vectors[v]) for q, v in zip(query[rounded], place[rounded])]
    return query, place, found


def local_entries(queries: np.ndarray, query_ids: np.ndarray, cutoffs: np.ndarray, k: int):
    """A partition's ``k`` best candidates for each query, without those that miss its cutoff."""
    blocks = [slice(low, low + QUERY_BLOCK) for low in range(0, len(queries), QUERY_BLOCK)]

    def run(batches):
        found = [(np.empty(0, np.int64),) * 3 for _ in blocks]
        for ids, vectors in chunks(batches, queries.shape[1]):
            for i, block in enumerate(blocks):
                own = query_ids[block, None] == ids
                query, place, scores = reaching(queries[block], vectors, own, cutoffs[block], k)
                if len(query):
                    found[i] = best(*map(np.concatenate, zip(found[i], (query, ids[place], scores))), k)
        for block, (query, ids, scores) in zip(blocks, found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(query + block.start, pa.int32()), pa.array(query_ids[block][query]), pa.array(ids),
                 pa.array(scores)], names=["query", "query_id", "vec_id", "score"])
    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` highest for each query.

    Both frames have ``vec_id`` and ``vector``, an array of whole numbers. Rows without either take
    no part, and vectors meet only others of the same length. Candidates with the query's own id
    are left out. Of queries with equal ids one counts; candidates with equal ids count each.
    """
    candidates = (candidates.where("vec_id is not null and vector is not null").select("vec_id", "vector")
                  .withColumn("first", F.pmod(F.xxhash64("vec_id"), F.lit(FIRST_SHARE)) == 0))
    first = written(candidates.where("first").drop("first"), "first-candidates")
    others = written(candidates.where("not first").drop("first"), "other-candidates")
    queries = (queries.where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
               .select(F.size("vector").alias("width"), "vec_id", "vector").orderBy("width", "vec_id"))
    entries = first.sparkSession.createDataFrame([], "query int, query_id long, vec_id long, score long")
    schema, by_score = entries.schema, Window.partitionBy("query").orderBy(F.desc("score"))
    for width, rows in itertools.groupby(queries.toLocalIterator(), key=lambda row: row["width"]):
        while block := list(itertools.islice(rows, max(1, QUERY_VALUES // max(1, width)))):
            ids = np.array([r["vec_id"] for r in block], np.int64)
            vectors = np.array([r["vector"] for r in block], np.int64).reshape(len(block), -1)
            cutoffs = np.full(len(block), -np.inf)
            lists = written(first.mapInArrow(local_entries(vectors, ids, cutoffs, k), schema), "local-lists")
            for row in lists.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k).collect():
                cutoffs[row["query"]] = row["score"]
            more = written(others.mapInArrow(local_entries(vectors, ids, cutoffs, k), schema), "entries")
            entries = entries.union(lists).union(more)
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (entries.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, its 20 highest inner products with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long"), scaled("embedding", 64).alias("vector"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
