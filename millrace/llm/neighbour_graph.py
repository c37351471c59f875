"""Approximate nearest neighbours by largest inner product, over graphs built by NN-descent.

The vectors are dealt evenly to a fixed number of parts, and each part has a graph of its own. In it every
vector first finds neighbours among those beside it in a few rough orders. Then it looks, round by round, at
the neighbours of its new neighbours and keeps the best, until few lists change. A query searches the graph
of every part greedily: it starts at some vectors of the part and follows the links of the best found so
far until none of them is new. The best of all parts are its neighbours.

So a vector travels once to its part and a query once to each part, however many vectors there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from millrace.llm.common import read_table, written, written_tidily

#: Parts with a graph of their own. Only where these would hold more vectors than one task should, there are more.
PARTS, PART_SIZE = 32, 250_000
#: Neighbours kept per vector while a graph is built, the best that are linked to, and links back from others.
LIST, LINKS, BACK = 32, 20, 10
#: Vectors compared with each other in a rough order, and the number of orders.
NEIGHBOURHOOD, ORDERS = 4096, 3
#: Queries that a task searches for together, and vectors of a part that look for neighbours together.
QUERY_BLOCK, AT_A_TIME = 128, 512
#: New neighbours of a vector whose own neighbours it looks at in one round.
FOLLOWED = 8
#: A graph is done when a round changes a smaller share of the lists' entries, or after so many rounds.
SETTLED, ROUNDS = 0.05, 12
#: Best candidates that a query keeps while it searches a part.
BEAM = 80
#: Vectors of a part at which every search starts.
ENTRIES = 256


def as_matrix(column, width: int) -> np.ndarray:
    """Vectors stored as half-precision bytes, in single precision."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(-1, width).astype(np.float32)


def lists(values: np.ndarray, kept: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A column of lists: the ``kept`` entries of each row of a matrix."""
    ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[kept], kind))


def chosen(places: np.ndarray, *matrices: np.ndarray) -> list[np.ndarray]:
    """The entries of each matrix at each row's ``places``."""
    return [np.take_along_axis(matrix, places, axis=1) for matrix in matrices]


def largest(scores: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` largest entries of each row, in no order."""
    return np.argpartition(-scores, keep - 1, axis=1)[:, :keep] if keep < scores.shape[1] else np.argsort(-scores, axis=1)


def best(found: np.ndarray, scores: np.ndarray, keep: int) -> list[np.ndarray]:
    """The ``keep`` best different nodes of each row and their scores, best first."""
    found, scores = chosen(np.argsort(found, axis=1), found, scores)
    scores[:, 1:][found[:, 1:] == found[:, :-1]] = -np.inf
    found, scores = chosen(largest(scores, keep), found, scores)
    return chosen(np.argsort(-scores, axis=1), found, scores)


def prepared(vectors: DataFrame, longest: float | None) -> DataFrame:
    """``id`` and ``vector``: unit vectors as half-precision bytes, with one more component.

    Divided by the ``longest`` length, candidates get what they lack of length 1 as that component, and
    queries (``longest`` is None) get 0. So the nearest unit vector is the one with the largest inner product.
    """
    def run(batches):
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
            if longest is None:
                values, rest = values / np.linalg.norm(values, axis=1, keepdims=True), np.zeros(len(values))
            else:
                values = values / longest
                rest = np.sqrt(np.maximum(0, 1 - (values**2).sum(axis=1)))
            packed = np.column_stack([values, rest]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([row.tobytes() for row in packed], pa.binary())],
                                             names=["id", "vector"])

    return vectors.select("id", "vector").mapInArrow(run, "id long, vector binary")


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written in their present order and counted from 0 in ``name``, without gaps."""
    rows = written_tidily(rows.withColumn("place", F.monotonically_increasing_id()), "numbered")
    part, start, starts = F.shiftright("place", 33), 0, []
    for number, n in rows.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((number, start))
        start += n
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "part long, start long"))
    return (rows.withColumn("part", part).join(starts, "part")
            .withColumn(name, F.col("start") + F.col("place").bitwiseAND(2**33 - 1)).drop("part", "start", "place"))


def beside(vectors: np.ndarray, random: np.random.Generator, neighbourhood: int, at_a_time: int) -> tuple[np.ndarray, np.ndarray]:
    """Every vector's nearest others of its neighbourhood in one rough order, and their scores.

    The order compares on which sides of random planes through the middle of the vectors lie.
    """
    sides = vectors @ random.standard_normal((vectors.shape[1], 24)).astype(np.float32)
    order = np.argsort((sides > np.median(sides, axis=0)) @ (1 << np.arange(24)), kind="stable")
    groups = np.array_split(order, -(-len(order) // neighbourhood))
    size = min(LIST, len(groups[-1]) - 1)
    found, scores = np.empty((len(order), size), np.int32), np.empty((len(order), size), np.float32)
    for group in groups if size else []:
        for low in range(0, len(group), at_a_time):
            rows = group[low:low + at_a_time]
            products = vectors[rows] @ vectors[group].T
            products[np.arange(len(rows)), np.arange(low, low + len(rows))] = -np.inf
            near = largest(products, size)[:, :size]
            found[rows], scores[rows] = group[near], chosen(near, products)[0]
    return found, scores


def linked(found: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Links of every node: its best neighbours, and the nearest of those that it is a best neighbour to.

    Where there are fewer, the node itself fills the row.
    """
    links = np.repeat(np.arange(len(found), dtype=np.int32)[:, None], LINKS + BACK, axis=1)
    links[:, :min(LINKS, found.shape[1])] = found[:, :LINKS]
    to, back = found[:, :BACK].ravel(), np.repeat(np.arange(len(found)), min(BACK, found.shape[1]))
    order = np.lexsort((-scores[:, :BACK].ravel(), to))
    to, back = to[order], back[order]
    rank = np.arange(len(to)) - np.searchsorted(to, to)
    links[to[rank < BACK], LINKS + rank[rank < BACK]] = back[rank < BACK]
    return links


def descended(vectors: np.ndarray, seed: int, neighbourhood: int, at_a_time: int) -> np.ndarray:
    """The links of every one of a part's ``vectors``."""
    random = np.random.default_rng(seed)
    found, scores = best(*beside(vectors, random, neighbourhood, at_a_time), LIST)
    if len(vectors) <= neighbourhood:  # all were compared with all
        return linked(found, scores)
    for _ in range(ORDERS - 1):
        more = beside(vectors, random, neighbourhood, at_a_time)
        found, scores = best(np.hstack([found, more[0]]), np.hstack([scores, more[1]]), LIST)
    new = np.ones(found.shape, bool)
    for _ in range(ROUNDS):
        links = linked(found, scores)
        for low in range(0, len(vectors), at_a_time):
            rows = slice(low, low + at_a_time)
            old, followed = found[rows].copy(), np.argsort(~new[rows], axis=1, kind="stable")[:, :FOLLOWED]
            asked = links[chosen(followed, old)[0]].reshape(len(old), -1)
            products = (vectors[asked] @ vectors[rows][:, :, None])[:, :, 0]
            products[asked == np.arange(low, low + len(asked))[:, None]] = -np.inf
            found[rows], scores[rows] = best(np.hstack([old, asked]), np.hstack([scores[rows], products]), old.shape[1])
            new[rows] = (found[rows][:, :, None] != old[:, None]).all(axis=2)
        if new.sum() <= SETTLED * new.size:
            break
    return linked(found, scores)


def searched(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, keep: int) -> list[np.ndarray]:
    """The ``keep`` best nodes that each query finds in a part, and their scores, best first; -inf where there are fewer."""
    n, size = len(queries), len(vectors)
    entries = np.arange(0, size, max(1, -(-size // ENTRIES)))
    seen = np.zeros((n, size), bool)
    seen[:, entries] = True
    seen = seen.ravel()
    found, scores = np.repeat(entries[None], n, axis=0), queries @ vectors[entries].T
    new = np.ones(found.shape, bool)
    while True:
        found, scores, new = chosen(largest(scores, keep), found, scores, new)
        owner, place = np.nonzero(new & (scores > -np.inf))
        # A query's number and a node's share one whole number, so that sorting finds repeated pairs.
        asked = (owner[:, None] * size + links[found[owner, place]]).ravel()
        asked = np.sort(asked[~seen[asked]])
        asked = asked[np.diff(asked, prepend=-1) > 0]
        if not len(asked):
            return chosen(np.argsort(-scores, axis=1), found, scores)
        seen[asked] = True
        owner, node = np.divmod(asked, size)
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        more, products = np.zeros((n, place.max() + 1), np.int64), np.full((n, place.max() + 1), -np.inf, np.float32)
        more[owner, place] = node
        for low in range(0, len(owner), 2**14):
            some = slice(low, low + 2**14)
            products[owner[some], place[some]] = np.einsum("ij,ij->i", queries[owner[some]], vectors[node[some]])
        found, scores = np.hstack([found, more]), np.hstack([scores, products])
        new = np.hstack([np.zeros_like(new), np.ones(more.shape, bool)])


def neighbour_graph(nodes: DataFrame, width: int, seed: int = 7) -> DataFrame:
    """``part``, ``id``, ``vector`` and ``links`` of every row of ``nodes``, whose vectors have ``width`` components.

    The ids are numbers without large gaps, such as those of ``numbered``, and deal the rows evenly to the parts.
    """
    parts = max(PARTS, -(-nodes.count() // PART_SIZE))

    def run(batches):
        part = pa.Table.from_batches(batches, schema).sort_by("id")
        if part.num_rows:
            ids = part["id"].to_numpy()
            links = ids[descended(as_matrix(part["vector"], width), seed, NEIGHBOURHOOD, AT_A_TIME)]
            yield from part.append_column("links", lists(links, np.ones(links.shape, bool), pa.int64())).to_batches(10_000)

    schema = pa.schema([("part", pa.int32()), ("id", pa.int64()), ("vector", pa.binary())])
    dealt = nodes.select((F.col("id") % parts).cast("int").alias("part"), "id", "vector").repartitionById(parts, "part")
    return written_tidily(dealt.mapInArrow(run, "part int, id long, vector binary, links array<long>"), "graph")


def greedy_search(graph: DataFrame, queries: DataFrame, width: int, most: int) -> DataFrame:
    """``id`` of every query (``id``, ``vector``) and ``found``: the ``most`` nearest nodes found, if there are so many."""
    parts = graph.agg(F.max("part")).first()[0] + 1

    def run(batches):
        # The nodes of the part come first, in order of their ids, and then the queries.
        nodes, ids = [], None
        for batch in batches:
            is_node = batch.column("links").is_valid()
            asked = batch.filter(pc.invert(is_node))
            if ids is None:
                nodes.append(batch.filter(is_node))
                if asked.num_rows:
                    part = pa.Table.from_batches(nodes)
                    ids, vectors = part["id"].to_numpy(), as_matrix(part["vector"], width)
                    links = np.searchsorted(ids, pc.list_flatten(part["links"]).to_numpy()).astype(np.int32).reshape(len(ids), LINKS + BACK)
                    nodes = part = None
            for low in range(0, asked.num_rows, QUERY_BLOCK):
                some = asked.slice(low, QUERY_BLOCK)
                found, scores = searched(vectors, links, as_matrix(some.column("vector"), width), max(BEAM, most))
                kept = (scores > -np.inf) & (np.arange(scores.shape[1]) < most)
                yield pa.RecordBatch.from_arrays([some.column("id"), lists(ids[found], kept, pa.int64()), lists(-scores, kept, pa.float32())],
                                                 names=["id", "found", "far"])

    everywhere = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "id", "vector", F.lit(None).alias("links"))
    dealt = (graph.select("part", "id", "vector", "links").union(everywhere).repartitionById(parts, "part")
             .sortWithinPartitions(F.col("links").isNull(), "id"))
    near = dealt.mapInArrow(run, "id long, found array<long>, far array<float>").groupBy("id").agg(
        F.collect_list(F.struct("found", "far")).alias("parts"))
    pairs = F.flatten(F.transform("parts", lambda part: F.zip_with(
        part["far"], part["found"], lambda far, node: F.struct(far.alias("far"), node.alias("node")))))
    return written_tidily(near.select("id", F.slice(F.sort_array(pairs), 1, most)["node"].alias("found")), "found")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` nearest found for each query.

    Both frames have ``vec_id`` and ``vector``. Nearest is the largest inner product, summed in double
    precision; ties go to the smaller id. A query's own id is left out. Rows without id take no part,
    nor do vectors that are null, all zero or hold null or non-finite components, or whose length is not
    the most frequent one. Rows equal in id and vector count once; of queries with equal ids one counts.
    Equal vectors are one node of the graph, so that large groups of them do not hide other neighbours.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), "vector")
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = width["width"]
    rows = rows.where(F.size("vector") == width)
    # Of equal vectors no query needs more than the first k, and one more in place of itself.
    first = rows.withColumn("rank", F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("rank") <= k + 1)
    nodes = written(numbered(first.groupBy("vector").agg(F.collect_set("vec_id").alias("members")), "id"), "nodes")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    graph = neighbour_graph(prepared(nodes, nodes.agg(F.max(length)).first()[0]), width + 1)
    asked = written(queries.where(usable & (F.size("vector") == width)).select(
        F.col("vec_id").cast("long").alias("id"), "vector").dropDuplicates(["id"]), "queries")
    found = greedy_search(graph, prepared(asked, None), width + 1, 2 * k + 1)
    product = F.aggregate(F.zip_with("query", "vector", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x)
    scored = (found.join(asked.withColumnRenamed("vector", "query"), "id")
              .select(F.col("id").alias("query_id"), "query", F.explode("found").alias("id")).join(nodes, "id")
              .select("query_id", product.alias("score"), F.explode("members").alias("vec_id")).where("vec_id != query_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, the 20 nearest that the graph search finds."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
