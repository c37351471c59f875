"""Pieces that several corpus operators share: word hashing, written tables, links, running sums."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.session import scratch_path

#: Rows up to which a two-column side of a join is sent whole to every executor.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again.

    Cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_tidily(df: DataFrame, name: str) -> DataFrame:
    """``written``, with the shuffle files of the write freed at once, for loops that write many tables.

    ``df`` must not be used again, as Spark would have to repeat its shuffles.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(setting, None)
    conf.set(setting, "true")
    try:
        return written(df, name)
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if its known number of rows allows it."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns of ``docs``, and all others in one column ``rest`` that no step's own columns clash with."""
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(c for c in docs.columns if c not in used)]
    return docs.select(*used, F.struct(F.lit(True).alias("row"), *rest).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The ``columns`` that ``packed`` put together, in their order; those ``used`` are taken as they are now."""
    places = {c: i for i, c in enumerate(c for c in columns if c not in used)}
    return rows.select(*(F.col(c) if c in used else F.col("rest").getField(f"c{places[c]}").alias(c) for c in columns))


class Remembered(dict):
    """What ``look_up`` says of each word asked for.

    Only words asked for lately are remembered, at most twice ``LIMIT``. Most distinct words of a corpus
    stand in it once, so keeping more of them costs memory in every task and saves little time.
    """

    LIMIT = 50_000

    def __init__(self) -> None:
        super().__init__()
        self.older = {}

    def __missing__(self, word):
        if len(self) >= self.LIMIT:
            self.older = dict(self)
            self.clear()
        value = self[word] = self.older[word] if word in self.older else self.look_up(word)
        return value

    def look_up(self, word):
        raise NotImplementedError


class WordHashes(Remembered):
    """64-bit hash of each word."""

    def look_up(self, word: bytes) -> int:
        return xxhash.xxh64_intdigest(word)


def shingle_hashes(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 63-bit hashes of the text's word shingles.

    Words are split at ASCII white space and A-Z is lower-cased. A text of fewer than ``size``
    words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed >> np.uint64(1))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``links`` (columns ``a``, ``b``).

    A component is named by its smallest node. Each round hooks every group to its smallest
    neighbour, follows the hook once more, and contracts the links, so a few rounds suffice.
    """
    links = written(links.select("a", "b").distinct(), "links")
    roots = written(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("component", F.col("node")), "roots")
    while True:
        links = links.where("a != b")
        hooks = written(links.select("a", "b").union(links.select("b", "a")).groupBy("a")
                        .agg(F.min("b").alias("b")).where("b < a"), "hooks")
        if hooks.isEmpty():
            return roots
        further = hooks.select(F.col("a").alias("b"), F.col("b").alias("c"))
        hooks = written(hooks.join(further, "b", "left")
                        .select("a", F.coalesce("c", "b").alias("to")), "hooks")
        roots = written(roots.join(hooks, F.col("component") == F.col("a"), "left")
                        .select("node", F.coalesce("to", "component").alias("component")), "roots")
        other = hooks.select(F.col("a").alias("x"), F.col("to").alias("y"))
        links = written(links.join(hooks, "a", "left").join(other, F.col("b") == F.col("x"), "left")
                        .select(F.coalesce("to", "a").alias("a"), F.coalesce("y", "b").alias("b"))
                        .where("a != b").distinct(), "links")


def local_roots(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest name in each row's connected group."""
    roots = np.arange(len(names))
    order = np.argsort(names, kind="stable")
    done = np.zeros(len(names), bool)
    for first in order:
        if done[first]:
            continue
        done[first] = True
        front = np.array([first])
        while len(front):
            roots[front] = first
            front = np.flatnonzero(linked[front].any(axis=0) & ~done)
            done[front] = True
    return names[roots]


def by_rows(test, n: int, step: int = 128) -> np.ndarray:
    """The boolean matrix of ``n`` rows whose stretches ``test`` gives for a slice; only one is worked on at a time."""
    return np.concatenate([test(slice(low, low + step)) for low in range(0, n, step)])


def shared_counts(rows: list[np.ndarray], width: int = 1024) -> np.ndarray:
    """Matrix of the number of values that each two of the sorted, distinct arrays share."""
    n = len(rows)
    owner = np.repeat(np.arange(n), [len(r) for r in rows])
    _, codes, times = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    several = times[codes] > 1
    owner, codes = owner[several], np.unique(codes[several], return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    counts = np.zeros((n, n), np.float32)
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        part = slice(*np.searchsorted(codes, [low, low + width]))
        held = np.zeros((n, width), np.float32)
        held[owner[part], codes[part] - low] = 1
        counts += held @ held.T
    return counts
