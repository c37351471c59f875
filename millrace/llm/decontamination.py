"""Removal of benchmark passages by a generalised suffix automaton of the benchmark's words.

The automaton reads each document once and knows after every word the longest run of words that
also stands in an item. Where that run reaches the window length, the words are hit.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.common import packed, read_table, unpacked

WINDOW = 13
#: Benchmark words per automaton; a larger benchmark is read in several passes over the documents.
AUTOMATON_WORDS = 200_000
#: A document is contaminated if at least one word in this many is hit.
HIT_SHARE = 20
#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def fold_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class SuffixAutomaton:
    """All runs of words of several items, with the items that hold each window.

    ``steps[s]`` maps a word to the next state, ``links[s]`` is the state of the longest proper
    suffix that other places share, ``lengths[s]`` the longest run that ends in state ``s``.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        self.windows: dict[tuple[bytes, ...], set[str]] = {}
        ends: dict[int, int] = {}
        for name, words in items:
            state = 0
            for word in words:
                state = self._add(state, word)
            size = min(window, len(words))
            if 0 < size < window:
                ends[state] = size
            for i in range(len(words) - size + 1 if size else 0):
                self.windows.setdefault(tuple(words[i:i + size]), set()).add(name)
        #: Shortest run that is worth looking up in each state: a whole short item, or a window.
        self.enough = [window] * len(self.lengths)
        for state in sorted(range(1, len(self.lengths)), key=self.lengths.__getitem__):
            self.enough[state] = min(self.enough[self.links[state]], ends.get(state, window))
        self.sizes = sorted({len(x) for x in self.windows})

    def _state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1

    def _add(self, last: int, word: bytes) -> int:
        """The state of the run of ``last`` followed by ``word``, made if it is new."""
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last >= 0:
            self.links[new] = self._split(last, word)
        return new

    def _split(self, state: int, word: bytes) -> int:
        """The state after ``word``, holding no run longer than the one that leads there."""
        target = self.steps[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._state(dict(self.steps[target]), self.links[target], self.lengths[state] + 1)
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged ``(start, end)`` stretches of hit words, and the items found."""
        steps, links, lengths, enough = self.steps, self.links, self.lengths, self.enough
        state = length = 0
        hits: list[tuple[int, int]] = []
        items: set[str] = set()
        for end, word in enumerate(words, 1):
            while (after := steps[state].get(word)) is None and state:
                state = links[state]
                length = lengths[state]
            if after is None:
                continue
            state, length = after, length + 1
            if length < enough[state]:
                continue
            start = end
            for size in self.sizes:
                if size <= length and (found := self.windows.get(tuple(words[end - size:end]))):
                    items |= found
                    start = end - size
            while hits and hits[-1][1] >= start:
                start = min(start, hits.pop()[0])
            if start < end:
                hits.append((start, end))
        return hits, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, the word stretches ``hits`` and the benchmark items ``items``.

    ``benchmark`` has ``item_id`` and ``text``. Items shorter than ``window`` match as a whole;
    items without words, and null texts, match nothing. Items with the same id are one item with
    several texts. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("n_words", "hits", "items")
    plain = docs.columns
    docs = docs.withColumns({"n_words": F.lit(0).cast("long"),
                             "hits": F.array().cast("array<struct<start:int,end:int>>"),
                             "items": F.array().cast("array<string>")})
    schema = docs.schema

    def scan(automaton):
        def run(batches):
            for batch in batches:
                sizes, hits, items = [], [], []
                rows = zip(batch.column("text"), batch.column("hits"), batch.column("items"))
                for text, old_hits, old_items in rows:
                    words = fold_words(text.as_py())
                    spans, found = automaton.matches(words)
                    spans = merged(spans + [(x["start"], x["end"]) for x in old_hits.as_py()])
                    sizes.append(len(words))
                    hits.append([{"start": a, "end": b} for a, b in spans])
                    items.append(sorted(found | set(old_items.as_py())))
                types = {f.name: f.type for f in batch.schema}
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in plain), pa.array(sizes, pa.int64()),
                     pa.array(hits, types["hits"]), pa.array(items, types["items"])],
                    names=[*plain, "n_words", "hits", "items"])
        return run

    def add(items):
        return docs.mapInArrow(scan(SuffixAutomaton(items, window)), schema)

    items, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = fold_words(row["text"])
        if size and size + len(words) > AUTOMATON_WORDS:
            docs, items, size = add(items), [], 0
        items.append((row["item_id"] or "", words))
        size += len(words)
    return add(items)


def hit_words() -> F.Column:
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + (x["end"] - x["start"]))


def is_contaminated() -> F.Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents of which benchmark passages make up a twentieth or more."""
    found = find_passages(packed(docs, "text"), benchmark).withColumn("n_hit", hit_words())
    return unpacked(found.where(~is_contaminated()), docs.columns, "text")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage taken out of ``text``; the words around it stay as written.

    Texts without passages stay as they are, null ones too.
    """
    def cut(batches):
        for batch in batches:
            texts = [without(text.as_py(), hits.as_py()) for text, hits in zip(batch.column("text"), batch.column("hits"))]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field("text").type))

    found = find_passages(packed(docs, "text"), benchmark).select("text", "rest", "hits")
    return unpacked(found.mapInArrow(cut, found.schema), docs.columns, "text")


def without(text: str | None, hits: list[dict]) -> str | None:
    """``text`` without the stretches of words in ``hits``."""
    if not hits:
        return text
    data = text.encode("utf-8", "surrogatepass")
    words = [x.span() for x in re.finditer(rb"[^ \t-\r]+", data.translate(FOLD))]
    kept, at = [], 0
    for hit in hits:
        kept.append(data[at:words[hit["start"]][0]])
        at = words[hit["end"] - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark")).withColumn("n_hit", hit_words())
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
