"""Toxicity scores from abusive terms, misspelled ones included, and the words around them.

Terms are learned from labelled documents and kept in a trie. Each document word becomes a
Levenshtein automaton that walks the trie and finds terms within one edit. The words around a hit
tell abuse from quotation, and a logistic model turns the counts into a score.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.common import Remembered, packed, read_table, unpacked, written

#: Labelled documents that the terms and the model are learned from, at most.
TRAINING_ROWS = 20_000
#: A term stands in this many toxic documents, in this share of them, and is this much likelier there.
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_LIFT = 4, 0.01, 20.0
#: A stem stands for all words that begin with it: this many letters, seen in this many terms.
STEM_LENGTHS, LEAST_FORMS = range(4, 9), 3
#: Shorter words match exactly only, because one edit turns many of them into each other.
EDIT_LENGTH = 5
#: Words on each side of a term that tell abuse from quotation.
CONTEXT = 4
TOKEN = re.compile(r"[^\W_]+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
#: Words that introduce somebody else's words, in English, French, German and Spanish.
REPORTING = frozenset("said says called quoted word dit appelle mot sagte nannte wort dijo llama palabra".split())
FEATURES = ("abuse", "misspelled", "quoted", "share", "distinct")


class Lexicon(Remembered):
    """What each word is: ``(term, edits)`` or None. Looks new words up in a trie of terms.

    A term that ends in ``*`` is a stem and matches every word that begins with it.
    """

    END, STEM, TERM = "", "*", "term"

    def __init__(self, terms: list[str]) -> None:
        super().__init__()
        self.trie = {}
        for term in terms:
            node = self.trie
            for letter in term.removesuffix(self.STEM):
                node = node.setdefault(letter, {})
            node[self.STEM if term.endswith(self.STEM) else self.END] = {self.TERM: term}

    def look_up(self, word: str) -> tuple[str, int] | None:
        return self._exact(word) or (self._near(word) if len(word) >= EDIT_LENGTH else None)

    def _exact(self, word: str) -> tuple[str, int] | None:
        node = self.trie
        for letter in word:
            node = node.get(letter)
            if node is None:
                return None
            if self.STEM in node:
                return node[self.STEM][self.TERM], 0
        return (node[self.END][self.TERM], 0) if self.END in node else None

    def _near(self, word: str) -> tuple[str, int] | None:
        """The first term one edit away.

        The automaton reads ``word`` and the trie in step. Before its edit it has one state for
        each place; the edit skips a letter of either or of both, and the rest must be equal.
        """
        node, found = self.trie, []
        for at, letter in enumerate(word):
            after = word[at + 1] if at + 1 < len(word) else self.END
            if after in node:
                found.append(self._rest(node, word, at + 1))
            for child in node.values():
                if after in child:
                    found.append(self._rest(child, word, at + 1))
                if letter in child:
                    found.append(self._rest(child, word, at))
            node = node.get(letter)
            if node is None:
                break
        else:
            found += [self._rest(child, word, len(word)) for child in node.values()]
        found = [term for term in found if term]
        return (min(found), 1) if found else None

    def _rest(self, node: dict, word: str, at: int) -> str | None:
        """The term that ends where ``word`` does, read from ``node`` and place ``at``."""
        for letter in word[at:]:
            node = node.get(letter)
            if node is None:
                return None
        return node[self.END][self.TERM] if self.END in node else None


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The numbers named in ``FEATURES`` for one whole text; zeros if it is null or empty."""
    tokens = TOKEN.findall((text or "").lower())
    hits = [i for i, found in enumerate(map(lexicon.__getitem__, tokens)) if found]
    abuse = misspelled = quoted = 0
    for i in hits:
        before, after = tokens[max(0, i - CONTEXT):i], tokens[i + 1:i + 1 + CONTEXT]
        if (not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)) or not REPORTING.isdisjoint(before):
            quoted += 1
        elif lexicon[tokens[i]][1]:
            misspelled += 1
        else:
            abuse += 1
    return [math.log1p(abuse), math.log1p(misspelled), math.log1p(quoted),
            math.sqrt((abuse + misspelled) / max(1, len(tokens))),
            math.log1p(len({lexicon[tokens[i]][0] for i in hits}))]


def with_features(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``docs`` with the columns named in ``FEATURES``."""

    def run(batches):
        lexicon = Lexicon(terms)
        for batch in batches:
            rows = [features(x.as_py(), lexicon) for x in batch.column("text")]
            columns = [pa.array([r[i] for r in rows], pa.float64()) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *FEATURES])

    schema = docs.withColumns({name: F.lit(0.0) for name in FEATURES}).schema
    return docs.mapInArrow(run, schema)


def held_out() -> Column:
    """One document in five, by the checksum of its id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn_terms(sample: DataFrame) -> list[str]:
    """Words, and stems of words, that are far likelier in toxic than in other documents."""
    toxic, rows = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == rows:
        return []
    words = sample.select("toxic", F.explode(F.array_distinct(
        F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")).where("word != ''")
    words = written(words.groupBy("word").agg(F.sum("toxic").alias("hits"), F.count("*").alias("rows")), "words")
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * toxic)
    lift = (F.col("hits") / toxic) / ((F.col("rows") - F.col("hits") + 0.5) / (rows - toxic))
    terms = words.where((F.col("hits") >= least) & (lift >= LEAST_LIFT))
    stems = (words.withColumn("size", F.explode(F.array(*map(F.lit, STEM_LENGTHS))))
             .where(F.length("word") > F.col("size")).groupBy(F.expr("left(word, size)").alias("stem"))
             .agg(F.sum("hits").alias("hits"), F.sum("rows").alias("rows"), F.count_if(F.col("hits") > 0).alias("forms"))
             .where((F.col("hits") >= 2 * least) & (F.col("forms") >= LEAST_FORMS) & (lift >= LEAST_LIFT)))
    return [r["word"] for r in terms.select("word").union(stems.select(F.concat("stem", F.lit("*"))))
            .orderBy("word").collect()]


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, the likelihood that ``labels`` would call it toxic.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null
    is no label, and 1 wins among repeated ones). Only the text is scored. Null and empty texts
    score as texts without abusive terms. Without labels of both kinds every score is the share
    of toxic labels. A column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")
    rows = scored(packed(docs, "doc_id", "text"), labels)
    return unpacked(rows, [*docs.columns, "score"], "doc_id", "text", "score")


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``rest`` of ``docs`` with ``score``."""
    known = (labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < int(share * 2**40))
    texts = docs.select("doc_id", "text").where("text is not null")
    sample = written(texts.join(F.broadcast(known), "doc_id").select("text", "toxic"), "labelled")
    terms = learn_terms(sample)
    if not terms:
        toxic = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.withColumn("score", F.lit(float(toxic)))
    rows = written(with_features(sample, terms).drop("text"), "features")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=30).fit(rows)
    margin = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        margin = margin + F.col(name) * float(weight)
    return with_features(docs, terms).withColumn("score", 1 / (1 + F.exp(-margin))).drop(*FEATURES)


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are toxic more likely than not."""
    rows = scored(packed(docs, "doc_id", "text"), labels).where("score < 0.5")
    return unpacked(rows, docs.columns, "doc_id", "text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
