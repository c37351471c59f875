"""Group the spelling variants of a corpus's words, found over a reduced alphabet.

Every letter becomes one of ``SYMBOLS`` symbols. Around each reduced word lie the words one edit
away, few because the alphabet is small, and those that the reduced vocabulary holds point to
candidates, which are then compared letter by letter. An edit touches one half of a word only, so
the other half keeps its letters: words that merely look alike after reduction rarely meet, however
large the vocabulary grows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.common import read_table, written

#: Symbols of the reduced alphabet, and the one that each letter becomes.
SYMBOLS = 4
REDUCED = {c: str(zlib.crc32(chr(c).encode("utf-8")) % SYMBOLS) for c in [*range(0x61, 0x7B), *range(0xC0, 0x100)]}
RUNS = re.compile("[A-Za-zÀ-ÿ]+")
#: Longer words meet by an exact half alone, which is selective enough and keeps their keys few.
LONG = 64
#: Distinct words that a task counts before it passes them on.
HELD = 500_000


def damaged(doc_id: int | None, run: str, every: int) -> str:
    """``run`` without one letter if the checksum of it and its document falls on ``every``."""
    mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    at = mark % len(run)
    return run if mark % every else run[:at] + run[at + 1:]


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2, damage_every: int = 0) -> DataFrame:
    """``word`` and ``n``: runs of letters in all texts, with A-Z lower-cased, and how often each occurs.

    Words of fewer than ``shortest`` letters or ``least`` occurrences are left out. ``damage_every``
    plants misspellings: about one in so many pairs of document and word loses a letter.
    """
    def count(batches):
        counts = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                lowered = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                for run, n in Counter(RUNS.findall(lowered)).items():
                    word = damaged(doc_id, run, damage_every) if damage_every else run
                    if len(word) >= shortest:
                        counts[word] += n
                if len(counts) > HELD:
                    yield counted(counts)
                    counts = Counter()
        yield counted(counts)

    def counted(counts):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def own_keys(word: str) -> Iterator[str]:
    """The word with its second half reduced, and with its first half reduced."""
    half = len(word) // 2
    if len(word) > LONG:
        yield f"{len(word)} {word[:half]}"
        yield f"{len(word)}  {word[half:]}"
        return
    symbols = word.translate(REDUCED)
    yield word[:half] + symbols[half:]
    yield symbols[:half] + word[half:]


def edited_keys(word: str) -> Iterator[str]:
    """The keys of words one edit away: with a letter less, or a symbol replaced by a higher one.

    A letter more, or a lower symbol, is the same pair seen from its other word. Words that differ
    by letters of one symbol share a key of their own.
    """
    size = len(word)
    half = (size - 1) // 2
    if size > LONG + 1:
        yield f"{size - 1} {word[:half]}"
        yield f"{size - 1}  {word[half + 1:]}"
        return
    symbols = word.translate(REDUCED)
    for i in range(size):
        if i + 1 < size and word[i] == word[i + 1]:
            continue  # a letter less in a run of equal ones gives the same word anywhere in the run
        if i < half:
            yield symbols[:i] + symbols[i + 1:half + 1] + word[half + 1:]
        else:
            yield word[:half] + symbols[half:i] + symbols[i + 1:]
    half = size // 2
    for i in range(size if size <= LONG else 0):
        for symbol in range(int(symbols[i]) + 1, SYMBOLS):
            if i < half:
                yield f"{symbols[:i]}{symbol}{symbols[i + 1:half]}{word[half:]}"
            else:
                yield f"{word[:half]}{symbols[half:i]}{symbol}{symbols[i + 1:]}"


def keyed(words: DataFrame, keys) -> DataFrame:
    """``key``, ``word`` and ``n`` for every key of every word."""
    def run(batches):
        for batch in batches:
            found = [list(keys(word)) for word in batch.column("word").to_pylist()]
            lists = pa.array(found, pa.list_(pa.string()))
            rows = batch.take(lists.value_parent_indices())
            yield pa.RecordBatch.from_arrays([lists.flatten(), rows.column("word"), rows.column("n")],
                                             names=["key", "word", "n"])

    return (words.select("word", "n").mapInArrow(run, "key string, word string, n long")
            .select(F.xxhash64("key").alias("key"), "word", "n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for each two words one edit apart, in both directions."""
    own = written(keyed(words, own_keys), "reduced-words")
    theirs = own.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    same = own.join(theirs, "key").where("word < other")
    edited = keyed(words, edited_keys).join(theirs, "key")
    pairs = written(same.unionByName(edited).where(F.levenshtein("word", "other", 1) == 1)
                    .select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other"),
                            F.when(F.col("word") < F.col("other"), F.col("n")).otherwise(F.col("other_n")).alias("n"),
                            F.when(F.col("word") < F.col("other"), F.col("other_n")).otherwise(F.col("n")).alias("other_n"))
                    .distinct(), "near-words")
    return pairs.select("word", "n", "other", "other_n").union(pairs.select("other", "other_n", "word", "n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from each word ends.

    Each round doubles the steps followed. A form is more frequent than its word, so there are no
    circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(roots.join(further, "root", "left"), "roots")
        roots = steps.select("word", F.coalesce("next", "root").alias("root"))
        if steps.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of each of the distinct ``words`` (``word``, ``n``).

    Two words are near if they differ by one letter more, less or replaced. A word's ``form`` is its
    most frequent near word (of equal ones the first by code point) if that occurs at least
    ``times`` as often, else null; ``root`` is the end of the chain of forms, or the word itself.
    ``n_near`` counts near words and ``form_n`` is the frequency of the form. ``times`` is above 1.
    """
    words = written(words.where("word is not null").select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= F.col("n") * times
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    return (found.join(with_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among the words of all documents, after one word in 31 of a document lost a letter."""
    return spelling_variants(word_counts(read_table(spark, data_dir, "documents"), damage_every=31))
