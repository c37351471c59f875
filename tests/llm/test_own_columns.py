"""Corpus steps give a table's own columns back, whatever their names, and take empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.llm import decontamination, mixing, near_duplicates, toxicity

OWN = ["score", "share", "abuse", "n_words", "n_hit", "hits", "items", "copies", "alike", "planned", "size", "own", "same",
       "rest", "row", "part", "component_id"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, some with an invented abusive word, a benchmark passage or a copy."""
    words = lambda i: " ".join(f"w{(i * 7 + k * k) % 997}" for k in range(40))
    rows = [(i, words(i % 280) + " grumblesnout" * (i % 4 == 0) + " " + passage() * (i % 5 == 0), "ab"[i % 2]) for i in range(300)]
    rows += [(900, None, None), (901, "", "a"), (None, "no id", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.select("*", *(F.concat(F.lit(name), F.coalesce("doc_id", F.lit(-1))).alias(name) for name in OWN))


def passage() -> str:
    return " ".join(f"item{k}" for k in range(13))


def steps(docs):
    labels = docs.select("doc_id", F.coalesce(F.col("text").contains("grumblesnout"), F.lit(False)).cast("int").alias("toxic"))
    bench = docs.sparkSession.createDataFrame([("q", passage())], "item_id string, text string")
    return {"toxic": lambda d: toxicity.remove_toxic(d, labels), "copies": near_duplicates.keep_one_of_each,
            "benchmark": lambda d: decontamination.remove_contaminated(d, bench), "mix": mixing.mix,
            "cut": lambda d: decontamination.cut_passages(d, bench)}


@pytest.mark.parametrize("name", ["toxic", "copies", "benchmark", "mix", "cut"])
def test_own_columns_come_back_unchanged(docs, name):
    step = steps(docs)[name]
    found = step(docs)
    assert found.columns == docs.columns and found.dtypes == docs.dtypes
    rows = found.collect()
    assert 100 < len(rows) <= 2 * docs.count()
    for row in rows:
        number = -1 if row.doc_id is None else row.doc_id
        assert all(row[own] == f"{own}{number}" for own in OWN)
    assert step(docs.limit(0)).collect() == []


def test_passages_are_cut_and_the_rest_stays_as_written(spark):
    text = "Before,  the " + passage().upper().replace(" ", " -- ") + "; after \u00e9!"
    rows = [(1, text), (2, "nothing here"), (3, None), (4, passage())]
    bench = spark.createDataFrame([("q", passage())], "item_id string, text string")
    got = decontamination.cut_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert {r.doc_id: r.text for r in got.collect()} == {1: "Before,  the ; after \u00e9!", 2: "nothing here", 3: None, 4: ""}
