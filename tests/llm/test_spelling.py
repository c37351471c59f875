"""Spelling variants against a comparison of all pairs of words; all texts are made up for the tests."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from millrace.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) != 1:
        return False
    same = next((i for i, letter in enumerate(short) if letter != long[i]), len(short))
    return short[same:] == long[same + 1:]


def expected(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    forms, near = {}, {}
    for a in counts:
        others = [b for b in counts if one_edit(a, b)]
        near[a] = len(others)
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        forms[a] = best if best and counts[best] >= times * counts[a] else None
    out = {}
    for a in counts:
        root = a
        while forms[root]:
            root = forms[root]
        out[a] = (forms[a], root, counts[a], near[a], counts[forms[a]] if forms[a] else None)
    return out


def collected(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    letters = list("abcéÿx")
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice(letters, rng.integers(1, 12)))
        counts[word] = int(rng.integers(1, 3000))
        for _ in range(8):
            i, kind = rng.integers(0, len(word) + 1), rng.integers(0, 3)
            other = word[:i] + (str(rng.choice(letters)) if kind else "") + word[i + (kind != 1):]
            counts.setdefault(other, int(rng.integers(1, 40)))
    counts.pop("", None)
    counts |= {"a" * 50_000: 400, "a" * 49_999: 3, "tie": 1, "tia": 50, "tib": 50}
    long = "".join(rng.choice(letters, 66))
    counts |= {long[:k]: k for k in (63, 64, 65, 66)} | {long[1:]: 900, long[:30] + "z" + long[31:]: 2,
                                                         "z" + long[1:64]: 7, long[:63] + "z": 8}
    rows = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long")
    assert collected(spelling.spelling_variants(rows)) == expected(counts)


def test_a_chain_of_forms_ends_at_its_root(spark):
    chain = {"abcdefg" + "x" * i: 10 ** i for i in range(7)}
    got = collected(spelling.spelling_variants(spark.createDataFrame([*chain.items()], "word string, n long")))
    assert {v[1] for v in got.values()} == {"abcdefgxxxxxx"} and got["abcdefg"][0] == "abcdefgx"


@pytest.mark.parametrize("every", [0, 3])
def test_words_are_counted_over_whole_texts(spark, every):
    texts = [(1, "Letters LETTERS, letters! lÉtters Études×÷ Ānothing"), (1, "letters again and again"),
             (2, None), (3, ""), (None, "letters without number"), (4, "wordless " * 40_000), (5, " \n\t 12345 ")]
    counts = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if every and mark % every == 0:
                run = run[:mark % len(run)] + run[mark % len(run) + 1:]
            if len(run) >= 7:
                counts[run] += 1
    docs = spark.createDataFrame([(*row, 0, "w") for row in texts], "doc_id long, text string, n int, word string")
    got = {r.word: r.n for r in spelling.word_counts(docs.repartition(3), damage_every=every).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 2}


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(empty)).collect() == []
