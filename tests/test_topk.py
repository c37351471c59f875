"""Exact top-k of distinct rows against a brute-force ordering."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.operators.warehouse import top_distinct


def test_top_distinct_matches_brute_force(spark):
    # Made-up rows for the test: heavy repeats at the top of the order.
    rows = [(t, s) for t in range(50) for s in ("a", "b")]
    rows += [(49, "a")] * 30 + [(48, "b")] * 30 + [(47, "a")] * 5
    df = spark.createDataFrame(rows, "t int, s string").repartition(5)
    for step in (F.col("t"), F.col("t") - F.col("t") % 7):
        for n in (1, 3, 10, 100, 500):
            got = [tuple(r) for r in top_distinct(df, n, "t", step, [F.asc("s")]).collect()]
            want = sorted(set(rows), key=lambda r: (-r[0], r[1]))[:n]
            assert got == want


def test_top_distinct_puts_rows_without_a_value_last(spark):
    df = spark.createDataFrame([(None, "a"), (2, "b"), (2, "b"), (None, "a"), (1, "c")], "t int, s string")
    got = [tuple(r) for r in top_distinct(df, 5, "t", F.col("t"), [F.asc("s")]).collect()]
    assert got == [(2, "b"), (1, "c"), (None, "a")]
