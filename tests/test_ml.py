"""Failure model: training matrix, split, training laws, scoring and heuristic metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from millrace.operators import ml as M
from millrace.plans import ml as MP
from oracle import assert_same

CASES = [
    (MP.confusion_matrix, MP.CONFUSION_MATRIX_SQL),
    (MP.classification_metrics, MP.CLASSIFICATION_METRICS_SQL),
    (MP.classification_report, MP.CLASSIFICATION_REPORT_SQL),
    (MP.roc_auc, MP.ROC_AUC_SQL),
    (MP.class_balance, MP.CLASS_BALANCE_SQL),
    (MP.heuristic_risk_advice, MP.HEURISTIC_RISK_ADVICE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d)


def test_training_matrix_shape(spark, small_dir):
    rows = MP.training_dataset(spark, small_dir).collect()
    assert rows
    names = rows[0].feature_names
    assert names[:9] == M.NUMERIC_INPUTS and len(set(names)) == len(names)
    for r in rows:
        assert len(r.features) == len(names) and r.label in (0, 1)
        assert all(v is not None and not math.isnan(v) for v in r.features)


def test_split_keeps_shares_and_is_reproducible(spark, mid_dir):
    a = MP.stratified_split(spark, mid_dir)
    counts = {(r.label, r.side): r["count"] for r in a.groupBy("label", "side").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert abs(counts.get((label, "test"), 0) - round(0.2 * n)) <= 1
    again = MP.stratified_split(spark.newSession(), mid_dir)
    assert sorted(a.collect()) == sorted(again.repartition(3).collect())


def test_model_laws(spark, mid_dir, tmp_path):
    registry = MP.RunRegistry(spark, str(tmp_path / "runs"))
    run, scored = MP.train_run(spark, mid_dir, registry)
    rows = scored.collect()
    probs = [r.probability for r in rows]
    assert all(0.0 <= p <= 1.0 for p in probs)
    if len({r.label for r in rows}) == 2:
        assert len(set(probs)) > 1
    model, vocab = registry.load(run)
    again = {r.equipment_id: r.probability
             for r in M.score(model, MP.M.stratified_split(MP.training_dataset(spark, mid_dir))
                              .filter(F.col("side") == "test"), ["equipment_id", "label"]).collect()}
    assert all(math.isclose(again[r.equipment_id], r.probability) for r in rows)
    imp = MP.feature_importance(spark, mid_dir, registry_root=str(tmp_path / "runs")).collect()
    assert len(imp) <= 10 and len({r.feature for r in imp}) == len(imp)
    assert all(r.importance >= 0 for r in imp)
    assert [r.importance for r in imp] == sorted((r.importance for r in imp), reverse=True)


def test_scoring_uses_model_then_falls_back(spark, small_dir, tmp_path):
    scored = MP.failure_risk_scoring(spark, small_dir, registry_root=str(tmp_path / "runs"),
                                     store_root=str(tmp_path / "store")).collect()
    assert scored and {r.score_source for r in scored} == {"model"}
    for r in scored:
        p = r.failure_probability
        assert 0.0 <= p <= 1.0
        expected = ("URGENT" if p >= 0.7005 else None)
        if expected:
            assert r.recommendation.startswith("URGENT")
    empty = MP.RunRegistry(spark, str(tmp_path / "none"))
    from millrace.plans import features as FP
    store = FP.OnlineStore(spark, str(tmp_path / "store")).read()
    fallback = MP.score_online(spark, store, FP.READ_TIME, empty).collect()
    assert {r.score_source for r in fallback} == {"heuristic"}
