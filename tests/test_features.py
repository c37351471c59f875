"""Offline and online feature stores: SQL statements, round trips and versioned merges."""

from __future__ import annotations

import json

import pytest

from millrace.plans import features as FP
from oracle import assert_same

CASES = [
    (FP.features_as_of, FP.FEATURES_AS_OF_SQL, False),
    (FP.feature_dates, FP.FEATURE_DATES_SQL, True),
    (FP.feature_store_stats, FP.FEATURE_STORE_STATS_SQL, True),
    (FP.feature_freshness_check, FP.FEATURE_FRESHNESS_CHECK_SQL, False),
    (FP.online_entities, FP.ONLINE_ENTITIES_SQL, True),
    (FP.online_stats, FP.ONLINE_STATS_SQL, True),
    (FP.online_lookup, FP.ONLINE_LOOKUP_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, ordered):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d, ordered)


def test_published_values_round_trip(spark, small_dir):
    rows = FP.online_feature_materialize(spark, small_dir).collect()
    assert rows
    for r in rows:
        value = json.loads(r.value)
        assert r.key == "equipment:" + value["equipment_id"]
        assert len(value) == 19 and value["_source"] == "batch_features"
        assert isinstance(value["failure_count_90d"], int)
        assert isinstance(value["total_repair_cost_90d"], (int, float))


def test_purge_keeps_other_prefixes(spark, small_dir):
    keys = [r.key for r in FP.online_purge(spark, small_dir).collect()]
    assert keys == ["other:1"]


def test_merge_keeps_unpublished_keys(spark, small_dir, tmp_path):
    store = FP.OnlineStore(spark, str(tmp_path / "store"))
    # A made-up entry for the test, absent from every publication.
    seed = spark.createDataFrame([("equipment:GONE", "{}")], "key string, value string") \
        .selectExpr("key", "value", "timestamp'2026-12-01 00:00:00' AS expires_at")
    store.write(seed)
    from millrace.plans import equipment as EP
    after = FP.materialize(store, EP.snapshot_at(spark, small_dir), FP.PUBLISH_TIME, FP.TTL)
    keys = {r.key for r in after.collect()}
    assert "equipment:GONE" in keys and len(store.versions()) == 2


def test_replay_resumes_without_reapplying(spark, small_dir, tmp_path):
    store = FP.OnlineStore(spark, str(tmp_path / "replay"))
    assert FP.replay(spark, small_dir, store, "2026-09-28", "2026-09-29") == ["2026-09-28", "2026-09-29"]
    assert FP.replay(spark, small_dir, store, "2026-09-28", "2026-10-01") == ["2026-09-30", "2026-10-01"]
    last = {json.loads(r.value)["feature_date"] for r in store.read().collect()}
    assert "2026-10-01" in last


def test_replay_in_one_plan_equals_sequential_merges(spark, small_dir, tmp_path):
    from millrace.functions.numeric import ts_utc
    from millrace.operators import equipment as E
    from millrace.operators import feature_store as S
    from millrace.plans import equipment as EP
    days = ["2026-09-20", "2026-09-21", "2026-09-22"]
    seq = FP.OnlineStore(spark, str(tmp_path / "seq"))
    for day in days:
        snap = EP.features_for(spark, small_dir, E.as_of_list(spark, [day]))
        seq.write(S.merge(seq.read(), S.publication(snap, ts_utc(f"{day} 05:00:00"), FP.DAILY_TTL)),
                  tag=day)
    one = FP.OnlineStore(spark, str(tmp_path / "one"))
    FP.replay(spark, small_dir, one, days[0], days[-1])
    assert one.versions() == seq.versions()
    for v in seq.versions():
        a = spark.read.parquet(f"{seq.root}/v={v}").select("key", "value", "expires_at").collect()
        b = spark.read.parquet(f"{one.root}/v={v}").select("key", "value", "expires_at").collect()
        assert sorted(map(tuple, a)) == sorted(map(tuple, b))
