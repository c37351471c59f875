"""Offline (point-in-time) and online (latest-value, expiring) feature stores.

The offline store is Parquet partitioned by ``feature_date``; a point-in-time read prunes to
``feature_date <= as_of`` before any file is opened and keeps the newest row per equipment with
``max_by`` (combined map-side, so no entity's history gathers in one task).

The online store is a table ``(key, value, expires_at)`` with one JSON value per entity. It is
changed only by writing a new version: a merge is a full outer join on ``key`` that prefers the
new publication, so keys absent from a publication stay until they expire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_PREFIX = "equipment:"
SOURCE_TAG = "batch_features"
# Features served by point-in-time reads when no names are given, in this order.
DEFAULT_FEATURES = [
    "equipment_type", "age_category", "equipment_age_days", "days_since_maintenance",
    "maintenance_count_30d", "failure_count_90d", "avg_downtime_hours_90d",
    "total_repair_cost_90d", "avg_severity_score_90d", "equipment_type_risk_score", "risk_tier",
]
# Snapshot columns published online (every feature except the model name).
ONLINE_FEATURES = [
    "equipment_id", "equipment_type", "location", "manufacturer", "age_category",
    "equipment_age_days", "total_operating_hours", "days_since_maintenance",
    "maintenance_count_30d", "failure_count_90d", "avg_downtime_hours_90d",
    "total_repair_cost_90d", "avg_severity_score_90d", "equipment_type_risk_score", "risk_tier",
    "feature_date", "feature_timestamp",
]
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ssxxx"
STORE_SCHEMA = "key string, value string, expires_at timestamp"


# ---------------------------------------------------------------- offline


def served(store: DataFrame, names: list[str] | None) -> list[str]:
    """The columns that a read of ``names`` gives beside ``equipment_id``."""
    return [n for n in (names or ["feature_date"] + DEFAULT_FEATURES) if n in store.columns and n != "equipment_id"]


def valid_at(history: DataFrame, as_of: str, ids: list[str] | None = None,
             names: list[str] | None = None) -> DataFrame:
    """Like ``features_as_of``, from validity periods: one filter, and no grouping of an equipment's past."""
    day = F.lit(as_of).cast("date")
    rows = history.where((F.col("feature_date") <= day) & (F.col("valid_until") > day))
    if ids:
        rows = rows.where(F.col("equipment_id").isin(ids))
    return rows.select("equipment_id", *served(history, names))


def features_as_of(store: DataFrame, as_of: str, ids: DataFrame | None = None,
                   names: list[str] | None = None) -> DataFrame:
    """Newest snapshot per equipment on or before ``as_of``; no staleness limit.

    ``ids`` (a frame with ``equipment_id``) restricts the entities; ``None`` means all.
    Unknown names are ignored and ``equipment_id`` always comes first.
    """
    wanted = served(store, names)
    rows = store.filter(F.col("feature_date") <= F.lit(as_of).cast("date"))
    if ids is not None:
        rows = rows.join(ids.select("equipment_id").distinct(), "equipment_id", "left_semi")
    latest = rows.groupBy("equipment_id").agg(
        F.max_by(F.struct(*wanted), F.col("feature_date")).alias("_f"))
    return latest.select("equipment_id", *[F.col(f"_f.{n}").alias(n) for n in wanted])


def feature_dates(store: DataFrame) -> DataFrame:
    return store.select("feature_date").distinct().orderBy("feature_date")


def feature_store_stats(store: DataFrame) -> DataFrame:
    """Rows, distinct entities and dates, first and last date (zeros and nulls when empty)."""
    return store.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("equipment_id").alias("unique_equipment"),
        F.count_distinct("feature_date").alias("unique_dates"),
        F.min("feature_date").alias("earliest_date"),
        F.max("feature_date").alias("latest_date"))


# ---------------------------------------------------------------- online


def publication_value(now: Column) -> Column:
    """The JSON value published for one feature row at ``now``."""
    payload = F.struct(*[F.col(c) for c in ONLINE_FEATURES],
                       F.date_format(now, ISO_INSTANT).alias("_updated_at"),
                       F.lit(SOURCE_TAG).alias("_source"))
    return F.to_json(payload, {"ignoreNullFields": "false", "timestampFormat": ISO_INSTANT,
                               "dateFormat": "yyyy-MM-dd"})


def publication(features: DataFrame, now: Column, ttl_seconds: int) -> DataFrame:
    """One expiring JSON value per equipment from a feature snapshot."""
    return features.select(
        F.concat(F.lit(KEY_PREFIX), F.col("equipment_id")).alias("key"),
        publication_value(now).alias("value"),
        (now + F.make_dt_interval(secs=F.lit(ttl_seconds))).alias("expires_at"))


def merge(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by key: a key in ``updates`` takes its new value; other keys stay unchanged."""
    s = store.select(F.col("key").alias("s_key"), F.col("value").alias("s_value"),
                     F.col("expires_at").alias("s_exp"), F.lit(True).alias("_s"))
    u = updates.select(F.col("key").alias("u_key"), F.col("value").alias("u_value"),
                       F.col("expires_at").alias("u_exp"), F.lit(True).alias("_u"))
    j = s.join(u, F.col("s_key") == F.col("u_key"), "full_outer")
    new = F.col("_u").isNotNull()
    return j.select(F.when(new, F.col("u_key")).otherwise(F.col("s_key")).alias("key"),
                    F.when(new, F.col("u_value")).otherwise(F.col("s_value")).alias("value"),
                    F.when(new, F.col("u_exp")).otherwise(F.col("s_exp")).alias("expires_at"))


def live(store: DataFrame, now: Column) -> DataFrame:
    return store.filter(F.col("expires_at") > now)


LOOKUP_SCHEMA = ("equipment_id string, equipment_type string, failure_count_90d bigint, "
                 "days_since_maintenance int, equipment_age_days int, risk_tier string")


def lookup(store: DataFrame, ids: DataFrame, now: Column, schema: str = LOOKUP_SCHEMA) -> DataFrame:
    """Live values for the requested ids (misses left out), read back from the JSON."""
    wanted = ids.select(F.concat(F.lit(KEY_PREFIX), F.col("equipment_id")).alias("key")).distinct()
    hits = live(store, now).join(wanted, "key", "left_semi")
    parsed = hits.select(F.from_json("value", schema).alias("v"))
    return parsed.select("v.*")


def entities(store: DataFrame, now: Column) -> DataFrame:
    keys = live(store, now).filter(F.col("key").startswith(KEY_PREFIX))
    return (keys.select(F.expr(f"substring(key, {len(KEY_PREFIX) + 1})").alias("equipment_id"))
            .orderBy("equipment_id"))


def stats(store: DataFrame, now: Column) -> DataFrame:
    keys = live(store, now).filter(F.col("key").startswith(KEY_PREFIX))
    return keys.agg(F.count(F.lit(1)).alias("total_entities"),
                    F.max(F.size(F.json_object_keys("value"))).cast("int").alias("fields_per_entity"))


def purge(store: DataFrame, prefix: str) -> DataFrame:
    """The store without any key under ``prefix`` (expired or not)."""
    return store.filter(~F.col("key").startswith(prefix))
