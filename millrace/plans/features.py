"""Feature-store queries: point-in-time reads of the offline store and the online store.

The offline store holds the equipment snapshots of several dates. The online store is kept as
numbered versions ``v=NNNNN`` under one folder; a merge reads the newest version and writes the
next, so readers never see a half-written store and a stopped job resumes from the last
complete version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.numeric import ts_utc
from millrace.operators import checks as C
from millrace.operators import equipment as E
from millrace.operators import feature_store as S
from millrace.plans import equipment as EP
from millrace.session import scratch_path, shared_path
from millrace.sources import lake
from millrace.sources.tables import read_table

STORE_DATES = ["2026-08-02", "2026-09-01", "2026-10-01"]
QUERY_DATE = "2026-09-20"
PUBLISH_TIME = "2026-10-01 05:00:00"
READ_TIME = "2026-10-01 06:00:00"
TTL = 86400
DAILY_TTL = 172800
REPLAY_FIRST = "2026-09-02"
REPLAY_LAST = "2026-10-01"
# Days that a replay applies in one job.
DAYS_AT_ONCE = 10


def build_offline_store(spark: SparkSession, data_dir: str, path: str,
                        dates: list[str] = STORE_DATES) -> DataFrame:
    """Write the snapshots of ``dates`` the store lacks (one plan for all) and open the store."""
    done = set(lake.partition_values(spark, path, "feature_date"))
    todo = [d for d in dates if d not in done]
    if todo:
        EP.write_snapshots(EP.features_for(spark, data_dir, E.as_of_list(spark, todo)), path)
    return EP.read_store(spark, path).filter(
        F.col("feature_date").isin(*[F.lit(d).cast("date") for d in dates]))


class FeatureHistory:
    """Features with the period in which they were an equipment's newest, from dated snapshots.

    ``closed/valid_until=DATE`` holds the rows replaced on that date, ``open/as_of=DATE`` those not
    replaced by then. A day's new snapshot reads and writes only open rows. It counts once its open
    folder is marked as written, so a stopped run changes nothing and can be repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def newest(self) -> str | None:
        days = lake.committed_values(self.spark, f"{self.root}/open", "as_of")
        return days[-1] if days else None

    def add(self, snapshot: DataFrame, day: str) -> None:
        """Take in the ``snapshot`` of ``day``, which must be later than those before."""
        newest = self.newest()
        if newest and day <= newest:
            raise ValueError(f"the history already reaches {newest}, so {day} cannot be added")
        before = self.spark.read.parquet(f"{self.root}/open/as_of={newest}") if newest else snapshot.limit(0)
        ids = snapshot.select("equipment_id")
        lake.write_table(before.join(ids, "equipment_id", "left_semi").select(*snapshot.columns),
                         f"{self.root}/closed/valid_until={day}")
        lake.write_table(snapshot.unionByName(before.join(ids, "equipment_id", "left_anti")),
                         f"{self.root}/open/as_of={day}")
        lake.commit(self.spark, f"{self.root}/open/as_of={day}")

    def read(self) -> DataFrame:
        """One row per equipment and snapshot, valid from ``feature_date`` until before ``valid_until``."""
        newest = self.newest()
        still = self.spark.read.parquet(f"{self.root}/open/as_of={newest}")
        schema = T.StructType([*still.schema, T.StructField("valid_until", T.DateType())])
        closed = self.spark.read.schema(schema).parquet(f"{self.root}/closed")
        return (closed.where(F.col("valid_until") <= F.lit(newest).cast("date"))
                .unionByName(still.withColumn("valid_until", F.lit("9999-12-31").cast("date"))))


def feature_input(spark: SparkSession, data_dir: str) -> str:
    """The version of the tables that equipment features are computed from."""
    return lake.input_version(spark, data_dir, ["equipment", "maintenance_history", "failure_history"])


def store_path(spark: SparkSession, data_dir: str) -> str:
    """The offline store of ``data_dir``, shared by the queries of one session."""
    return f"{shared_path(spark, 'features', feature_input(spark, data_dir))}/offline"


def _store(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    return build_offline_store(spark, data_dir, path or store_path(spark, data_dir))


def features_as_of(spark, data_dir, as_of: str = QUERY_DATE, ids: list[str] | None = None,
                   names: list[str] | None = None, store: str | None = None):
    """Each equipment's newest features on or before ``as_of``, read from the history of the store."""
    path = store or store_path(spark, data_dir)
    snapshots = build_offline_store(spark, data_dir, path)
    history = FeatureHistory(spark, f"{path}-history")
    newest = history.newest() or ""
    for day in (d for d in STORE_DATES if d > newest):
        history.add(snapshots.where(F.col("feature_date") == F.lit(day).cast("date")), day)
    return S.valid_at(history.read(), as_of, ids, names)


def feature_dates(spark, data_dir, store: str | None = None):
    return S.feature_dates(_store(spark, data_dir, store))


def feature_store_stats(spark, data_dir, store: str | None = None):
    return S.feature_store_stats(_store(spark, data_dir, store))


def feature_freshness_check(spark, data_dir, today: str = "2026-10-01", store: str | None = None):
    return C.check_feature_freshness(_store(spark, data_dir, store), today)


# ---------------------------------------------------------------- online store


class OnlineStore:
    """Versioned ``(key, value, expires_at)`` table under ``root``.

    Each version folder is ``v=NNNNN``; an optional ``tag`` names what the version applied (for
    example a publication date), so a replay can tell which days are done. Within a version, keys are
    dealt to ``buckets`` folders by their hash, so that a lookup opens only the folders of its keys.
    The number of buckets must stay the same as long as the store lives.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root, buckets

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def versions(self) -> list[str]:
        return lake.committed_values(self.spark, self.root, "v")

    def read(self, keys: list[str] | None = None) -> DataFrame:
        """The newest version, or of it only the entries of ``keys``."""
        versions = self.versions()
        if not versions or keys == []:
            return self.spark.createDataFrame([], S.STORE_SCHEMA)
        rows = self.spark.read.schema(f"{S.STORE_SCHEMA}, bucket int").parquet(f"{self.root}/v={versions[-1]}")
        if keys is not None:
            rows = rows.where(F.col("bucket").isin(*[self.bucket(F.lit(k)) for k in keys]) & F.col("key").isin(*keys))
        return rows.drop("bucket")

    def applied_tags(self) -> set[str]:
        return {v.split("_", 1)[1] for v in self.versions() if "_" in v}

    def next_number(self) -> int:
        versions = lake.partition_values(self.spark, self.root, "v")
        return int(versions[-1].split("_")[0]) + 1 if versions else 1

    def write(self, df: DataFrame, tag: str | None = None) -> None:
        path = f"{self.root}/v={self.next_number():05d}" + (f"_{tag}" if tag else "")
        rows = df.withColumn("bucket", self.bucket(F.col("key")))
        rows.hint("rebalance", "bucket").write.mode("error").partitionBy("bucket").parquet(path)
        lake.commit(self.spark, path)


def materialize(store: OnlineStore, features: DataFrame, now: str, ttl: int,
                tag: str | None = None) -> DataFrame:
    """Merge one publication of ``features`` into the store as a new version."""
    updates = S.publication(features, ts_utc(now), ttl)
    store.write(S.merge(store.read(), updates), tag)
    return store.read()


def published_store(spark: SparkSession, data_dir: str, root: str | None) -> OnlineStore:
    """The online store after the default publication of ``data_dir``'s features.

    Without ``root`` the store is shared by the queries of one session and published once.
    """
    store = OnlineStore(spark, root or f"{shared_path(spark, 'online', feature_input(spark, data_dir))}/store")
    if root is not None or not store.versions():
        materialize(store, EP.snapshot_at(spark, data_dir), PUBLISH_TIME, TTL)
    return store


def online_feature_materialize(spark, data_dir, root: str | None = None):
    return published_store(spark, data_dir, root).read()


def daily_feature_release(spark, data_dir, as_of: str = EP.AS_OF, root: str | None = None, strict: bool = False):
    """Build the day's features and publish them to the online store only if no check fails.

    Returns the checks that each equipment fails. ``strict`` fails the run if the day is held back.
    """
    run = root or scratch_path(spark, "release")
    equipment = read_table(spark, data_dir, "equipment")
    features = EP.snapshot_at(spark, data_dir, as_of).persist()
    try:
        suite = C.feature_suite(features, E.equipment_staging(equipment, as_of), EP.timeline(spark, data_dir),
                                equipment, as_of, EP.EQUIPMENT_TYPES)
        checked = C.failed_feature_checks(equipment, suite, without=("features.freshness",))
        released = checked.filter(F.size("failed_checks") > 0).isEmpty()
        if released:
            materialize(OnlineStore(spark, f"{run}/store"), features, PUBLISH_TIME, TTL)
        elif strict:
            raise ValueError(f"features of {as_of} fail checks and are not published")
    finally:
        features.unpersist()
    return checked.withColumn("released", F.lit(released))


def online_lookup(spark, data_dir, ids: list[str] | None = None, now: str = READ_TIME,
                  root: str | None = None):
    store = published_store(spark, data_dir, root)
    keys = None if ids is None else [S.KEY_PREFIX + i for i in ids]
    if ids is None:
        id_frame = (read_table(spark, data_dir, "equipment").select("equipment_id")
                    .unionByName(spark.createDataFrame([("EQ-NOPE",)], "equipment_id string")))
    else:
        id_frame = spark.createDataFrame([(i,) for i in ids], "equipment_id string")
    return S.lookup(store.read(keys), id_frame, ts_utc(now))


def online_entities(spark, data_dir, now: str = READ_TIME, root: str | None = None):
    return S.entities(published_store(spark, data_dir, root).read(), ts_utc(now))


def online_stats(spark, data_dir, now: str = READ_TIME, root: str | None = None):
    return S.stats(published_store(spark, data_dir, root).read(), ts_utc(now))


def online_purge(spark, data_dir, prefix: str = S.KEY_PREFIX, root: str | None = None):
    """Add one foreign entry, then delete every key under ``prefix`` as a new version."""
    store = published_store(spark, data_dir, root or f"{scratch_path(spark, 'online')}/store")
    other = spark.createDataFrame([("other:1", "{}")], "key string, value string").select(
        "key", "value", ts_utc("2026-10-02 00:00:00").alias("expires_at"))
    store.write(S.merge(store.read(), other))
    store.write(S.purge(store.read(), prefix))
    return store.read()


def replay(spark: SparkSession, data_dir: str, store: OnlineStore, first: str, last: str,
           ttl: int = DAILY_TTL, publish_hour: str = "05:00:00") -> list[str]:
    """Apply each day's publication in date order, one store version per day.

    Sequential upserts have a closed form: after day ``d`` a key holds its latest publication
    on or before ``d`` (or its value in the store the replay started from). So the versions of
    ``DAYS_AT_ONCE`` pending days come from one plan each. Days already applied (named by their
    version tags) are skipped, so a stopped replay resumes at the next unapplied date and repeats
    that many days at most. Returns the dates applied by this call.
    """
    wanted = [r[0].isoformat() for r in E.as_of_dates(spark, first, last).collect()]
    done = store.applied_tags()
    todo = [d for d in wanted if d not in done]
    for low in range(0, len(todo), DAYS_AT_ONCE):
        apply_days(spark, data_dir, store, todo[low:low + DAYS_AT_ONCE], ttl, publish_hour)
    return todo


def apply_days(spark: SparkSession, data_dir: str, store: OnlineStore, todo: list[str], ttl: int,
               publish_hour: str) -> None:
    """Write one store version for each of the days ``todo``.

    The publications of all days come from one feature plan, and each is paired with the versions
    before its key's next one.
    """
    start = store.next_number()
    names = spark.createDataFrame(
        [(d, f"{start + i:05d}_{d}") for i, d in enumerate(todo)], "day string, v string") \
        .select(F.col("day").cast("date").alias("day"), "v")

    daily = EP.features_for(spark, data_dir, E.as_of_list(spark, todo))
    now = F.to_utc_timestamp(F.concat(F.col("feature_date").cast("string"),
                                      F.lit(" " + publish_hour)), "UTC")
    pubs = daily.select("*", now.alias("_now")).select(
        F.concat(F.lit(S.KEY_PREFIX), F.col("equipment_id")).alias("key"),
        S.publication_value(F.col("_now")).alias("value"),
        (F.col("_now") + F.make_dt_interval(secs=F.lit(ttl))).alias("expires_at"),
        F.col("feature_date").alias("pub_day"))
    base = store.read().select("key", "value", "expires_at",
                               F.lit("0001-01-01").cast("date").alias("pub_day"))
    every = base.unionByName(pubs)
    following = F.lead("pub_day").over(Window.partitionBy("key").orderBy("pub_day"))
    out = (every.withColumn("until", F.coalesce(following, F.lit("9999-12-31").cast("date")))
           .join(F.broadcast(names), (F.col("pub_day") <= F.col("day")) & (F.col("day") < F.col("until")))
           .select("key", "value", "expires_at", "v", store.bucket(F.col("key")).alias("bucket")))
    lake.write_partitions(out, store.root, ["v", "bucket"], sort_within=["key"])
    for i, day in enumerate(todo):
        lake.commit(store.spark, f"{store.root}/v={start + i:05d}_{day}")


def online_store_replay(spark, data_dir, root: str | None = None):
    store = OnlineStore(spark, root or f"{scratch_path(spark, 'online')}/replay")
    replay(spark, data_dir, store, REPLAY_FIRST, REPLAY_LAST)
    return S.live(store.read(), ts_utc(READ_TIME))


# ---------------------------------------------------------------- the same results in SQL

STORE_DATES_SQL = ("SELECT CAST(x AS DATE) AS a FROM (VALUES ('2026-08-02'), ('2026-09-01'), "
                    "('2026-10-01')) v(x)")

FEATURES_AS_OF_SQL = EP.features_sql(STORE_DATES_SQL, """
SELECT equipment_id, feature_date, equipment_type, age_category, equipment_age_days,
       days_since_maintenance, maintenance_count_30d, failure_count_90d, avg_downtime_hours_90d,
       total_repair_cost_90d, avg_severity_score_90d, equipment_type_risk_score, risk_tier
FROM feats WHERE feature_date <= DATE '2026-09-20'
QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY feature_date DESC) = 1""")

FEATURE_DATES_SQL = EP.features_sql(
    STORE_DATES_SQL, "SELECT DISTINCT feature_date FROM feats ORDER BY feature_date")

FEATURE_STORE_STATS_SQL = EP.features_sql(STORE_DATES_SQL, """
SELECT count(*) AS total_rows, count(DISTINCT equipment_id) AS unique_equipment,
       count(DISTINCT feature_date) AS unique_dates, min(feature_date) AS earliest_date,
       max(feature_date) AS latest_date FROM feats""")

FEATURE_FRESHNESS_CHECK_SQL = EP.features_sql(STORE_DATES_SQL, """
SELECT equipment_id, feature_date FROM feats WHERE feature_date <> DATE '2026-10-01'""")

ONLINE_ENTITIES_SQL = EP.features_sql(
    EP.SNAPSHOT_DATES_SQL, "SELECT equipment_id FROM feats ORDER BY equipment_id")

ONLINE_STATS_SQL = EP.features_sql(EP.SNAPSHOT_DATES_SQL, """
SELECT count(*) AS total_entities, CASE WHEN count(*) > 0 THEN 19 END::INTEGER AS fields_per_entity
FROM feats""")

ONLINE_LOOKUP_SQL = EP.features_sql(EP.SNAPSHOT_DATES_SQL, """
SELECT equipment_id, equipment_type, failure_count_90d, days_since_maintenance,
       equipment_age_days, risk_tier
FROM feats WHERE equipment_id IN (SELECT equipment_id FROM equipment)""")
