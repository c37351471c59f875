"""Equipment queries: master-data load, staging, service timeline, features and assertions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import avg_half_up, ts_utc
from millrace.operators import checks as C
from millrace.operators import equipment as E
from millrace.session import scratch_path
from millrace.sources import lake
from millrace.sources.tables import first_column, read_table

AS_OF = "2026-10-01"
RUN_TS = "2026-10-01 04:00:00"
BACKFILL_FIRST = "2026-09-01"
STORE_DATES = ["2026-08-02", "2026-09-01", "2026-10-01"]
CHILD_TABLES = ["sensors", "maintenance_history", "failure_history"]
# The four known equipment types.
EQUIPMENT_TYPES = ["Centrifugal Pump", "Air Compressor", "Electric Motor", "HVAC System"]


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.maintenance_timeline(read_table(spark, data_dir, "maintenance_history"),
                                  read_table(spark, data_dir, "failure_history"))


def features_for(spark: SparkSession, data_dir: str, dates: DataFrame,
                 run_ts: str = RUN_TS) -> DataFrame:
    return E.equipment_features(read_table(spark, data_dir, "equipment"),
                                timeline(spark, data_dir), dates, ts_utc(run_ts))


def snapshot_at(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The feature rows of one as-of date, computed in-plan (not stored)."""
    return features_for(spark, data_dir, E.as_of_list(spark, [as_of]))


# ---------------------------------------------------------------- staging and timeline


def equipment_staging(spark, data_dir, as_of: str = AS_OF):
    return E.equipment_staging(read_table(spark, data_dir, "equipment"), as_of)


def maintenance_timeline(spark, data_dir):
    return timeline(spark, data_dir)


def maintenance_stats(spark, data_dir, as_of: str = AS_OF):
    return E.maintenance_stats(timeline(spark, data_dir), as_of)


def equipment_type_risk(spark, data_dir, as_of: str = AS_OF):
    return E.equipment_type_risk(read_table(spark, data_dir, "equipment"),
                                 timeline(spark, data_dir), as_of)


def foreign_key_orphans(spark, data_dir):
    children = {t: (read_table(spark, data_dir, t), first_column(t)) for t in CHILD_TABLES}
    return E.foreign_key_orphans(read_table(spark, data_dir, "equipment"), children)


def failure_labels(spark, data_dir):
    return E.failure_labels(snapshot_at(spark, data_dir),
                            read_table(spark, data_dir, "failure_history"))


# ---------------------------------------------------------------- offline store writes


def write_snapshots(features: DataFrame, store: str) -> None:
    """Write feature rows as Snappy Parquet partitions keyed by each row's own feature_date.

    Only the dates present are replaced; other dates in the store stay.
    """
    lake.write_partitions(features, store, "feature_date", sort_within=["equipment_id"])


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*E.FEATURE_COLUMNS)


def equipment_feature_snapshot(spark, data_dir, store: str | None = None):
    """Compute the features as of the date and store them as that date's snapshot."""
    path = store or f"{scratch_path(spark, 'features')}/offline"
    write_snapshots(snapshot_at(spark, data_dir), path)
    return read_store(spark, path).filter(F.col("feature_date") == F.lit(AS_OF).cast("date"))


def backfill(spark: SparkSession, data_dir: str, store: str, first: str, last: str,
             run_ts: str = RUN_TS) -> list[str]:
    """Write the daily snapshots from ``first`` to ``last`` that the store does not hold yet.

    Finished dates are found from the store's partition folders, so a restarted backfill
    resumes at the first missing date and never rewrites a finished one. Returns the dates
    written.
    """
    done = set(lake.partition_values(spark, store, "feature_date"))
    wanted = [r[0].isoformat() for r in E.as_of_dates(spark, first, last).collect()]
    todo = [d for d in wanted if d not in done]
    if todo:
        write_snapshots(features_for(spark, data_dir, E.as_of_list(spark, todo), run_ts), store)
    return todo


def equipment_feature_backfill(spark, data_dir, store: str | None = None):
    path = store or f"{scratch_path(spark, 'features')}/offline"
    backfill(spark, data_dir, path, BACKFILL_FIRST, AS_OF)
    rows = read_store(spark, path).filter(
        F.col("feature_date").between(F.lit(BACKFILL_FIRST).cast("date"), F.lit(AS_OF).cast("date")))
    return rows.select("equipment_id", "feature_date", "equipment_age_days",
                       "days_since_maintenance", "maintenance_count_30d", "failure_count_90d",
                       "avg_downtime_hours_90d", "total_repair_cost_90d",
                       "avg_severity_score_90d", "equipment_type_risk_score", "risk_tier")


# ---------------------------------------------------------------- sample loads


def sensor_events_timeseries_load(spark, data_dir, out: str | None = None):
    """Store the sensor events in day partitions, sorted by sensor and time within files."""
    path = out or f"{scratch_path(spark, 'timeseries')}/sensor_events"
    events = read_table(spark, data_dir, "sensor_events")
    dated = events.withColumn("event_date", F.to_date("timestamp"))
    lake.write_partitions(dated, path, "event_date", sort_within=["sensor_id", "timestamp"])
    return spark.read.parquet(path).select("event_id", "sensor_id", "timestamp", "temperature",
                                           "created_at", "event_date")


def sensor_activity(spark, data_dir, n: int = 5):
    """Event count, mean temperature and last event for the first ``n`` sensors by id."""
    events = read_table(spark, data_dir, "sensor_events")
    return (events.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 avg_half_up("temperature", 2).alias("avg_temp"),
                 F.max("timestamp").alias("last_reading"))
            .orderBy("sensor_id").limit(n))


def load_audit(spark, data_dir):
    """Rows per loaded table and the time range of the sensor events."""
    parts = []
    for t in ["equipment", "sensors", "maintenance_history", "failure_history", "sensor_events"]:
        df = read_table(spark, data_dir, t)
        if t == "sensor_events":
            first, last = F.min("timestamp"), F.max("timestamp")
        else:
            first = last = F.lit(None).cast("timestamp")
        parts.append(df.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            first.alias("first_event"), last.alias("last_event")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def equipment_master_load(spark, data_dir, root: str | None = None):
    """Load equipment, then its child tables, into master tables under ``root``."""
    masters = root or scratch_path(spark, "masters")
    return C.load_masters(spark, {
        "equipment": (read_table(spark, data_dir, "equipment"), "equipment_id", "updated_at"),
        "sensors": (read_table(spark, data_dir, "sensors"), "sensor_id", "created_at"),
        "maintenance_history": (read_table(spark, data_dir, "maintenance_history"),
                                "maintenance_id", "created_at"),
        "failure_history": (read_table(spark, data_dir, "failure_history"), "failure_id",
                            "created_at"),
    }, masters)


# ---------------------------------------------------------------- assertions


def null_check(spark, data_dir, table: str = "maintenance_history",
               column: str = "equipment_id"):
    return C.check_not_null(read_table(spark, data_dir, table), first_column(table), column)


def unique_check(spark, data_dir, table: str = "sensor_events", column: str = "event_id"):
    return C.check_unique(read_table(spark, data_dir, table), column)


def accepted_values_check(spark, data_dir, table: str = "equipment",
                          column: str = "equipment_type", values: list[str] | None = None):
    return C.check_accepted_values(read_table(spark, data_dir, table), first_column(table),
                                   column, values or EQUIPMENT_TYPES)


def expression_check(spark, data_dir, table: str = "maintenance_history",
                     predicate: str = "cost >= 0"):
    return C.check_expression(read_table(spark, data_dir, table), first_column(table),
                              F.expr(predicate))


def feature_completeness_check(spark, data_dir, as_of: str = AS_OF):
    return C.check_feature_completeness(read_table(spark, data_dir, "equipment"),
                                        snapshot_at(spark, data_dir, as_of))


def reasonable_values_check(spark, data_dir):
    return C.check_reasonable_values(snapshot_at(spark, data_dir))


def feature_quality_checks(spark, data_dir, as_of: str = AS_OF, strict: bool = False):
    """The declared test suite of the feature models, one row per check.

    ``strict`` fails the run if any check fails.
    """
    feats = snapshot_at(spark, data_dir, as_of).persist()
    try:
        equipment = read_table(spark, data_dir, "equipment")
        staged = E.equipment_staging(equipment, as_of)
        tl = timeline(spark, data_dir)
        report = C.run_suite(C.feature_suite(feats, staged, tl, equipment, as_of,
                                             EQUIPMENT_TYPES))
        report = spark.createDataFrame(report.collect(), report.schema)
        return C.require_passing(report) if strict else report
    finally:
        feats.unpersist()


# ---------------------------------------------------------------- the same results in SQL

# The service timeline in SQL.
TIMELINE_SQL = """
WITH timeline AS (
  SELECT equipment_id, maintenance_date, maintenance_type, cost AS maintenance_cost,
         NULL::VARCHAR AS failure_type, NULL::VARCHAR AS severity,
         NULL::DECIMAL(6,2) AS downtime_hours, NULL::INTEGER AS severity_weight,
         'maintenance' AS event_type
  FROM maintenance_history
  UNION ALL
  SELECT equipment_id, CAST(failure_date AS DATE), 'Failure', repair_cost, failure_type, severity,
         downtime_hours,
         CASE severity WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3
                       WHEN 'Critical' THEN 4 ELSE 1 END,
         'failure'
  FROM failure_history
)
"""

MAINTENANCE_TIMELINE_SQL = TIMELINE_SQL + "SELECT * FROM timeline"

STAGING_SQL = """
SELECT equipment_id, equipment_type, location, installation_date, manufacturer, model,
       CAST(DATE '2026-10-01' - installation_date AS INTEGER) AS age_days,
       CASE WHEN DATE '2026-10-01' - installation_date < 365 THEN 'new'
            WHEN DATE '2026-10-01' - installation_date < 1095 THEN 'established'
            ELSE 'aging' END AS age_category
FROM equipment WHERE installation_date <= DATE '2026-10-01'
"""

EQUIPMENT_STAGING_SQL = STAGING_SQL

MAINTENANCE_STATS_SQL = TIMELINE_SQL + """
SELECT equipment_id,
       max(maintenance_date) FILTER (WHERE event_type = 'maintenance') AS last_maintenance_date,
       count(*) FILTER (WHERE event_type = 'maintenance'
                        AND maintenance_date >= DATE '2026-10-01' - 30) AS maintenance_count_30d,
       count(*) FILTER (WHERE event_type = 'failure'
                        AND maintenance_date >= DATE '2026-10-01' - 90) AS failure_count_90d,
       avg(downtime_hours) FILTER (WHERE event_type = 'failure'
                        AND maintenance_date >= DATE '2026-10-01' - 90)::DOUBLE
         AS avg_downtime_hours_90d,
       sum(maintenance_cost) FILTER (WHERE event_type = 'failure'
                        AND maintenance_date >= DATE '2026-10-01' - 90)::DECIMAL(20,2)
         AS total_repair_cost_90d,
       avg(severity_weight) FILTER (WHERE event_type = 'failure'
                        AND maintenance_date >= DATE '2026-10-01' - 90)::DOUBLE
         AS avg_severity_score_90d
FROM timeline WHERE equipment_id IS NOT NULL AND maintenance_date <= DATE '2026-10-01'
GROUP BY equipment_id
"""

EQUIPMENT_TYPE_RISK_SQL = TIMELINE_SQL + f"""
, staged AS ({STAGING_SQL})
, ev AS (
  SELECT equipment_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'failure') AS failures
  FROM timeline
  WHERE maintenance_date BETWEEN DATE '2026-10-01' - 365 AND DATE '2026-10-01'
  GROUP BY equipment_id
)
SELECT equipment_type, count(DISTINCT CASE WHEN events > 0 THEN s.equipment_id END) AS equipment_count,
       coalesce(sum(failures), 0)::BIGINT AS total_failures,
       CASE WHEN count(DISTINCT CASE WHEN events > 0 THEN s.equipment_id END) = 0 THEN 0.0
            ELSE coalesce(sum(failures), 0)
                 / count(DISTINCT CASE WHEN events > 0 THEN s.equipment_id END) END
         AS failures_per_equipment
FROM staged s LEFT JOIN ev USING (equipment_id)
GROUP BY equipment_type
"""


def features_sql(dates_sql: str, select: str) -> str:
    """The equipment features for every date ``a`` produced by ``dates_sql``."""
    return TIMELINE_SQL + f"""
, dates AS ({dates_sql})
, staged AS (
  SELECT d.a, e.*, CAST(d.a - e.installation_date AS INTEGER) AS age_days,
         CASE WHEN d.a - e.installation_date < 365 THEN 'new'
              WHEN d.a - e.installation_date < 1095 THEN 'established' ELSE 'aging' END
           AS age_category
  FROM equipment e JOIN dates d ON e.installation_date <= d.a
), stats AS (
  SELECT d.a, t.equipment_id,
    max(maintenance_date) FILTER (WHERE event_type = 'maintenance') AS last_m,
    count(*) FILTER (WHERE event_type = 'maintenance' AND maintenance_date >= d.a - 30) AS m30,
    count(*) FILTER (WHERE event_type = 'failure' AND maintenance_date >= d.a - 90) AS f90,
    avg(downtime_hours) FILTER (WHERE event_type = 'failure' AND maintenance_date >= d.a - 90)
      AS dt90,
    sum(maintenance_cost) FILTER (WHERE event_type = 'failure' AND maintenance_date >= d.a - 90)
      AS cost90,
    avg(severity_weight) FILTER (WHERE event_type = 'failure' AND maintenance_date >= d.a - 90)
      AS sev90,
    count(*) FILTER (WHERE maintenance_date >= d.a - 365) AS ev365,
    count(*) FILTER (WHERE event_type = 'failure' AND maintenance_date >= d.a - 365) AS f365
  FROM timeline t JOIN dates d ON t.maintenance_date <= d.a
  WHERE t.equipment_id IS NOT NULL
  GROUP BY d.a, t.equipment_id
), unit AS (
  SELECT s.*, st.last_m, st.m30, st.f90, st.dt90, st.cost90, st.sev90, st.ev365, st.f365
  FROM staged s LEFT JOIN stats st ON s.a = st.a AND s.equipment_id = st.equipment_id
), risk AS (
  SELECT a, equipment_type,
         CASE WHEN count_if(ev365 > 0) = 0 THEN 0.0
              ELSE coalesce(sum(f365), 0) / count_if(ev365 > 0) END AS risk
  FROM unit GROUP BY a, equipment_type
), feats AS (
  SELECT u.equipment_id, u.equipment_type, u.location, u.manufacturer, u.model, u.age_category,
         u.age_days AS equipment_age_days, u.age_days * 24 AS total_operating_hours,
         CAST(coalesce(u.a - u.last_m, u.age_days) AS INTEGER) AS days_since_maintenance,
         coalesce(u.m30, 0) AS maintenance_count_30d, coalesce(u.f90, 0) AS failure_count_90d,
         coalesce(u.dt90, 0)::DOUBLE AS avg_downtime_hours_90d,
         coalesce(u.cost90, 0)::DECIMAL(20,2) AS total_repair_cost_90d,
         coalesce(u.sev90, 0)::DOUBLE AS avg_severity_score_90d,
         coalesce(r.risk, 0)::DOUBLE AS equipment_type_risk_score,
         CASE WHEN coalesce(u.f90, 0) >= 2 THEN 'high_risk'
              WHEN coalesce(u.f90, 0) = 1 THEN 'medium_risk'
              WHEN u.age_days > 1095 THEN 'aging_risk' ELSE 'low_risk' END AS risk_tier,
         u.a AS feature_date, TIMESTAMPTZ '2026-10-01 04:00:00+00' AS feature_timestamp
  FROM unit u LEFT JOIN risk r ON u.a = r.a AND u.equipment_type IS NOT DISTINCT FROM r.equipment_type
)
{select}
"""


SNAPSHOT_DATES_SQL = "SELECT DATE '2026-10-01' AS a"

EQUIPMENT_FEATURE_SNAPSHOT_SQL = features_sql(SNAPSHOT_DATES_SQL, "SELECT * FROM feats")

EQUIPMENT_FEATURE_BACKFILL_SQL = features_sql(
    "SELECT CAST(x AS DATE) AS a FROM generate_series(DATE '2026-09-01', DATE '2026-10-01', "
    "INTERVAL 1 DAY) g(x)",
    """SELECT equipment_id, feature_date, equipment_age_days, days_since_maintenance,
       maintenance_count_30d, failure_count_90d, avg_downtime_hours_90d, total_repair_cost_90d,
       avg_severity_score_90d, equipment_type_risk_score, risk_tier FROM feats""")

FAILURE_LABELS_SQL = features_sql(SNAPSHOT_DATES_SQL, """
SELECT f.equipment_id,
       CASE WHEN f.equipment_id IN (SELECT equipment_id FROM failure_history
                                    WHERE equipment_id IS NOT NULL) THEN 1 ELSE 0 END AS label
FROM feats f""")

REASONABLE_VALUES_CHECK_SQL = features_sql(SNAPSHOT_DATES_SQL, """
SELECT equipment_id, equipment_age_days, days_since_maintenance, equipment_type_risk_score,
       maintenance_count_30d
FROM feats WHERE equipment_age_days > 18250 OR days_since_maintenance > equipment_age_days
              OR equipment_type_risk_score > 100 OR maintenance_count_30d > 100""")

FEATURE_COMPLETENESS_CHECK_SQL = features_sql(SNAPSHOT_DATES_SQL, """
SELECT equipment_id FROM equipment
WHERE equipment_id NOT IN (SELECT equipment_id FROM feats)""")

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'sensors' AS child_table, CAST(sensor_id AS VARCHAR) AS child_key, equipment_id
FROM sensors WHERE equipment_id IS NOT NULL
  AND equipment_id NOT IN (SELECT equipment_id FROM equipment)
UNION ALL
SELECT 'maintenance_history', CAST(maintenance_id AS VARCHAR), equipment_id
FROM maintenance_history WHERE equipment_id IS NOT NULL
  AND equipment_id NOT IN (SELECT equipment_id FROM equipment)
UNION ALL
SELECT 'failure_history', CAST(failure_id AS VARCHAR), equipment_id
FROM failure_history WHERE equipment_id IS NOT NULL
  AND equipment_id NOT IN (SELECT equipment_id FROM equipment)
"""

SENSOR_ACTIVITY_SQL = """
SELECT sensor_id, count(*) AS event_count,
       round((sum(temperature) / count(temperature))::DECIMAL(38,10), 2)::DOUBLE AS avg_temp,
       max(timestamp) AS last_reading
FROM sensor_events GROUP BY sensor_id ORDER BY sensor_id LIMIT 5
"""

LOAD_AUDIT_SQL = """
SELECT 'equipment' AS table_name, count(*) AS row_count, NULL::TIMESTAMPTZ AS first_event,
       NULL::TIMESTAMPTZ AS last_event FROM equipment
UNION ALL SELECT 'sensors', count(*), NULL, NULL FROM sensors
UNION ALL SELECT 'maintenance_history', count(*), NULL, NULL FROM maintenance_history
UNION ALL SELECT 'failure_history', count(*), NULL, NULL FROM failure_history
UNION ALL SELECT 'sensor_events', count(*), min(timestamp), max(timestamp) FROM sensor_events
"""

SENSOR_EVENTS_TIMESERIES_LOAD_SQL = """
SELECT event_id, sensor_id, timestamp, temperature, created_at,
       CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM sensor_events
"""

NULL_CHECK_SQL = """
SELECT CAST(maintenance_id AS VARCHAR) AS row_key, 'equipment_id' AS column_name
FROM maintenance_history WHERE equipment_id IS NULL
"""

UNIQUE_CHECK_SQL = """
SELECT event_id AS value, count(*) AS occurrences FROM sensor_events
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

ACCEPTED_VALUES_CHECK_SQL = """
SELECT equipment_id AS row_key, equipment_type AS value FROM equipment
WHERE equipment_type IS NOT NULL
  AND equipment_type NOT IN ('Centrifugal Pump', 'Air Compressor', 'Electric Motor', 'HVAC System')
"""

EXPRESSION_CHECK_SQL = """
SELECT CAST(maintenance_id AS VARCHAR) AS row_key FROM maintenance_history WHERE NOT (cost >= 0)
"""

EQUIPMENT_MASTER_LOAD_SQL = """
SELECT 'equipment' AS table_name, count(DISTINCT equipment_id) AS inserted,
       count(*) - count(DISTINCT equipment_id) AS skipped, 0::BIGINT AS rejected FROM equipment
UNION ALL
SELECT 'sensors', count(DISTINCT sensor_id) FILTER (WHERE ok),
       count(*) FILTER (WHERE ok) - count(DISTINCT sensor_id) FILTER (WHERE ok),
       count(*) FILTER (WHERE NOT ok)
FROM (SELECT *, equipment_id IS NULL OR equipment_id IN (SELECT equipment_id FROM equipment) AS ok
      FROM sensors)
UNION ALL
SELECT 'maintenance_history', count(DISTINCT maintenance_id) FILTER (WHERE ok),
       count(*) FILTER (WHERE ok) - count(DISTINCT maintenance_id) FILTER (WHERE ok),
       count(*) FILTER (WHERE NOT ok)
FROM (SELECT *, equipment_id IS NULL OR equipment_id IN (SELECT equipment_id FROM equipment) AS ok
      FROM maintenance_history)
UNION ALL
SELECT 'failure_history', count(DISTINCT failure_id) FILTER (WHERE ok),
       count(*) FILTER (WHERE ok) - count(DISTINCT failure_id) FILTER (WHERE ok),
       count(*) FILTER (WHERE NOT ok)
FROM (SELECT *, equipment_id IS NULL OR equipment_id IN (SELECT equipment_id FROM equipment) AS ok
      FROM failure_history)
"""
