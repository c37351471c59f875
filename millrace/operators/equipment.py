"""Equipment staging, the service timeline and point-in-time equipment features.

Features for one or many as-of dates come from one plan. Each timeline event is expanded to
the as-of dates whose look-back windows can contain it -- at most the length of the date range,
however much history there is -- and one grouped aggregate over ``(equipment_id, as_of)``
then yields every look-back figure. Events older than every window only matter for the
latest maintenance date, which a plain per-equipment ``max`` gives. Nothing dated after an
as-of date reaches its row, so a backfill never sees the future.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import bands
from millrace.functions.numeric import safe_ratio

MAINT_DAYS = 30
FAIL_DAYS = 90
RISK_DAYS = 365

FEATURE_COLUMNS = [
    "equipment_id", "equipment_type", "location", "manufacturer", "model", "age_category",
    "equipment_age_days", "total_operating_hours", "days_since_maintenance",
    "maintenance_count_30d", "failure_count_90d", "avg_downtime_hours_90d",
    "total_repair_cost_90d", "avg_severity_score_90d", "equipment_type_risk_score", "risk_tier",
    "feature_date", "feature_timestamp",
]

TIMELINE_COLUMNS = ["equipment_id", "maintenance_date", "maintenance_type", "maintenance_cost",
                    "failure_type", "severity", "downtime_hours", "severity_weight", "event_type"]


def _date(value: str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def equipment_staging(equipment: DataFrame, as_of: str | Column) -> DataFrame:
    """Installed equipment as of a date, with age in days and age category."""
    a = _date(as_of)
    age = F.datediff(a, F.col("installation_date")).cast("int")
    return (equipment
            .filter(F.col("installation_date").isNotNull() & (F.col("installation_date") <= a))
            .select("equipment_id", "equipment_type", "location", "installation_date",
                    "manufacturer", "model", age.alias("age_days"),
                    bands.age_category(age).alias("age_category")))


def maintenance_timeline(maintenance: DataFrame, failures: DataFrame) -> DataFrame:
    """Maintenance and failures as one nine-column event timeline (a union, no shuffle)."""
    m = maintenance.select(
        "equipment_id", "maintenance_date", "maintenance_type",
        F.col("cost").alias("maintenance_cost"),
        F.lit(None).cast("string").alias("failure_type"),
        F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("decimal(6,2)").alias("downtime_hours"),
        F.lit(None).cast("int").alias("severity_weight"),
        F.lit("maintenance").alias("event_type"))
    f = failures.select(
        "equipment_id", F.to_date("failure_date").alias("maintenance_date"),
        F.lit("Failure").alias("maintenance_type"),
        F.col("repair_cost").alias("maintenance_cost"),
        "failure_type", "severity", "downtime_hours",
        bands.severity_weight(F.col("severity")).alias("severity_weight"),
        F.lit("failure").alias("event_type"))
    return m.unionByName(f)


def _mean(col: Column) -> Column:
    """Mean of non-null values from the exact sum, as double."""
    return F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)")).cast("double")


def maintenance_stats(timeline: DataFrame, as_of: str) -> DataFrame:
    """Per equipment as of a date: last maintenance and the 30- and 90-day look-back figures."""
    a = _date(as_of)
    ev = timeline.filter(F.col("equipment_id").isNotNull() & (F.col("maintenance_date") <= a))
    d = F.col("maintenance_date")
    maint = F.col("event_type") == "maintenance"
    fail90 = (F.col("event_type") == "failure") & (d >= F.date_sub(a, FAIL_DAYS))
    return ev.groupBy("equipment_id").agg(
        F.max(F.when(maint, d)).alias("last_maintenance_date"),
        F.count_if(maint & (d >= F.date_sub(a, MAINT_DAYS))).cast("bigint")
        .alias("maintenance_count_30d"),
        F.count_if(fail90).cast("bigint").alias("failure_count_90d"),
        _mean(F.when(fail90, F.col("downtime_hours"))).alias("avg_downtime_hours_90d"),
        F.sum(F.when(fail90, F.col("maintenance_cost"))).cast("decimal(20,2)")
        .alias("total_repair_cost_90d"),
        _mean(F.when(fail90, F.col("severity_weight"))).alias("avg_severity_score_90d"))


def as_of_dates(spark, first: str, last: str) -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive (a small, bounded frame)."""
    return spark.range(1).select(
        F.explode(F.sequence(_date(first), _date(last))).alias("as_of"))


def as_of_list(spark, dates: list[str]) -> DataFrame:
    """One row per listed date."""
    return spark.createDataFrame([(d,) for d in dates], "d string").select(
        F.col("d").cast("date").alias("as_of"))


def _daily_totals(timeline: DataFrame) -> DataFrame:
    """Events of each equipment added up per day, so a busy one shrinks to a row per day."""
    maint, fail = F.col("event_type") == "maintenance", F.col("event_type") == "failure"
    day = F.unix_date("maintenance_date")
    return (timeline.filter("equipment_id is not null and maintenance_date is not null")
            .groupBy("equipment_id", day.alias("day")).agg(
                F.count(F.lit(1)).alias("events"), F.count_if(maint).alias("services"),
                F.count_if(fail).alias("failures"),
                *[f(F.when(fail, F.col(c))).alias(f"{name}_{c}")
                  for c in ["downtime_hours", "severity_weight"]
                  for name, f in [("sum", F.sum), ("count", F.count)]],
                F.sum(F.when(fail, F.col("maintenance_cost"))).alias("repair_cost")))


def _with_window_stats(staged: DataFrame, timeline: DataFrame) -> DataFrame:
    """``staged`` (equipment and ``as_of``) with each row's look-back figures.

    The rows lie among the daily totals of their equipment, and windows over days add up what
    came before each: work grows with events plus rows, never with events times dates.
    """
    daily = _daily_totals(timeline)
    rows = (staged.withColumn("day", F.unix_date("as_of"))
            .unionByName(daily, allowMissingColumns=True))
    by_day = Window.partitionBy("equipment_id").orderBy("day")

    def total(column: str, days: int) -> Column:
        kind = daily.schema[column].dataType
        return F.sum(column).over(by_day.rangeBetween(-days, 0)).cast(kind)

    def mean(column: str) -> Column:
        count = total(f"count_{column}", FAIL_DAYS).cast("decimal(20,0)")
        return F.try_divide(total(f"sum_{column}", FAIL_DAYS), count).cast("double")

    last = F.max(F.when(F.col("services") > 0, F.col("day"))).over(
        by_day.rangeBetween(Window.unboundedPreceding, 0))
    return rows.select(
        *staged.columns, F.date_from_unix_date(last).alias("last_maintenance_date"),
        total("services", MAINT_DAYS).alias("maintenance_count_30d"),
        total("failures", FAIL_DAYS).alias("failure_count_90d"),
        mean("downtime_hours").alias("avg_downtime_hours_90d"),
        total("repair_cost", FAIL_DAYS).cast("decimal(20,2)").alias("total_repair_cost_90d"),
        mean("severity_weight").alias("avg_severity_score_90d"),
        total("events", RISK_DAYS).alias("events_365d"),
        total("failures", RISK_DAYS).alias("failures_365d")).filter("as_of is not null")


def equipment_features(equipment: DataFrame, timeline: DataFrame, dates: DataFrame,
                       run_ts: Column) -> DataFrame:
    """The 18 equipment features for every as-of date in ``dates`` (column ``as_of``).

    Two frames are broadcast: the dates, bounded by the requested range, and the type risk, with
    one row per date and type of the short list of equipment types.
    """
    per_unit = _with_window_stats(_staged_over(equipment, F.broadcast(dates)), timeline)
    type_risk = (per_unit.groupBy("equipment_type", "as_of").agg(
        F.count_if(F.col("events_365d") > 0).alias("equipment_count"),
        F.coalesce(F.sum("failures_365d"), F.lit(0)).alias("total_failures"))
        .select("equipment_type", "as_of",
                safe_ratio(F.col("total_failures"), F.col("equipment_count"))
                .alias("equipment_type_risk_score")))
    joined = per_unit.join(F.broadcast(type_risk), ["equipment_type", "as_of"], "left")

    age = F.col("age_days")
    since = F.coalesce(F.datediff("as_of", "last_maintenance_date"), age).cast("int")
    zero = F.lit(0)
    f90 = F.coalesce(F.col("failure_count_90d"), zero.cast("bigint"))
    return joined.select(
        "equipment_id", "equipment_type", "location", "manufacturer", "model", "age_category",
        age.alias("equipment_age_days"), (age * 24).cast("int").alias("total_operating_hours"),
        since.alias("days_since_maintenance"),
        F.coalesce(F.col("maintenance_count_30d"), zero.cast("bigint")).alias("maintenance_count_30d"),
        f90.alias("failure_count_90d"),
        F.coalesce(F.col("avg_downtime_hours_90d"), F.lit(0.0)).alias("avg_downtime_hours_90d"),
        F.coalesce(F.col("total_repair_cost_90d"), F.lit(0).cast("decimal(20,2)"))
        .alias("total_repair_cost_90d"),
        F.coalesce(F.col("avg_severity_score_90d"), F.lit(0.0)).alias("avg_severity_score_90d"),
        F.coalesce(F.col("equipment_type_risk_score"), F.lit(0.0))
        .alias("equipment_type_risk_score"),
        bands.risk_tier(f90, age).alias("risk_tier"),
        F.col("as_of").alias("feature_date"), run_ts.alias("feature_timestamp"))


def _staged_over(equipment: DataFrame, dates: DataFrame) -> DataFrame:
    """Staged equipment for every as-of date (equipment installed on or before it)."""
    e = equipment.join(dates, F.col("installation_date") <= F.col("as_of"), "inner")
    age = F.datediff(F.col("as_of"), F.col("installation_date")).cast("int")
    return e.filter(F.col("installation_date").isNotNull()).select(
        "equipment_id", "equipment_type", "location", "installation_date", "manufacturer",
        "model", "as_of", age.alias("age_days"), bands.age_category(age).alias("age_category"))


def equipment_type_risk(equipment: DataFrame, timeline: DataFrame, as_of: str) -> DataFrame:
    """Per type: failures in the past year per staged equipment that had any event in it."""
    a = _date(as_of)
    staged = equipment_staging(equipment, a)
    d = F.col("maintenance_date")
    ev = (timeline.filter((d >= F.date_sub(a, RISK_DAYS)) & (d <= a))
          .groupBy("equipment_id").agg(
              F.count(F.lit(1)).alias("events"),
              F.count_if(F.col("event_type") == "failure").alias("failures")))
    j = staged.join(ev, "equipment_id", "left")
    agg = j.groupBy("equipment_type").agg(
        F.count_distinct(F.when(F.col("events") > 0, F.col("equipment_id"))).alias("equipment_count"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("total_failures"))
    return agg.select("equipment_type", "equipment_count", "total_failures",
                      safe_ratio(F.col("total_failures"), F.col("equipment_count"))
                      .alias("failures_per_equipment"))


def foreign_key_orphans(equipment: DataFrame, children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Child rows whose non-null ``equipment_id`` names no equipment (anti joins, unioned)."""
    keys = equipment.select("equipment_id").distinct()
    parts = []
    for name, (child, key_col) in children.items():
        orphans = child.filter(F.col("equipment_id").isNotNull()).join(keys, "equipment_id",
                                                                        "left_anti")
        parts.append(orphans.select(F.lit(name).alias("child_table"),
                                    F.col(key_col).cast("string").alias("child_key"),
                                    "equipment_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_labels(features: DataFrame, failures: DataFrame, days: int) -> DataFrame:
    """``features`` with ``label`` 1 where the equipment failed within ``days`` after the feature date.

    A failure on the feature date itself does not count. Each equipment's distinct failure days
    are gathered once, so no event is paired with the feature dates.
    """
    failed = (failures.filter("equipment_id is not null and failure_date is not null").groupBy("equipment_id")
              .agg(F.collect_set(F.to_date("failure_date")).alias("_days")))
    after = F.exists("_days", lambda d: (d > F.col("feature_date")) & (d <= F.date_add("feature_date", days)))
    return (features.join(failed, "equipment_id", "left")
            .withColumn("label", F.coalesce(after, F.lit(False)).cast("int")).drop("_days"))


def failure_labels(features: DataFrame, failures: DataFrame) -> DataFrame:
    """Label 1 for equipment with any recorded failure (one semi-join-shaped left join)."""
    failed = failures.select("equipment_id").filter(F.col("equipment_id").isNotNull()) \
        .distinct().withColumn("_failed", F.lit(1))
    return (features.select("equipment_id").join(failed, "equipment_id", "left")
            .select("equipment_id", F.coalesce("_failed", F.lit(0)).cast("int").alias("label")))
