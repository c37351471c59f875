"""Data-quality assertions and the master-data loader.

Each assertion returns the offending rows, so an empty result is a pass. ``run_suite``
evaluates a whole declared suite with one aggregate pass per model (every row-level test is a
``count_if`` of the same scan) plus one grouped count per uniqueness test.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import checkpoint_root
from millrace.sources import lake


def check_not_null(df: DataFrame, key_col: str, column: str) -> DataFrame:
    """Rows whose ``column`` is null, identified by their first column as text."""
    return df.filter(F.col(column).isNull()).select(
        F.col(key_col).cast("string").alias("row_key"), F.lit(column).alias("column_name"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their row counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, key_col: str, column: str,
                          values: list[str]) -> DataFrame:
    """Rows whose non-null ``column`` is not exactly one of ``values``."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values)).select(
        F.col(key_col).cast("string").alias("row_key"),
        F.col(column).cast("string").alias("value"))


def check_expression(df: DataFrame, key_col: str, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a null result passes."""
    return df.filter(~F.coalesce(predicate, F.lit(True))).select(
        F.col(key_col).cast("string").alias("row_key"))


def check_feature_completeness(equipment: DataFrame, features: DataFrame) -> DataFrame:
    """Equipment with no feature row."""
    return equipment.select("equipment_id").join(
        features.select("equipment_id"), "equipment_id", "left_anti")


def check_feature_freshness(features: DataFrame, today: str) -> DataFrame:
    """Feature rows whose snapshot date is not ``today``."""
    return features.filter(F.col("feature_date") != F.lit(today).cast("date")).select(
        "equipment_id", "feature_date")


REASONABLE_COLUMNS = ["equipment_id", "equipment_age_days", "days_since_maintenance",
                      "equipment_type_risk_score", "maintenance_count_30d"]


def implausible(features: DataFrame) -> Column:
    return ((F.col("equipment_age_days") > 18250)
            | (F.col("days_since_maintenance") > F.col("equipment_age_days"))
            | (F.col("equipment_type_risk_score") > 100)
            | (F.col("maintenance_count_30d") > 100))


def check_reasonable_values(features: DataFrame) -> DataFrame:
    """Feature rows with implausible ages, gaps, risk scores or maintenance counts."""
    return features.filter(implausible(features)).select(*REASONABLE_COLUMNS)


# ---------------------------------------------------------------- suites


@dataclass(frozen=True)
class RowTest:
    """A row-level test: ``failing`` is true on an offending row."""

    name: str
    failing: Column


@dataclass(frozen=True)
class ModelTests:
    model: DataFrame
    row_tests: list[RowTest]
    unique_columns: list[tuple[str, str]]


def not_null(model: str, col: str) -> RowTest:
    return RowTest(f"{model}.{col}.not_null", F.col(col).isNull())


def nonnegative(model: str, col: str) -> RowTest:
    return RowTest(f"{model}.{col}.nonnegative", F.coalesce(F.col(col) < 0, F.lit(False)))


def accepted(model: str, col: str, values: list[str]) -> RowTest:
    return RowTest(f"{model}.{col}.accepted",
                   F.col(col).isNotNull() & ~F.col(col).isin(*values))


def run_suite(suite: list[ModelTests]) -> DataFrame:
    """Failure count and status per check: one aggregate pass per model, unpivoted."""
    parts = []
    for tests in suite:
        if tests.row_tests:
            agg = tests.model.agg(*[F.count_if(t.failing).cast("bigint").alias(f"c{i}")
                                    for i, t in enumerate(tests.row_tests)])
            pairs = [F.struct(F.lit(t.name).alias("check_name"), F.col(f"c{i}").alias("failures"))
                     for i, t in enumerate(tests.row_tests)]
            parts.append(agg.select(F.inline(F.array(*pairs))))
        for name, col in tests.unique_columns:
            parts.append(check_unique(tests.model, col).agg(
                F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "failures",
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def feature_suite(features: DataFrame, staged: DataFrame, timeline: DataFrame,
                  equipment: DataFrame, as_of: str, types: list[str]) -> list[ModelTests]:
    """The declared tests of the feature, staging and timeline models."""
    numeric = ["equipment_age_days", "days_since_maintenance", "maintenance_count_30d",
               "failure_count_90d", "avg_downtime_hours_90d", "equipment_type_risk_score"]
    feature_tests = [not_null("features", "equipment_id"), not_null("features", "equipment_type"),
                     accepted("features", "equipment_type", types)]
    for c in numeric:
        feature_tests += [not_null("features", c), nonnegative("features", c)]
    feature_tests += [
        not_null("features", "risk_tier"),
        accepted("features", "risk_tier", ["low_risk", "medium_risk", "high_risk", "aging_risk"]),
        not_null("features", "feature_date"), not_null("features", "feature_timestamp"),
        RowTest("features.freshness", F.col("feature_date") != F.lit(as_of).cast("date")),
        RowTest("features.reasonable", F.coalesce(implausible(features), F.lit(False))),
    ]
    completeness = check_feature_completeness(equipment, features).select(
        F.lit(True).alias("missing"))
    return [
        ModelTests(features, feature_tests, [("features.equipment_id.unique", "equipment_id")]),
        ModelTests(completeness, [RowTest("features.completeness", F.col("missing"))], []),
        ModelTests(staged, [not_null("staging", "equipment_id"),
                            accepted("staging", "age_category", ["new", "established", "aging"])],
                   [("staging.equipment_id.unique", "equipment_id")]),
        ModelTests(timeline, [not_null("timeline", "equipment_id"),
                              not_null("timeline", "event_type"),
                              accepted("timeline", "event_type", ["maintenance", "failure"])], []),
    ]


def failed_feature_checks(equipment: DataFrame, suite: list[ModelTests], without: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``equipment`` with the names of the feature checks it fails, ascending.

    ``suite`` is that of ``feature_suite``; checks named in ``without`` are left out.
    """
    model = suite[0]
    failed = F.array_compact(F.array(*[F.when(t.failing, F.lit(t.name)) for t in model.row_tests
                                       if t.name not in without]))
    per_unit = model.model.select("equipment_id", failed.alias("failed")).groupBy("equipment_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("failed")))).alias("failed_checks"))
    return equipment.select("equipment_id").join(per_unit, "equipment_id", "left").select(
        "equipment_id", F.coalesce("failed_checks", F.array(F.lit("features.completeness"))).alias("failed_checks"))


# ---------------------------------------------------------------- master data


def first_per_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """The earliest row of each key by ``order_col`` (nulls last; ties broken arbitrarily).

    ``min_by`` is combined map-side, so a key repeated across a third of the rows never
    gathers in one task.
    """
    cols = rows.columns
    order = F.struct(F.col(order_col).isNull(), F.col(order_col))
    first = rows.groupBy(key).agg(F.min_by(F.struct(*cols), order).alias("_row"))
    return first.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows to insert: the first row of each key whose key the target does not hold yet."""
    return first_per_key(rows, key, order_col).join(target.select(key), key, "left_anti")


def load_masters(spark: SparkSession, tables: dict[str, tuple[DataFrame, str, str]],
                 root: str) -> DataFrame:
    """Load master tables in order (parents first); children of unknown equipment go aside.

    Returns one row per table with inserted, skipped and rejected counts. A reload inserts
    nothing, because every key already stored is skipped.
    """
    report = []
    for name, (rows, key, order_col) in tables.items():
        path, aside = f"{root}/{name}", f"{root}/_rejected/{name}"
        target = (spark.read.schema(rows.schema).parquet(path) if lake.path_exists(spark, path)
                  else spark.createDataFrame([], rows.schema))
        total, rejected = rows.count(), 0
        if name != "equipment" and "equipment_id" in rows.columns:
            parents = spark.read.parquet(f"{root}/equipment").select("equipment_id")
            orphans = rows.filter("equipment_id is not null").join(parents, "equipment_id", "left_anti")
            (orphans.select(*rows.columns, F.lit("unknown equipment_id").alias("reason"))
             .write.mode("overwrite").parquet(aside))
            rejected = spark.read.parquet(aside).count()
            known = parents.withColumn("_known", F.lit(True))
            rows = (rows.join(known, "equipment_id", "left")
                    .filter("equipment_id is null or _known").select(*rows.columns))
        # The insert set is cut from its lineage before the append, so a recomputation can
        # never re-read the rows being appended to the same table.
        checkpoint_root(spark)
        new = insert_if_absent(target, rows, key, order_col).checkpoint()
        inserted = new.count()
        new.write.mode("append").parquet(path)
        report.append((name, inserted, total - inserted - rejected, rejected))
    return spark.createDataFrame(
        report, "table_name string, inserted bigint, skipped bigint, rejected bigint")


class SuiteFailed(RuntimeError):
    """Raised when a suite run at error severity has failing checks."""


def require_passing(report: DataFrame) -> DataFrame:
    """Fail the run when any check of ``report`` failed (every check is at error severity)."""
    failed = [r.check_name for r in report.filter(F.col("status") == "fail")
              .select("check_name").collect()]
    if failed:
        raise SuiteFailed("failing checks: " + ", ".join(sorted(failed)))
    return report
