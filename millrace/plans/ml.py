"""Equipment-failure model queries: training data, split, training, scoring and metrics.

Trained models are kept in a run registry folder: each run ``run=NNNNN`` holds the MLlib model,
its category vocabulary, the test-side metrics, the confusion matrix and the feature
importances. Scoring always uses the newest run that loads; without one it falls back to the
recent-failure heuristic and says so in ``score_source``.

The label (has the equipment ever failed) overlaps the failure-count features by design, so
the model's test metrics describe agreement with that label, not forecasting skill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import ts_utc
from millrace.operators import equipment as E
from millrace.operators import feature_store as S
from millrace.operators import ml as M
from millrace.plans import equipment as EP
from millrace.plans import features as FP
from millrace.session import shared_path
from millrace.sources import lake
from millrace.sources.tables import read_table

LATEST = "9999-12-31"
# Forecasts look this many days ahead, from feature dates on the first of each month.
FORECAST_DAYS = 365
FORECAST_MONTHS = ("2024-10-01", "2025-10-01")
BACKTEST_MONTHS, BACKTEST_DATE = ("2023-10-01", "2024-10-01"), "2025-10-01"
SCORE_INPUTS = ["equipment_id"] + M.NUMERIC_INPUTS + M.CATEGORICAL_INPUTS + [
    "feature_date"]


def latest_features(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The newest stored snapshot of every equipment in the offline store."""
    s = FP.build_offline_store(spark, data_dir, store or FP.store_path(spark, data_dir))
    return S.features_as_of(s, LATEST, names=SCORE_INPUTS[1:])


def dataset(spark: SparkSession, data_dir: str) -> tuple[DataFrame, M.Vocabulary]:
    latest = latest_features(spark, data_dir)
    labels = E.failure_labels(latest, read_table(spark, data_dir, "failure_history"))
    vocab = M.Vocabulary.learn(latest)
    return M.training_matrix(latest, labels, vocab), vocab


def training_dataset(spark, data_dir):
    return dataset(spark, data_dir)[0]


def class_balance(spark, data_dir):
    return M.class_balance(training_dataset(spark, data_dir))


def stratified_split(spark, data_dir, test_size: float = 0.2, seed: int = 42):
    return M.stratified_split(training_dataset(spark, data_dir), test_size, seed) \
        .select("equipment_id", "label", "side")


# ---------------------------------------------------------------- run registry


class RunRegistry:
    """Numbered model runs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def runs(self) -> list[int]:
        return [int(r) for r in lake.committed_values(self.spark, self.root, "run")]

    def path(self, run: int) -> str:
        return f"{self.root}/run={run:05d}"

    def next_run(self) -> int:
        runs = lake.partition_values(self.spark, self.root, "run")
        return int(runs[-1]) + 1 if runs else 1

    def save(self, run: int, model: GBTClassificationModel, vocab: M.Vocabulary,
             metrics: DataFrame, confusion: DataFrame, importances: DataFrame) -> None:
        base = self.path(run)
        model.save(f"{base}/model")
        self.spark.createDataFrame([(vocab.to_json(),)], "vocabulary string") \
            .write.parquet(f"{base}/vocabulary")
        metrics.write.parquet(f"{base}/metrics")
        confusion.write.parquet(f"{base}/confusion_matrix")
        importances.write.parquet(f"{base}/feature_importance")
        lake.commit(self.spark, base)

    def load(self, run: int) -> tuple[GBTClassificationModel, M.Vocabulary]:
        base = self.path(run)
        model = GBTClassificationModel.load(f"{base}/model")
        text = self.spark.read.parquet(f"{base}/vocabulary").first()[0]
        return model, M.Vocabulary.from_json(text)

    def newest(self):
        """The newest run that loads, or ``None``."""
        for run in reversed(self.runs()):
            try:
                return self.load(run)
            except Exception:
                continue
        return None


def importances_frame(spark: SparkSession, model: GBTClassificationModel,
                      vocab: M.Vocabulary) -> DataFrame:
    values = model.featureImportances.toArray().tolist()
    names = vocab.feature_names()
    return spark.createDataFrame(list(zip(names, [float(v) for v in values])),
                                 "feature string, importance double")


def save_scored(spark: SparkSession, registry: RunRegistry, run: int, model: GBTClassificationModel,
                vocab: M.Vocabulary, scored: DataFrame) -> None:
    """Save a run with the records of its scored test side."""
    metrics = M.classification_metrics(scored).crossJoin(
        M.auc_frame(spark, M.roc_auc(scored)).withColumnRenamed("auc", "roc_auc"))
    registry.save(run, model, vocab, metrics, M.confusion_matrix(scored), importances_frame(spark, model, vocab))


def train_run(spark: SparkSession, data_dir: str, registry: RunRegistry) -> tuple[int, DataFrame]:
    """Train on the train side, save a new run with its records, score the test side."""
    data, vocab = dataset(spark, data_dir)
    split = M.stratified_split(data).persist()
    weight = M.class_balance(data).first().pos_weight
    model = M.train_gbt(split.filter(F.col("side") == "train"), weight)
    test = split.filter(F.col("side") == "test")
    scored = M.score(model, test, ["equipment_id", "label"]).persist()
    run = registry.next_run()
    save_scored(spark, registry, run, model, vocab, scored)
    scored.unpersist()
    split.unpersist()
    reloaded, _ = registry.load(run)
    return run, M.score(reloaded, test, ["equipment_id", "label"])


def _registry(spark: SparkSession, data_dir: str, root: str | None) -> RunRegistry:
    """The run registry of models trained on ``data_dir`` (shared within the session)."""
    return RunRegistry(spark, root or f"{shared_path(spark, 'models', FP.feature_input(spark, data_dir))}/runs")


def newest_or_train(spark: SparkSession, data_dir: str, registry: RunRegistry) -> int:
    """The newest saved run, training one first when the registry has none."""
    runs = registry.runs()
    return runs[-1] if runs else train_run(spark, data_dir, registry)[0]


def failure_model_train(spark, data_dir, registry_root: str | None = None):
    return train_run(spark, data_dir, _registry(spark, data_dir, registry_root))[1]


def feature_importance(spark, data_dir, n: int = 10, registry_root: str | None = None):
    """The top ``n`` input features of the newest trained model."""
    registry = _registry(spark, data_dir, registry_root)
    run = newest_or_train(spark, data_dir, registry)
    imp = spark.read.parquet(f"{registry.path(run)}/feature_importance")
    return imp.orderBy(F.desc("importance"), F.asc("feature")).limit(n)


def score_online(spark: SparkSession, store: DataFrame, now: str,
                 registry: RunRegistry) -> DataFrame:
    """Score every live online entry with the newest model, or the heuristic without one."""
    schema = ("equipment_id string, equipment_type string, age_category string, "
              "risk_tier string, " + ", ".join(f"{c} double" for c in M.NUMERIC_INPUTS))
    rows = S.live(store, ts_utc(now)).filter(F.col("key").startswith(S.KEY_PREFIX)) \
        .select(F.from_json("value", schema).alias("v")).select("v.*")
    newest = registry.newest()
    if newest is None:
        return M.recommendations(rows, M.heuristic_probability(F.col("failure_count_90d")),
                                 F.lit("heuristic"))
    model, vocab = newest
    vec = rows.select("*", M.feature_array(vocab).alias("features"))
    scored = M.score(model, vec, rows.columns)
    return M.recommendations(scored, F.col("probability"), F.lit("model"))


def failure_risk_scoring(spark, data_dir, registry_root: str | None = None,
                         store_root: str | None = None):
    registry = _registry(spark, data_dir, registry_root)
    newest_or_train(spark, data_dir, registry)
    store = FP.published_store(spark, data_dir, store_root).read()
    return score_online(spark, store, FP.READ_TIME, registry)


def equipment_risk_requests(spark, data_dir, ids: list[str] | None = None, now: str = FP.READ_TIME,
                            registry_root: str | None = None, store_root: str | None = None):
    """Failure probability and advice for the requested equipment, by default all under sensor watch.

    Only the requested entries of the online store are scored. Ids without a live entry are
    reported as not found.
    """
    registry = _registry(spark, data_dir, registry_root)
    newest_or_train(spark, data_dir, registry)
    wanted = (read_table(spark, data_dir, "sensors").select("equipment_id") if ids is None
              else spark.createDataFrame([(i,) for i in ids], "equipment_id string"))
    wanted = wanted.filter("equipment_id is not null").distinct()
    keys = wanted.select(F.concat(F.lit(S.KEY_PREFIX), "equipment_id").alias("key"))
    asked = None if ids is None else [S.KEY_PREFIX + i for i in ids if i is not None]
    store = FP.published_store(spark, data_dir, store_root).read(asked).join(keys, "key", "left_semi")
    scored = score_online(spark, store, now, registry)
    return wanted.join(scored, "equipment_id", "left").select(
        "equipment_id", F.col("score_source").isNotNull().alias("found"), "failure_probability", "risk_tier",
        "recommendation", "score_source")


# ---------------------------------------------------------------- forecasts


def month_starts(first: str, last: str) -> list[str]:
    """The first of each month from ``first`` to ``last``, both included."""
    day, end, out = dt.date.fromisoformat(first), dt.date.fromisoformat(last), []
    while day <= end:
        out.append(day.isoformat())
        day = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return out


def forecast_rows(spark: SparkSession, data_dir: str, dates: list[str], days: int) -> DataFrame:
    """Equipment features as of each date, labelled by whether a failure followed within ``days``."""
    features = EP.features_for(spark, data_dir, E.as_of_list(spark, dates))
    return E.forecast_labels(features, read_table(spark, data_dir, "failure_history"), days).select(
        "equipment_id", "feature_date", *M.CATEGORICAL_INPUTS, *M.NUMERIC_INPUTS, "label")


def failure_forecast_dataset(spark, data_dir, dates: list[str] | None = None, days: int = FORECAST_DAYS):
    return forecast_rows(spark, data_dir, dates or month_starts(*FORECAST_MONTHS), days)


def failure_forecast_backtest(spark, data_dir, test_date: str = BACKTEST_DATE, train_dates: list[str] | None = None,
                              days: int = FORECAST_DAYS, registry_root: str | None = None):
    """Train on past dates whose outcome is known on ``test_date``, and score both sides.

    Each backtest is kept as a run of a registry of its own, with the test side's metrics; the
    models that serve scores are not touched.
    """
    train_dates = train_dates or month_starts(*BACKTEST_MONTHS)
    known = dt.date.fromisoformat(test_date) - dt.timedelta(days=days)
    if dt.date.fromisoformat(max(train_dates)) > known:
        raise ValueError(f"labels of feature dates after {known} are not known on {test_date}")
    rows = forecast_rows(spark, data_dir, [*train_dates, test_date], days).persist()
    try:
        is_test = F.col("feature_date") == F.lit(test_date).cast("date")
        train = rows.filter(~is_test)
        vocab = M.Vocabulary.learn(train)
        model = M.train_gbt(train.select(M.feature_array(vocab).alias("features"), "label"),
                            M.class_balance(train).first().pos_weight)
        vectors = rows.select("equipment_id", "feature_date", F.when(is_test, "test").otherwise("train").alias("side"),
                              "label", M.feature_array(vocab).alias("features"))
        scored = M.score(model, vectors, ["equipment_id", "feature_date", "side", "label"])
        root = registry_root or f"{shared_path(spark, 'backtests', FP.feature_input(spark, data_dir))}/runs"
        registry = RunRegistry(spark, root)
        run = registry.next_run()
        path = f"{registry.path(run)}/scored"
        scored.write.parquet(path)
    finally:
        rows.unpersist()
    scored = spark.read.schema(scored.schema).parquet(path)
    save_scored(spark, registry, run, model, vocab, scored.filter("side = 'test'"))
    return scored


def heuristic_risk_advice(spark, data_dir):
    snap = EP.snapshot_at(spark, data_dir)
    return M.recommendations(snap, M.heuristic_probability(F.col("failure_count_90d")),
                             F.lit("heuristic"))


# ---------------------------------------------------------------- heuristic evaluation


def heuristic_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with the heuristic probability as its score."""
    latest = latest_features(spark, data_dir)
    labels = E.failure_labels(latest, read_table(spark, data_dir, "failure_history"))
    return latest.join(labels, "equipment_id").select(
        "equipment_id", "label",
        M.heuristic_probability(F.col("failure_count_90d")).cast("double").alias("probability"))


def classification_metrics(spark, data_dir):
    return M.classification_metrics(heuristic_scored(spark, data_dir))


def confusion_matrix(spark, data_dir):
    return M.confusion_matrix(heuristic_scored(spark, data_dir))


def classification_report(spark, data_dir):
    return M.classification_report(heuristic_scored(spark, data_dir))


def roc_auc(spark, data_dir):
    return M.auc_frame(spark, M.roc_auc(heuristic_scored(spark, data_dir)))


# ---------------------------------------------------------------- the same results in SQL

# Latest stored snapshot per equipment with its label and the heuristic score, and the
# confusion cells of predicting failure when that score exceeds 0.5.
_SCORED_CTES = """
, latest AS (
  SELECT * FROM feats QUALIFY row_number() OVER (PARTITION BY equipment_id
                                                 ORDER BY feature_date DESC) = 1
), scored AS (
  SELECT equipment_id, failure_count_90d,
         CASE WHEN equipment_id IN (SELECT equipment_id FROM failure_history
                                    WHERE equipment_id IS NOT NULL) THEN 1 ELSE 0 END AS label,
         least(0.3 * failure_count_90d, 1.0)::DOUBLE AS p
  FROM latest
), cells AS (
  SELECT count_if(label = 0 AND p <= 0.5) AS tn, count_if(label = 0 AND p > 0.5) AS fp,
         count_if(label = 1 AND p <= 0.5) AS fn, count_if(label = 1 AND p > 0.5) AS tp
  FROM scored
), rates AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
  FROM cells
), f AS (
  SELECT *,
    CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
    CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0,
    tn + fp AS s0, tp + fn AS s1
  FROM rates
)
"""


def _scored_sql(select: str) -> str:
    return FP.EP.features_sql(FP.STORE_DATES_SQL, _SCORED_CTES + select)


CONFUSION_MATRIX_SQL = _scored_sql("SELECT tn, fp, fn, tp FROM cells")

CLASSIFICATION_METRICS_SQL = _scored_sql("""
SELECT CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END
         AS accuracy,
       p1 AS precision, r1 AS recall, f1_1 AS f1
FROM f""")

CLASSIFICATION_REPORT_SQL = _scored_sql("""
SELECT * FROM (
  SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
  UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
  UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, s0 + s1 FROM f
  UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                   (f1_0 * s0 + f1_1 * s1) / (s0 + s1), s0 + s1 FROM f
) WHERE (SELECT s0 > 0 AND s1 > 0 FROM f)""")

ROC_AUC_SQL = _scored_sql("""
, by_p AS (SELECT p, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY p)
SELECT CASE WHEN (SELECT sum(pos) FROM by_p) = 0 OR (SELECT sum(neg) FROM by_p) = 0 THEN 0.5
       ELSE sum(a.pos * (coalesce((SELECT sum(b.neg) FROM by_p b WHERE b.p < a.p), 0) + 0.5 * a.neg))
            / ((SELECT sum(pos) FROM by_p) * (SELECT sum(neg) FROM by_p)) END::DOUBLE AS auc
FROM by_p a""")

CLASS_BALANCE_SQL = _scored_sql("""
, n AS (SELECT count_if(label = 0) AS n0, count_if(label = 1) AS n1 FROM scored)
SELECT 0 AS label, n0 AS count, CASE WHEN n0 + n1 = 0 THEN 0.0 ELSE n0 / (n0 + n1) END AS share,
       n0 / greatest(n1, 1) AS pos_weight FROM n
UNION ALL
SELECT 1, n1, CASE WHEN n0 + n1 = 0 THEN 0.0 ELSE n1 / (n0 + n1) END, n0 / greatest(n1, 1) FROM n""")

HEURISTIC_RISK_ADVICE_SQL = FP.EP.features_sql(FP.EP.SNAPSHOT_DATES_SQL, """
, h AS (SELECT *, least(0.3 * failure_count_90d, 1.0) AS p FROM feats)
SELECT equipment_id, round(p, 3)::DOUBLE AS failure_probability, risk_tier,
       CASE WHEN p >= 0.7 THEN 'URGENT: Schedule immediate maintenance inspection'
            WHEN p >= 0.4 THEN 'Schedule maintenance within 1 week'
            WHEN p >= 0.2 THEN 'Monitor closely, schedule routine maintenance'
            ELSE 'Continue normal operations, routine monitoring' END AS recommendation,
       {'equipment_age_days': equipment_age_days, 'failure_count_90d': failure_count_90d,
        'days_since_maintenance': days_since_maintenance, 'equipment_type': equipment_type,
        'risk_tier': risk_tier} AS features_used,
       'heuristic' AS score_source
FROM h""")
