"""Equipment-failure model: training matrix, stratified split, boosted trees, scoring, metrics.

Everything runs on the executors: the matrix is a column expression, the split is a hash
ordering with a bucketed exact cut, training is MLlib's distributed gradient-boosted trees and
every metric is an aggregate. Only the category vocabulary (a few dozen strings) and the
model's importances (one number per input) are brought to the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Numeric model inputs, in order.
NUMERIC_INPUTS = [
    "equipment_age_days", "total_operating_hours", "days_since_maintenance",
    "maintenance_count_30d", "failure_count_90d", "avg_downtime_hours_90d",
    "total_repair_cost_90d", "avg_severity_score_90d", "equipment_type_risk_score",
]
# Categorical inputs, one-hot encoded in this order.
CATEGORICAL_INPUTS = ["equipment_type", "age_category", "risk_tier"]

# Advice bands on the unrounded failure probability, highest first.
ADVICE = [
    (0.7, "URGENT: Schedule immediate maintenance inspection"),
    (0.4, "Schedule maintenance within 1 week"),
    (0.2, "Monitor closely, schedule routine maintenance"),
]
DEFAULT_ADVICE = "Continue normal operations, routine monitoring"

# Boosted-tree settings of the failure model.
GBT_PARAMS = dict(maxDepth=3, maxIter=50, stepSize=0.1, subsamplingRate=0.8,
                  featureSubsetStrategy="0.8", seed=42)


@dataclass(frozen=True)
class Vocabulary:
    """Observed values of each categorical input, ascending by code point."""

    values: dict[str, list[str]]

    @classmethod
    def learn(cls, df: DataFrame) -> "Vocabulary":
        """Distinct non-null values of every categorical input, in one distributed pass."""
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).alias("value"))
                                    for c in CATEGORICAL_INPUTS]))
        rows = (df.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull())
                .distinct().collect())
        out = {c: [] for c in CATEGORICAL_INPUTS}
        for r in rows:
            out[r.input].append(r.value)
        return cls({c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in out.items()})

    def feature_names(self) -> list[str]:
        return NUMERIC_INPUTS + [f"{c}_{v}" for c in CATEGORICAL_INPUTS for v in self.values[c]]

    def to_json(self) -> str:
        return json.dumps(self.values, ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> "Vocabulary":
        return cls(json.loads(text))


def feature_array(vocab: Vocabulary) -> Column:
    """Model input: numbers with nulls as 0, then 0/1 per vocabulary value (null → all 0)."""
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_INPUTS]
    hots = [F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0))
            for c in CATEGORICAL_INPUTS for v in vocab.values[c]]
    return F.array(*nums, *hots)


def training_matrix(latest: DataFrame, labels: DataFrame, vocab: Vocabulary) -> DataFrame:
    names = F.array(*[F.lit(n) for n in vocab.feature_names()])
    return latest.join(labels, "equipment_id", "inner").select(
        "equipment_id", feature_array(vocab).alias("features"), names.alias("feature_names"),
        "label")


def class_balance(train: DataFrame) -> DataFrame:
    """Counts and shares of labels 0 and 1 (present or not) and the positive-class weight."""
    agg = train.agg(F.count_if(F.col("label") == 0).cast("bigint").alias("n0"),
                    F.count_if(F.col("label") == 1).cast("bigint").alias("n1"))
    total = F.col("n0") + F.col("n1")
    weight = F.col("n0").cast("double") / F.greatest(F.col("n1"), F.lit(1)).cast("double")
    rows = F.array(F.struct(F.lit(0).alias("label"), F.col("n0").alias("count")),
                   F.struct(F.lit(1).alias("label"), F.col("n1").alias("count")))
    return agg.select(F.inline(rows), total.alias("total"), weight.alias("pos_weight")).select(
        "label", "count",
        F.coalesce(F.try_divide(F.col("count").cast("double"), F.col("total").cast("double")),
                   F.lit(0.0)).alias("share"),
        "pos_weight")


SPLIT_BUCKETS = 4096


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Assign ``side`` so that each label's test count is ``round(test_size * n)``.

    Rows are ordered by a seeded hash of their id, so the sides do not depend on partitioning.
    The cut is exact without ranking a whole class in one task: hash buckets are counted,
    the bucket holding each label's cut is found from the (tiny) bucket counts, and only the
    rows of that one bucket are ranked.
    """
    h = F.xxhash64(F.lit(seed), F.col("equipment_id"))
    keyed = df.select("*", h.alias("_h"), F.shiftrightunsigned(h, 52).alias("_b"))
    counts = keyed.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_label = Window.partitionBy("label").orderBy("_b")
    cum = counts.select(
        "label", "_b", "_n", F.sum("_n").over(per_label).alias("_upto"),
        F.sum("_n").over(Window.partitionBy("label")).alias("_total"))
    cut = cum.select("label", "_b", (F.col("_upto") - F.col("_n")).alias("_before"),
                     F.round(F.col("_total") * F.lit(test_size)).cast("bigint").alias("_k"))
    j = keyed.join(cut, ["label", "_b"], "inner")
    in_bucket = F.row_number().over(Window.partitionBy("label", "_b").orderBy("_h", "equipment_id"))
    ranked = j.select("*", (F.col("_before") + in_bucket).alias("_rank"))
    side = F.when(F.col("_rank") <= F.col("_k"), "test").otherwise("train")
    return ranked.select(*df.columns, side.alias("side"))


#: Row sampling depends on the partitions, so their number is fixed and the model repeatable.
TRAINING_PARTITIONS = 4
#: The session setting that asks for another number, for clusters and large training sets.
PARTITIONS_SETTING = "spark.millrace.training.partitions"


def train_gbt(train: DataFrame, pos_weight: float,
              partitions: int | None = None) -> GBTClassificationModel:
    """Fit the boosted trees with positive rows weighted by ``pos_weight``.

    Every boosting round scans the training rows a few times, so they are cached once, in
    ``partitions`` tasks, by default as many as the session's ``PARTITIONS_SETTING`` says.
    """
    partitions = partitions or int(train.sparkSession.conf.get(PARTITIONS_SETTING, str(TRAINING_PARTITIONS)))
    data = train.select(array_to_vector("features").alias("features"),
                        F.col("label").cast("double").alias("label"),
                        F.when(F.col("label") == 1, F.lit(pos_weight)).otherwise(F.lit(1.0))
                        .alias("weight"))
    cached = data.repartition(partitions, "features").persist()
    try:
        gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                            **GBT_PARAMS)
        return gbt.fit(cached)
    finally:
        cached.unpersist()


def score(model: GBTClassificationModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of failure for each row of ``df`` (which has an array ``features``)."""
    data = df.select(*keep, array_to_vector("features").alias("features"))
    out = model.transform(data)
    return out.select(*keep, vector_to_array("probability")[1].alias("probability"))


def heuristic_probability(failures_90d: Column) -> Column:
    """Fallback probability ``min(0.3 * failures, 1)`` from exact decimal arithmetic."""
    p = F.lit(0.3).cast("decimal(3,1)") * F.coalesce(failures_90d, F.lit(0)).cast("decimal(20,0)")
    return F.least(p, F.lit(1).cast("decimal(3,1)"))


def advice(p: Column) -> Column:
    expr = None
    for threshold, text in ADVICE:
        expr = (F.when(p >= threshold, text) if expr is None else expr.when(p >= threshold, text))
    return expr.otherwise(DEFAULT_ADVICE)


def recommendations(rows: DataFrame, p: Column, source: Column) -> DataFrame:
    """Advice rows: rounded probability, advice band, stored tier and the inputs shown."""
    tier = F.coalesce(F.col("risk_tier"), F.lit("unknown"))
    used = F.struct(F.col("equipment_age_days").cast("int").alias("equipment_age_days"),
                    F.col("failure_count_90d").cast("bigint").alias("failure_count_90d"),
                    F.col("days_since_maintenance").cast("int").alias("days_since_maintenance"),
                    F.col("equipment_type").alias("equipment_type"),
                    F.col("risk_tier").alias("risk_tier"))
    return rows.select(
        "equipment_id",
        F.round(p.cast("decimal(38,18)"), 3).cast("double").alias("failure_probability"),
        tier.alias("risk_tier"), advice(p).alias("recommendation"),
        used.alias("features_used"), source.alias("score_source"))


# ---------------------------------------------------------------- metrics


def _cells(scored: DataFrame, p: str = "probability", threshold: float = 0.5) -> DataFrame:
    pred = F.col(p) > threshold
    y = F.col("label") == 1
    return scored.agg(F.count_if(~y & ~pred).cast("bigint").alias("tn"),
                      F.count_if(~y & pred).cast("bigint").alias("fp"),
                      F.count_if(y & ~pred).cast("bigint").alias("fn"),
                      F.count_if(y & pred).cast("bigint").alias("tp"))


def _div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_matrix(scored: DataFrame, p: str = "probability") -> DataFrame:
    return _cells(scored, p)


def classification_metrics(scored: DataFrame, p: str = "probability") -> DataFrame:
    c = _cells(scored, p)
    tp, fp, fn, tn = (F.col(x) for x in ["tp", "fp", "fn", "tn"])
    precision, recall = _div(tp, tp + fp), _div(tp, tp + fn)
    return c.select(_div(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    _div(2 * precision * recall, precision + recall).alias("f1"))


def classification_report(scored: DataFrame, p: str = "probability") -> DataFrame:
    """Per class and averaged precision, recall, F1 and support; empty with one label."""
    c = _cells(scored, p)
    tp, fp, fn, tn = (F.col(x) for x in ["tp", "fp", "fn", "tn"])
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1, f1_0 = _div(2 * p1 * r1, p1 + r1), _div(2 * p0 * r0, p0 + r0)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1

    def row(name, pr, rc, f, sup):
        return F.struct(F.lit(name).alias("class_name"), pr.alias("precision"),
                        rc.alias("recall"), f.alias("f1"), sup.cast("bigint").alias("support"))

    def wavg(a, b):
        return _div(a * s0 + b * s1, n)

    rows = F.array(row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1),
                   row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
                   row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n))
    both = (s0 > 0) & (s1 > 0)
    return c.filter(both).select(F.inline(rows))


def roc_auc(scored: DataFrame, p: str = "probability") -> float:
    """Exact area under the ROC curve (ties count one half); 0.5 with a single class."""
    counts = scored.agg(F.count_if(F.col("label") == 1).alias("pos"),
                        F.count_if(F.col("label") == 0).alias("neg")).first()
    if not counts.pos or not counts.neg:
        return 0.5
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=p, labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.select(F.col(p).cast("double").alias(p),
                                                  F.col("label").cast("double").alias("label"))))


def auc_frame(spark: SparkSession, auc: float) -> DataFrame:
    return spark.createDataFrame([(auc,)], "auc double")
