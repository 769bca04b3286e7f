"""Predictions, threshold choice, confusion counts and experiment ranking.

Scores tables grow with orders times experiments, so each of these is one
pass with partial aggregation keyed by experiment; the per-experiment
results that follow are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio

DEFAULT_THRESHOLD = 0.5
# Candidate decision thresholds k/100 for k = 10, 12, ..., 80.
THRESHOLD_STEPS = list(range(10, 81, 2))

# Order of experiments when metrics tie exactly.
EXPERIMENT_TIE_ORDER = [
    ("Logistic Regression", "Without Distance"),
    ("XGBoost", "Without Distance"),
    ("Logistic Regression", "With Distance"),
    ("XGBoost", "With Distance"),
]

TOP_FEATURES = 15


def thresholds() -> list[float]:
    return [k / 100 for k in THRESHOLD_STEPS]


def experiment_thresholds(results: DataFrame) -> DataFrame:
    """experiment_id and its decision threshold, 0.50 where none is stored."""
    return results.select("experiment_id", F.coalesce(F.col("decision_threshold"),
                                                      F.lit(DEFAULT_THRESHOLD)).alias("threshold"))


def predict(score: Column | str, threshold: Column | str) -> Column:
    """1 when score >= threshold (equality counts as delayed); null score gives null."""
    s = F.col(score) if isinstance(score, str) else score
    t = F.col(threshold) if isinstance(threshold, str) else threshold
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise((s >= t).cast("int"))


def with_predictions(scores: DataFrame, results: DataFrame) -> DataFrame:
    """Score rows plus their experiment's threshold and prediction.

    The results table has one row per experiment; AQE broadcasts it when its
    measured size allows.
    """
    thr = experiment_thresholds(results)
    j = scores.join(thr, "experiment_id", "left")
    t = F.coalesce(F.col("threshold"), F.lit(DEFAULT_THRESHOLD))
    return j.select(*scores.columns, t.alias("threshold"), predict("score", t).alias("prediction"))


def classify(scores: DataFrame, results: DataFrame) -> DataFrame:
    """Each score row with its experiment's threshold and prediction."""
    return with_predictions(scores, results).select(
        "experiment_id", "order_id", "split", "score", "threshold", "prediction")


def threshold_sweep(scores: DataFrame, split: str = "validation") -> DataFrame:
    """TP, FP, FN, precision, recall and F1 per experiment at each candidate threshold.

    One pass: each score is reduced to the index of the highest threshold it
    reaches, counts are taken per (experiment, label, index), and the counts
    at each threshold are suffix sums over that small table.
    """
    ts = thresholds()
    rows = scores.where((F.col("split") == split) & F.col("score").isNotNull())
    arr = F.array(*[F.lit(t) for t in ts])
    reach = F.size(F.filter(arr, lambda t: t <= F.col("score"))) - 1
    counts = (rows.select("experiment_id", F.col("is_delayed").alias("label"), reach.alias("j"))
                  .groupBy("experiment_id", "label", "j").count())
    # Each count row once per threshold of the fixed grid.
    grid = F.explode(F.array(*[F.struct(F.lit(i).cast("int").alias("k"),
                                        F.lit(float(t)).cast("double").alias("threshold"))
                               for i, t in enumerate(ts)]))
    per = (counts.select("*", grid.alias("__g")).select(*counts.columns, "__g.k", "__g.threshold")
           .groupBy("experiment_id", "k", "threshold")).agg(
        F.sum(F.when((F.col("label") == 1) & (F.col("j") >= F.col("k")), F.col("count")).otherwise(0))
        .alias("tp"),
        F.sum(F.when((F.col("label") != 1) & (F.col("j") >= F.col("k")), F.col("count")).otherwise(0))
        .alias("fp"),
        F.sum(F.when((F.col("label") == 1) & (F.col("j") < F.col("k")), F.col("count")).otherwise(0))
        .alias("fn"))
    return per.select(
        "experiment_id", "threshold",
        F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        F.col("fn").cast("bigint").alias("fn"),
        safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
        safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def tune_threshold(scores: DataFrame, split: str = "validation") -> DataFrame:
    """Per experiment, the threshold of best F1; the lowest wins ties (0.10 if all are 0)."""
    sweep = threshold_sweep(scores, split)
    best = F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("neg_t")))
    return (sweep.groupBy("experiment_id").agg(best.alias("b"))
            .select("experiment_id", (-F.col("b.neg_t")).alias("best_threshold"),
                    F.col("b.f1").alias("best_f1")))


def _test_predictions(scores: DataFrame, results: DataFrame, split: str) -> DataFrame:
    return with_predictions(scores.where((F.col("split") == split) & F.col("score").isNotNull()),
                            results)


def confusion_counts(labelled: DataFrame, label: str = "is_delayed",
                     prediction: str = "prediction", keys: list[str] | None = None) -> DataFrame:
    """TN, FP, FN, TP and mean score per group of ``keys`` (one aggregation)."""
    keys = keys or []
    lab, pred = F.col(label), F.col(prediction)
    aggs = [F.count_if((lab == 0) & (pred == 0)).alias("true_negative"),
            F.count_if((lab == 0) & (pred == 1)).alias("false_positive"),
            F.count_if((lab == 1) & (pred == 0)).alias("false_negative"),
            F.count_if((lab == 1) & (pred == 1)).alias("true_positive")]
    if "score" in labelled.columns:
        aggs.append(F.avg("score").alias("avg_predicted_delay_probability"))
    return labelled.groupBy(*keys).agg(*aggs) if keys else labelled.agg(*aggs)


def metrics_from_counts(df: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from the four counts; 0 on zero denominators."""
    tn, fp, fn, tp = (F.col(c) for c in ("true_negative", "false_positive", "false_negative",
                                         "true_positive"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return df.withColumns({
        "accuracy": safe_ratio(tp + tn, tp + tn + fp + fn),
        "precision": precision,
        "recall": recall,
    }).withColumn("f1_score", safe_ratio(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))


def confusion_matrix(scores: DataFrame, results: DataFrame, split: str = "test") -> DataFrame:
    """Four rows (actual, predicted) per experiment with scored rows; empty cells 0."""
    preds = _test_predictions(scores, results, split)
    counts = preds.groupBy("experiment_id", F.col("is_delayed").alias("actual"),
                           F.col("prediction").alias("predicted")).count()
    exps = preds.select("experiment_id").distinct()
    cells = F.explode(F.array(*[F.struct(F.lit(a).cast("int").alias("actual"),
                                         F.lit(b).cast("int").alias("predicted"))
                                for a, b in ((0, 0), (0, 1), (1, 0), (1, 1))]))
    grid = exps.select("experiment_id", cells.alias("__c")).select(
        "experiment_id", "__c.actual", "__c.predicted")
    return (grid.join(counts, ["experiment_id", "actual", "predicted"], "left")
            .select("experiment_id", "actual", "predicted",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def classification_metrics(scores: DataFrame, results: DataFrame, split: str = "test") -> DataFrame:
    preds = _test_predictions(scores, results, split)
    counts = confusion_counts(preds, keys=["experiment_id"])
    return metrics_from_counts(counts).select(
        "experiment_id", "accuracy", "precision", "recall", "f1_score", "true_negative",
        "false_positive", "false_negative", "true_positive", "avg_predicted_delay_probability")


def experiment_key(model: str = "model_name", feature_set: str = "feature_set") -> Column:
    return F.concat(F.col(model), F.lit(" | "), F.col(feature_set))


def _tie_order() -> Column:
    expr = None
    for i, (m, fs) in enumerate(EXPERIMENT_TIE_ORDER):
        cond = (F.col("model_name") == m) & (F.col("feature_set") == fs)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(EXPERIMENT_TIE_ORDER)))


def rank_experiments(results: DataFrame) -> DataFrame:
    """Rank within each run by F1, recall, precision (descending), then the fixed tie order."""
    w = Window.partitionBy("run_id").orderBy(
        F.desc("f1_score"), F.desc("recall"), F.desc("precision"), _tie_order(),
        F.asc("experiment_id"))
    return results.select("experiment_id", "run_id", experiment_key().alias("experiment_key"),
                          "f1_score", F.row_number().over(w).alias("rank"))


# Fixed description of the label, recorded with every run.
TARGET_DEFINITION = {
    "delay_days": "order_delivered_customer_date - order_purchase_timestamp",
    "is_delayed": "order_delivered_customer_date > order_estimated_delivery_date",
}


def target_definition() -> Column:
    return F.struct(F.lit(TARGET_DEFINITION["delay_days"]).alias("delay_days"),
                    F.lit(TARGET_DEFINITION["is_delayed"]).alias("is_delayed"))


def run_metadata(results: DataFrame) -> DataFrame:
    """One row per run: best experiment, its F1 and threshold, test size, experiment count."""
    w = Window.partitionBy("run_id").orderBy(
        F.desc("f1_score"), F.desc("recall"), F.desc("precision"), _tie_order(),
        F.asc("experiment_id"))
    ranked = results.withColumn("__rank", F.row_number().over(w)).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy("run_id")))
    best = ranked.where(F.col("__rank") == 1)
    return best.select(
        "run_id", experiment_key().alias("best_model"), F.col("f1_score").alias("best_model_f1"),
        F.coalesce(F.col("decision_threshold"), F.lit(DEFAULT_THRESHOLD)).alias("best_threshold"),
        (F.col("true_negative") + F.col("false_positive") + F.col("false_negative")
         + F.col("true_positive")).alias("test_rows"),
        F.col("__n").cast("bigint").alias("experiments"),
        target_definition().alias("target_definition"))


def top_features(weights: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """The k most important features per experiment; ties by feature text."""
    w = Window.partitionBy("experiment_id").orderBy(F.desc("importance"), F.asc("feature"))
    return (weights.select("experiment_id", "feature", "importance",
                           F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k))


def normalize_results(results: DataFrame) -> DataFrame:
    """Expose ``threshold``: decision_threshold renamed, 0.50 where null or absent."""
    if "decision_threshold" in results.columns:
        thr = F.coalesce(F.col("decision_threshold"), F.lit(DEFAULT_THRESHOLD))
    elif "threshold" in results.columns:
        thr = F.coalesce(F.col("threshold"), F.lit(DEFAULT_THRESHOLD))
    else:
        thr = F.lit(DEFAULT_THRESHOLD)
    cols = ["experiment_id", "run_id", "model_name", "feature_set", "feature_columns"]
    rest = ["accuracy", "precision", "recall", "f1_score", "true_negative", "false_positive",
            "false_negative", "true_positive", "avg_predicted_delay_probability"]
    return results.select(*[c for c in cols if c in results.columns],
                          thr.cast("double").alias("threshold"),
                          *[c for c in rest if c in results.columns])
