"""Jobs over stored experiment results, feature weights and model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evaluation as ev
from ..session import shared_path
from ..sources.tables import read_table


def _scores(spark, data_dir):
    return read_table(spark, data_dir, "model_scores")


def _results(spark, data_dir):
    return read_table(spark, data_dir, "experiment_results")


def classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classify(_scores(spark, data_dir), _results(spark, data_dir))


CLASSIFY_SQL = """
SELECT s.experiment_id, s.order_id, s.split, s.score,
       coalesce(r.decision_threshold, 0.5) AS threshold,
       CAST(CASE WHEN s.score IS NULL THEN NULL
                 WHEN s.score >= coalesce(r.decision_threshold, 0.5) THEN 1 ELSE 0 END AS INTEGER)
         AS prediction
FROM model_scores s LEFT JOIN experiment_results r ON s.experiment_id = r.experiment_id
"""

_SWEEP_CTES = """
v AS (SELECT experiment_id, score, is_delayed FROM model_scores
      WHERE split = 'validation' AND score IS NOT NULL),
t AS (SELECT k / 100 AS threshold FROM range(10, 81, 2) r(k)),
c AS (SELECT v.experiment_id, t.threshold,
             CAST(count(*) FILTER (WHERE v.is_delayed = 1 AND v.score >= t.threshold) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE v.is_delayed <> 1 AND v.score >= t.threshold) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE v.is_delayed = 1 AND v.score < t.threshold) AS BIGINT) AS fn
      FROM v CROSS JOIN t GROUP BY 1, 2),
sweep AS (SELECT experiment_id, threshold, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
       FROM c)"""


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(_scores(spark, data_dir))


THRESHOLD_SWEEP_SQL = "WITH " + _SWEEP_CTES + " SELECT * FROM sweep"


def tune_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.tune_threshold(_scores(spark, data_dir))


TUNE_THRESHOLD_SQL = "WITH " + _SWEEP_CTES + """
SELECT experiment_id, threshold AS best_threshold, f1 AS best_f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY f1 DESC, threshold) AS rn
  FROM sweep) WHERE rn = 1
"""

_TEST_PRED_CTE = """
p AS (SELECT s.experiment_id, s.is_delayed, s.score,
             CASE WHEN s.score >= coalesce(r.decision_threshold, 0.5) THEN 1 ELSE 0 END AS pred
      FROM model_scores s LEFT JOIN experiment_results r ON s.experiment_id = r.experiment_id
      WHERE s.split = 'test' AND s.score IS NOT NULL)"""


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scores(spark, data_dir), _results(spark, data_dir))


CONFUSION_MATRIX_SQL = "WITH " + _TEST_PRED_CTE + """
SELECT e.experiment_id, CAST(c.a AS INTEGER) AS actual, CAST(c.b AS INTEGER) AS predicted,
       CAST(count(p.experiment_id) AS BIGINT) AS count
FROM (SELECT DISTINCT experiment_id FROM p) e
CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(a, b)
LEFT JOIN p ON p.experiment_id = e.experiment_id AND p.is_delayed = c.a AND p.pred = c.b
GROUP BY 1, 2, 3
"""


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(_scores(spark, data_dir), _results(spark, data_dir))


CLASSIFICATION_METRICS_SQL = "WITH " + _TEST_PRED_CTE + """,
k AS (SELECT experiment_id,
        CAST(count(*) FILTER (WHERE is_delayed = 0 AND pred = 0) AS BIGINT) AS tn,
        CAST(count(*) FILTER (WHERE is_delayed = 0 AND pred = 1) AS BIGINT) AS fp,
        CAST(count(*) FILTER (WHERE is_delayed = 1 AND pred = 0) AS BIGINT) AS fn,
        CAST(count(*) FILTER (WHERE is_delayed = 1 AND pred = 1) AS BIGINT) AS tp,
        avg(score) AS avg_score
      FROM p GROUP BY 1),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rec FROM k)
SELECT experiment_id, CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END
         AS accuracy,
       prec AS precision, rec AS recall,
       CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1_score,
       tn AS true_negative, fp AS false_positive, fn AS false_negative, tp AS true_positive,
       avg_score AS avg_predicted_delay_probability
FROM m
"""

_TIE_ORDER_SQL = """CASE WHEN model_name = 'Logistic Regression' AND feature_set = 'Without Distance' THEN 0
  WHEN model_name = 'XGBoost' AND feature_set = 'Without Distance' THEN 1
  WHEN model_name = 'Logistic Regression' AND feature_set = 'With Distance' THEN 2
  WHEN model_name = 'XGBoost' AND feature_set = 'With Distance' THEN 3 ELSE 4 END"""

_RANK_SQL = ("row_number() OVER (PARTITION BY run_id ORDER BY f1_score DESC, recall DESC, "
             "precision DESC, " + _TIE_ORDER_SQL + ", experiment_id)")


def rank_experiments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rank_experiments(_results(spark, data_dir))


RANK_EXPERIMENTS_SQL = f"""
SELECT experiment_id, run_id, model_name || ' | ' || feature_set AS experiment_key, f1_score,
       CAST({_RANK_SQL} AS INTEGER) AS rank
FROM experiment_results
"""


def record_run_metadata_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Summarise each run and store the summary as a table."""
    meta = ev.run_metadata(_results(spark, data_dir))
    path = path or shared_path(spark, "run_metadata", unique=True)
    meta.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


RECORD_RUN_METADATA_SQL = f"""
SELECT run_id, model_name || ' | ' || feature_set AS best_model, f1_score AS best_model_f1,
       coalesce(decision_threshold, 0.5) AS best_threshold,
       true_negative + false_positive + false_negative + true_positive AS test_rows,
       CAST(n AS BIGINT) AS experiments,
       {{'delay_days': 'order_delivered_customer_date - order_purchase_timestamp',
        'is_delayed': 'order_delivered_customer_date > order_estimated_delivery_date'}}
         AS target_definition
FROM (SELECT *, {_RANK_SQL} AS rk, count(*) OVER (PARTITION BY run_id) AS n
      FROM experiment_results) WHERE rk = 1
"""


def top_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.top_features(read_table(spark, data_dir, "feature_weights"))


TOP_FEATURES_SQL = """
SELECT experiment_id, feature, importance, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY importance DESC, feature) AS rk
  FROM feature_weights) WHERE rk <= 15
"""


def normalize_experiment_results_job(spark: SparkSession, data_dir: str,
                                     path: str | None = None) -> DataFrame:
    """Normalise stored results; write them as a table and as JSON records."""
    norm = ev.normalize_results(_results(spark, data_dir))
    path = path or shared_path(spark, "experiment_results", unique=True)
    norm.write.mode("overwrite").parquet(path + "/table")
    norm.write.mode("overwrite").json(path + "/json")
    return spark.read.parquet(path + "/table")


NORMALIZE_EXPERIMENT_RESULTS_SQL = """
SELECT experiment_id, run_id, model_name, feature_set, feature_columns,
       coalesce(decision_threshold, 0.5) AS threshold, accuracy, precision, recall, f1_score,
       true_negative, false_positive, false_negative, true_positive, avg_predicted_delay_probability
FROM experiment_results
"""
