"""The training run: experiments, ranking, importance, saved model and lookups.

A run reads the raw tables once, stores the feature table, splits it into
exact stratified parts and fits two classifiers on two feature sets.  Each
experiment fits on train (to tune its threshold on validation) and refits
on train plus validation (to score the test part); the two fits do not
depend on each other, so all eight run as concurrent Spark jobs.

Everything a run produces is written under one run folder in the shared
folder, staged first and renamed into place at the end, so readers never
see half a run.  The folder is keyed by a fingerprint of the inputs: a
later job on the same inputs loads the stored run instead of training again.
"""

from __future__ import annotations

import json
import os
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators import lookups, reports
from ..operators import modeling as md
from ..operators.splits import stratified_split
from ..functions.rows import with_row
from ..session import materialize, shared_path
from ..sources import store
from ..sources.tables import read_table, table_path
from . import tables

MODELS = ["XGBoost", "Logistic Regression"]
EXPERIMENTS = [(m, fs) for fs in ("With Distance", "Without Distance") for m in MODELS]
RUN_INPUTS = ["shop_orders", "buyers", "merchants", "geo_readings", "holiday_calendar"]
# Bump when the meaning of a stored run changes.
RUN_FORMAT = "3"
COMPLETE = "_RUN_COMPLETE"

RESULT_COLUMNS = ["model_name", "feature_set", "feature_columns", "decision_threshold", "accuracy",
                  "precision", "recall", "f1_score", "true_negative", "false_positive",
                  "false_negative", "true_positive", "avg_predicted_delay_probability"]


@dataclass
class Fitted:
    model: object
    pre: md.Preprocessor


def _fit(model_name: str, features: list[str], data: DataFrame, prepared: Future, positive_weight: float,
         boosting: dict | None) -> Fitted:
    every, coded = prepared.result()
    pre = every.narrowed(features, scale=model_name != "XGBoost")
    if model_name == "XGBoost":
        return Fitted(md.train_boosted_trees(data, pre, positive_weight, params=boosting, coded=coded), pre)
    return Fitted(md.train_logistic(data, pre, coded=coded), pre)


def _scores(fitted: Fitted, df: DataFrame, exp_id: int, split: str) -> DataFrame:
    out = md.score(fitted.model, fitted.pre, df, keep=["order_id", "is_delayed"])
    return out.select(F.lit(exp_id).cast("bigint").alias("experiment_id"), "order_id",
                      F.lit(split).alias("split"), F.col("probability").alias("score"), "is_delayed")


def run_experiments(spark: SparkSession, features: DataFrame, boosting: dict | None = None,
                    workers: int = 8, split_path: str | None = None):
    """Fit, tune, refit and test the four experiments.

    Returns (results, fitted refits keyed by (model, feature set), split,
    row counts).  Only thresholds, counts and model parameters reach the
    driver.
    """
    if split_path:
        stratified_split(features).write.mode("overwrite").parquet(split_path)
        split = spark.read.parquet(split_path)
    else:
        split = materialize(stratified_split(features), "stratified_split")
    train = split.where(F.col("split") == "train")
    val = split.where(F.col("split") == "validation")
    test = split.where(F.col("split") == "test")
    train_val = split.where(F.col("split") != "test")
    n0, n1 = md.class_counts(train)
    # The refit keeps the boosting weight found on the smaller training set.
    positive_weight = md.boosting_positive_weight(n0, n1)

    jobs = {}
    # All feature sets are part of the largest, so the rows of a fit are coded once for its four models.
    with ThreadPoolExecutor(max_workers=2) as coding, ThreadPoolExecutor(max_workers=workers) as pool:
        parts = {name: (rows, coding.submit(md.code_rows, rows, md.FEATURE_SETS["With Distance"]))
                 for name, rows in (("final", train_val), ("tune", train))}
        for i, (model, fs) in enumerate(EXPERIMENTS):
            for name, part in parts.items():
                jobs[(i, name)] = pool.submit(_fit, model, md.FEATURE_SETS[fs], *part, positive_weight, boosting)
        fitted = {k: f.result() for k, f in jobs.items()}

    val_scores = None
    test_scores = None
    for i, _e in enumerate(EXPERIMENTS):
        v = _scores(fitted[(i, "tune")], val, i, "validation")
        t = _scores(fitted[(i, "final")], test, i, "test")
        val_scores = v if val_scores is None else val_scores.unionByName(v)
        test_scores = t if test_scores is None else test_scores.unionByName(t)
    # Both are read more than once, and scoring walks through every tree.
    val_scores = materialize(val_scores, "validation_scores")
    test_scores = materialize(test_scores, "test_scores")
    tuned = ev.tune_threshold(val_scores).select(
        "experiment_id", F.col("best_threshold").alias("decision_threshold"))
    metrics = ev.classification_metrics(test_scores, tuned)
    names = spark.createDataFrame(
        [(i, m, fs, md.FEATURE_SETS[fs]) for i, (m, fs) in enumerate(EXPERIMENTS)],
        "experiment_id bigint, model_name string, feature_set string, feature_columns array<string>")
    results = (names.join(tuned, "experiment_id").join(metrics, "experiment_id")
               .select(*RESULT_COLUMNS))
    counts = split.groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in counts}
    refits = {EXPERIMENTS[i]: fitted[(i, "final")] for i in range(len(EXPERIMENTS))}
    return results, refits, sizes


def rank_results(results: DataFrame) -> DataFrame:
    """Results ordered by F1, recall, precision (descending) and the fixed tie order."""
    tie = F.when((F.col("model_name") == "Logistic Regression") & (F.col("feature_set") == "Without Distance"), 0) \
        .when((F.col("model_name") == "XGBoost") & (F.col("feature_set") == "Without Distance"), 1) \
        .when((F.col("model_name") == "Logistic Regression") & (F.col("feature_set") == "With Distance"), 2) \
        .otherwise(3)
    return results.orderBy(F.desc("f1_score"), F.desc("recall"), F.desc("precision"), tie)


def run_folder(spark: SparkSession, data_dir: str) -> str:
    key = store.fingerprint(spark, [table_path(data_dir, t) for t in RUN_INPUTS])
    return shared_path(spark, "runs", f"v{RUN_FORMAT}-{tables.FEATURE_FORMAT}-{key}")


def build_lookups(spark: SparkSession, data_dir: str, history: DataFrame, out: str) -> dict:
    """Write ZIP, state and city centroids, fallbacks, option lists and the audit."""
    readings = read_table(spark, data_dir, "geo_readings")
    parts = {
        # The bundle keeps its own copy of the stored reading aggregates.
        **{name: tables.stored_reading_lookup(spark, data_dir, name)
           for name in ("zip_centroids", "zip_city_keys", "state_centroids", "city_centroids")},
        "history_fallbacks": lookups.history_fallbacks(history),
        "location_options": lookups.location_options(read_table(spark, data_dir, "buyers"),
                                                     read_table(spark, data_dir, "merchants")),
        "cleaning_audit": reports.cleaning_audit(
            read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "buyers"),
            read_table(spark, data_dir, "merchants"), readings, history),
    }
    paths = {}
    for name, df in parts.items():
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def train_run(spark: SparkSession, data_dir: str, run_dir: str | None = None,
              boosting: dict | None = None) -> str:
    """Run the whole training job unless a complete run for these inputs exists.

    Returns the run folder.
    """
    run_dir = run_dir or run_folder(spark, data_dir)
    if store.exists(spark, os.path.join(run_dir, COMPLETE)):
        return run_dir
    stage = f"{run_dir}.staging-{uuid.uuid4().hex[:8]}"
    ft = tables.write_feature_table(tables.feature_rows(spark, data_dir),
                                    os.path.join(stage, "feature_table"))
    results, refits, sizes = run_experiments(spark, ft, boosting,
                                             split_path=os.path.join(stage, "split"))
    results = materialize(results, "results")
    ranked = rank_results(results)
    ranked.coalesce(1).write.mode("overwrite").parquet(os.path.join(stage, "results"))
    ranked.coalesce(1).select(*[F.to_json(F.col(c)).alias(c) if c == "feature_columns" else F.col(c)
                                for c in RESULT_COLUMNS]) \
        .write.mode("overwrite").option("header", True).csv(os.path.join(stage, "results_csv"))
    ranked.coalesce(1).write.mode("overwrite").json(os.path.join(stage, "results_json"))

    boosted = refits[("XGBoost", "With Distance")]
    imp = md.feature_importance(boosted.model, boosted.pre)
    spark.createDataFrame(imp, "feature string, importance double").coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(stage, "importance"))

    best = ranked.first()
    key = (best["model_name"], best["feature_set"])
    threshold = best["decision_threshold"]
    md.save_model(spark, refits[key].model, refits[key].pre, os.path.join(stage, "best_model"))
    md.save_model(spark, boosted.model, boosted.pre, os.path.join(stage, "boosted_with_distance"))
    manifest = {
        "model_name": key[0], "feature_set": key[1],
        "feature_columns": md.FEATURE_SETS[key[1]],
        "numeric_features": refits[key].pre.numeric,
        "categorical_features": refits[key].pre.categorical,
        "threshold": threshold,
    }
    store.write_text(spark, os.path.join(stage, "best_model", "manifest.json"), json.dumps(manifest))

    total = sum(sizes.values())
    meta = spark.createDataFrame([(
        tables.NEAREST_SELLER_NOTE, total, sizes.get("train", 0), sizes.get("validation", 0),
        sizes.get("test", 0), f"{key[0]} | {key[1]}", float(best["f1_score"]),
        float(threshold) if threshold is not None else ev.DEFAULT_THRESHOLD)],
        "distance_proxy_note string, rows_modeled bigint, train_rows bigint, validation_rows bigint,"
        " test_rows bigint, best_model string, best_model_f1 double, best_threshold double")
    meta = meta.withColumn("target_definition", ev.target_definition())
    meta.coalesce(1).write.mode("overwrite").parquet(os.path.join(stage, "metadata"))
    build_lookups(spark, data_dir, ft, os.path.join(stage, "lookups"))

    store.write_text(spark, os.path.join(stage, COMPLETE), "ok")
    if not store.rename(spark, stage, run_dir):
        # Another job published the same run first; use theirs.
        if not store.exists(spark, os.path.join(run_dir, COMPLETE)):
            raise RuntimeError(f"could not publish training run to {run_dir}")
        store.remove_staged(spark, stage)
    return run_dir


@dataclass
class ModelBundle:
    model: object
    pre: md.Preprocessor
    manifest: dict
    importance: DataFrame
    results: DataFrame


def load_bundle(spark: SparkSession, run_dir: str) -> ModelBundle:
    """The stored best model with its feature list, threshold, importance and results."""
    path = os.path.join(run_dir, "best_model")
    model, pre = md.load_model(spark, path)
    manifest = json.loads(store.read_text(spark, os.path.join(path, "manifest.json")))
    return ModelBundle(model, pre, manifest,
                       spark.read.parquet(os.path.join(run_dir, "importance")),
                       spark.read.parquet(os.path.join(run_dir, "results")))


def bundle_threshold(bundle: ModelBundle) -> float:
    """Threshold of the bundle, else of the best results row, else 0.50."""
    t = bundle.manifest.get("threshold")
    if t is not None:
        return float(t)
    row = rank_results(bundle.results).first()
    if row is not None and row["decision_threshold"] is not None:
        return float(row["decision_threshold"])
    return ev.DEFAULT_THRESHOLD


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def train_delivery_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or load the stored run) and return the per-experiment test results."""
    run_dir = train_run(spark, data_dir)
    return spark.read.parquet(os.path.join(run_dir, "results")).select(*RESULT_COLUMNS)


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = train_run(spark, data_dir)
    return spark.read.parquet(os.path.join(run_dir, "importance")).orderBy(
        F.desc("importance"), F.asc("feature"))


def save_and_reload_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the stored best model and re-score its test rows.

    One row: the bundle's name, feature set and list, threshold, counts of
    importance and result rows, and the test F1 stored at training time next
    to the F1 the reloaded model reproduces on the stored test rows.
    """
    run_dir = train_run(spark, data_dir)
    bundle = load_bundle(spark, run_dir)
    threshold = bundle_threshold(bundle)
    test = spark.read.parquet(os.path.join(run_dir, "split")).where(F.col("split") == "test")
    scored = md.score(bundle.model, bundle.pre, test, keep=["order_id", "is_delayed"])
    labelled = scored.withColumn("score", F.col("probability")).withColumn(
        "prediction", ev.predict("probability", F.lit(threshold)))
    recomputed = ev.metrics_from_counts(ev.confusion_counts(labelled)).select(
        F.col("f1_score").alias("reloaded_f1"),
        (F.col("true_negative") + F.col("false_positive") + F.col("false_negative")
         + F.col("true_positive")).alias("test_rows"))
    stored = (bundle.results
              .where((F.col("model_name") == bundle.manifest["model_name"])
                     & (F.col("feature_set") == bundle.manifest["feature_set"]))
              .select(F.col("f1_score").alias("stored_f1")))
    info = spark.createDataFrame([(
        bundle.manifest["model_name"], bundle.manifest["feature_set"],
        bundle.manifest["feature_columns"], threshold)],
        "model_name string, feature_set string, feature_columns array<string>, threshold double")
    out = with_row(info, bundle.importance.agg(F.count(F.lit(1)).alias("importance_rows")))
    out = with_row(out, bundle.results.agg(F.count(F.lit(1)).alias("result_rows")))
    # The bundle's results hold one row per experiment, so one matches.
    return with_row(with_row(out, stored), recomputed)


def score_what_if_shipments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every what-if shipment with the stored best model."""
    from .scenario_jobs import ScenarioContext
    from ..operators import scenarios

    run_dir = train_run(spark, data_dir)
    bundle = load_bundle(spark, run_dir)
    history = spark.read.parquet(os.path.join(run_dir, "feature_table"))
    ctx = ScenarioContext(spark, data_dir, history=history, stored=os.path.join(run_dir, "lookups"))
    feats = ctx.features()
    wanted = bundle.manifest["feature_columns"]
    absent = [c for c in wanted if c not in feats.columns]
    if absent:
        defaults = scenarios.fill_default_features(feats, history, wanted)
        feats = feats.join(defaults, "scenario_id")
    threshold = bundle_threshold(bundle)
    scored = md.score(bundle.model, bundle.pre, feats,
                      keep=["scenario_id", "customer_location_tier", "seller_location_tier",
                            "distance_km"])
    out = scored.withColumn("threshold", F.lit(threshold)).withColumnRenamed(
        "probability", "delay_probability")
    out = scenarios.label_predictions(out, "delay_probability", threshold)
    return out.select("scenario_id", "customer_location_tier", "seller_location_tier",
                      "distance_km", "threshold", "delay_probability", "prediction", "confidence")


def build_location_lookups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the scoring lookups and the audit; list what was stored."""
    ft = tables.feature_table(spark, data_dir)
    out = shared_path(spark, "lookups", unique=True)
    paths = build_lookups(spark, data_dir, ft, out)
    frames = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("lookup"), F.lit(p).alias("path"), "rows")
              for name, p in paths.items()]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def training_run_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata of the training run: rows modelled, split sizes, best model, F1, threshold."""
    run_dir = train_run(spark, data_dir)
    return spark.read.parquet(os.path.join(run_dir, "metadata"))
