"""Model invariants on a short training run (few trees, so the suite stays quick)."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from parcelrisk.operators import modeling as md
from parcelrisk.plans import training
from parcelrisk.session import shared_path


@pytest.fixture(scope="module")
def run_dir(spark, sf001):
    return training.train_run(spark, sf001, run_dir=shared_path(spark, "test_run", unique=True),
                              boosting={"trees": 5})


def test_results_follow_from_counts(spark, run_dir):
    res = spark.read.parquet(os.path.join(run_dir, "results")).collect()
    meta = spark.read.parquet(os.path.join(run_dir, "metadata")).first()
    split = spark.read.parquet(os.path.join(run_dir, "split"))
    test = split.where("split = 'test'")
    delayed = test.where("is_delayed = 1").count()
    assert len(res) == 4
    for r in res:
        total = r.true_negative + r.false_positive + r.false_negative + r.true_positive
        assert total == meta.test_rows == test.count()
        assert r.true_positive + r.false_negative == delayed
        p = r.true_positive / (r.true_positive + r.false_positive) if r.true_positive + r.false_positive else 0.0
        assert r.precision == pytest.approx(p)
        assert 0.10 <= r.decision_threshold <= 0.80
    f1s = [r.f1_score for r in res]
    assert f1s == sorted(f1s, reverse=True)
    assert meta.rows_modeled == meta.train_rows + meta.validation_rows + meta.test_rows
    assert meta.test_rows == math.ceil(0.2 * meta.rows_modeled)


def test_importance_sums_to_one(spark, run_dir):
    imp = spark.read.parquet(os.path.join(run_dir, "importance"))
    assert imp.agg(F.sum("importance")).first()[0] == pytest.approx(1.0)
    names = {r.feature for r in imp.collect()}
    assert "distance_km" in names and any(n.startswith("month_") for n in names)


def test_reloaded_model_reproduces_stored_f1(spark, sf001, run_dir, monkeypatch):
    monkeypatch.setattr(training, "train_run", lambda *a, **k: run_dir)
    row = training.save_and_reload_model_job(spark, sf001).first()
    assert row.reloaded_f1 == pytest.approx(row.stored_f1)
    assert row.result_rows == 4


def test_scored_scenarios_are_labelled_and_repeatable(spark, sf001, run_dir, monkeypatch):
    monkeypatch.setattr(training, "train_run", lambda *a, **k: run_dir)
    a = training.score_what_if_shipments_job(spark, sf001)
    b = training.score_what_if_shipments_job(spark, sf001)
    rows = a.collect()
    assert len(rows) == spark.read.parquet(os.path.join(sf001, "what_if_shipments.parquet")).count()
    for r in rows:
        assert 0.0 <= r.delay_probability <= 1.0
        assert r.prediction == ("Delayed" if r.delay_probability >= r.threshold else "On time")
    assert sorted(a.collect()) == sorted(b.collect())


def test_logistic_matches_direct_newton_solution(spark):
    rng = np.random.default_rng(0)
    n = 400
    x = rng.normal(size=(n, 2))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=n) > 1.2).astype(int)
    rows = [(float(a), float(b), "k" if i % 3 else "m", int(t)) for i, ((a, b), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "purchase_hour double, promised_lead_days double, month string, "
                                     "is_delayed int")
    pre = md.fit_preprocessor(df, ["promised_lead_days", "purchase_hour"], ["month"], scale=True)
    model = md.train_logistic(df, pre)
    got = np.array([r.probability for r in md.score(model, pre, df, keep=["is_delayed"]).collect()])
    # Direct solution of 0.5 * ||w||^2 + sum_i s_i * logloss_i with an unpenalised intercept.
    feats = np.array([list(r.features) for r in pre.transform(df).collect()])
    xx = np.hstack([feats, np.ones((n, 1))])
    n1 = y.sum()
    s = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    w = np.zeros(xx.shape[1])
    pen = np.eye(xx.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xx @ w))
        grad = xx.T @ (s * (p - y)) + pen @ w
        hess = xx.T @ (xx * (s * p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    want = 1 / (1 + np.exp(-xx @ w))
    assert np.max(np.abs(got - want)) < 1e-4


def test_rows_coded_once_serve_models_with_fewer_columns(spark):
    rows = spark.createDataFrame([(1.0, 5.0, "a", None, 0), (None, 7.0, "b", "x", 1), (4.0, None, None, "y", 1)],
                                 "distance_km double, purchase_hour double, month string, route_pair string, is_delayed int")
    every, coded = md.code_rows(rows, ["distance_km", "purchase_hour", "month", "route_pair"])
    for scale in (False, True):
        own = md.fit_preprocessor(rows, ["purchase_hour"], ["route_pair"], scale=scale)
        part = every.narrowed(["purchase_hour", "route_pair"], scale)
        assert part == own
        names = ["number_0", "place_0"]
        assert sorted(coded.of(part).select(*names).collect()) == sorted(own.coded(rows).select(*names).collect())


def test_unseen_category_sets_no_slot(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "month string, promised_lead_days double")
    pre = md.fit_preprocessor(train, ["promised_lead_days"], ["month"], scale=False)
    other = spark.createDataFrame([("z", 3.0)], "month string, promised_lead_days double")
    arr = md.assemble_features(other, pre, md.category_table(train, pre), []).first().features
    assert arr == [3.0, 0.0, 0.0]
    assert list(pre.transform(other).first().features.toArray()) == arr


def test_vectors_equal_arrays_and_take_many_categories(spark):
    train = spark.range(100_050).selectExpr("if(id = 0, '', concat('k', id)) AS route_pair", "if(id % 3 = 0, NULL, id) AS distance_km",
                                            "CAST(NULL AS STRING) AS month", "CAST(NULL AS DOUBLE) AS customer_lat")
    pre = md.fit_preprocessor(train, ["distance_km", "customer_lat"], ["month", "route_pair"], scale=False)
    rows = train.where("distance_km = 7 OR distance_km IS NULL AND route_pair = 'k9'").withColumn("features", F.lit(1))
    got = pre.transform(rows, keep=["distance_km", "route_pair"]).collect()
    assert pre.slot_count() == 100_052
    slots = {name: i for i, name in enumerate(pre.vocab["route_pair"], 2)}
    for r in got:
        assert r.features.size == 100_052 and r.features[1] == 0.0
        assert r.features[0] == (7.0 if r.distance_km == 7 else pre.medians["distance_km"])
        assert list(r.features.indices[1:]) == [slots[r.route_pair]]
