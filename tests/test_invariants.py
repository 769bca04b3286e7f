"""Invariants of the jobs that have no single SQL answer."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelrisk.operators import geo
from parcelrisk.operators.splits import chronological_split, stratified_split
from parcelrisk.plans import restartable, scenario_jobs, tables
from parcelrisk.session import shared_path
from parcelrisk.streaming import feature_stream


def _haversine(a, b, c, d):
    p1, p2, l1, l2 = map(math.radians, (a, c, b, d))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(h, 1.0)))


@pytest.fixture(params=["pruning", "coarse-pruning", "growing"])
def search_mode(request, monkeypatch):
    if request.param == "growing":
        monkeypatch.setattr(geo, "PRUNE_MAX_CANDIDATES", 0)
    if request.param == "coarse-pruning":
        # Points are not halved: one coarse list holds many candidates.
        monkeypatch.setattr(geo, "FEW_POINTS", 1_000_000)
    return request.param


def test_search_compares_each_point_with_few_candidates():
    """5,000 sellers among 20,000 points: the lists of both hold the nearest one and hardly any other."""
    rng = np.random.default_rng(2)

    def vectors(n):
        lat, lng = np.radians(rng.uniform(-30, 5, n)), np.radians(rng.uniform(-70, -35, n))
        return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)

    points, sellers = vectors(20_000), vectors(5_000)
    rows, chosen = geo.nearest_pairs(points, sellers)
    assert len(rows) < 20_010 and np.array_equal(np.unique(rows), np.arange(20_000))
    nearest = (points[:500] @ sellers.T).argmax(axis=1)
    assert set(enumerate(nearest)) <= set(zip(rows, chosen))


def test_grid_nearest_equals_brute_force(spark, search_mode):
    rnd = random.Random(3)
    # Made-up points, including poles, the date line and shared seller points.
    cands = [(f"s{i:03d}", rnd.uniform(-60, 10), rnd.uniform(-80, -30)) for i in range(40)]
    cands += [("s900", 89.9, 179.9), ("s901", -89.9, -179.9), ("s902", cands[0][1], cands[0][2])]
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    pts += [(c[1], c[2]) for c in cands[:5]] + [(90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]
    cdf = spark.createDataFrame(cands, "seller_id string, seller_lat double, seller_lng double")
    pdf = spark.createDataFrame(pts, "lat double, lng double")
    got = {(r.lat, r.lng): (r.seller_id, r.distance_km) for r in geo.nearest_point(
        pdf, cdf, lat="lat", lng="lng", cand_lat="seller_lat", cand_lng="seller_lng",
        cand_id="seller_id").collect()}
    assert len(got) == len(set(pts))
    for p in set(pts):
        best = min((_haversine(p[0], p[1], c[1], c[2]), c[0]) for c in cands)
        sid, km = got[p]
        assert km == pytest.approx(best[0], abs=1e-6)
        assert sid == best[1] or _haversine(p[0], p[1], *[(c[1], c[2]) for c in cands if c[0] == sid][0]) \
            == pytest.approx(best[0], abs=1e-9)


def test_grid_nearest_with_a_hot_cell_equals_brute_force(spark, search_mode):
    """A third of the points sit in one small area, repeated; sellers cluster elsewhere."""
    rnd = random.Random(5)
    # Made-up coordinates.
    cands = [(f"s{i:03d}", rnd.uniform(-25, -20), rnd.uniform(-50, -45)) for i in range(60)]
    cands += [(f"t{i:03d}", rnd.uniform(-5, 0), rnd.uniform(-65, -60)) for i in range(5)]
    spread = [(rnd.uniform(-33, 5), rnd.uniform(-73, -35)) for _ in range(400)]
    hot = [(round(-23.55 + rnd.uniform(0, 0.02), 4), round(-46.63 + rnd.uniform(0, 0.02), 4))
           for _ in range(200)]
    pts = spread + hot + hot[:100]
    cdf = spark.createDataFrame(cands, "seller_id string, seller_lat double, seller_lng double")
    pdf = spark.createDataFrame(pts, "lat double, lng double").repartition(5)
    got = {(r.lat, r.lng): r.distance_km for r in geo.nearest_point(
        pdf, cdf, lat="lat", lng="lng", cand_lat="seller_lat", cand_lng="seller_lng",
        cand_id="seller_id").collect()}
    assert set(got) == set(pts)
    for p in set(pts):
        best = min(_haversine(p[0], p[1], c[1], c[2]) for c in cands)
        assert got[p] == pytest.approx(best, abs=1e-6)


def test_grid_nearest_without_candidates_is_empty(spark):
    pdf = spark.createDataFrame([(1.0, 1.0)], "lat double, lng double")
    cdf = spark.createDataFrame([("s", None, None)], "seller_id string, seller_lat double, seller_lng double")
    assert geo.nearest_point(pdf, cdf, lat="lat", lng="lng", cand_lat="seller_lat",
                             cand_lng="seller_lng", cand_id="seller_id").count() == 0


@pytest.fixture(scope="module")
def features(spark, sf001):
    return tables.feature_table(spark, sf001)


def test_stratified_split_sizes_and_repeatability(spark, features):
    a = stratified_split(features).select("order_id", "is_delayed", "split")
    b = stratified_split(features.repartition(3)).select("order_id", "is_delayed", "split")
    n = features.count()
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    t = math.ceil(0.2 * n)
    assert counts["test"] == t and counts["validation"] == math.ceil(0.2 * (n - t))
    assert sum(counts.values()) == n
    assert sorted(a.collect()) == sorted(b.collect())
    by = {(r.split, r.is_delayed): r["count"] for r in a.groupBy("split", "is_delayed").count().collect()}
    pos = sum(v for (s, k), v in by.items() if k == 1)
    assert abs(by.get(("test", 1), 0) - t * pos / n) <= 1


def test_chronological_split_orders_in_time(spark, features):
    s = chronological_split(features)
    n = features.count()
    assert s.where("split = 'train'").count() == int(n * 0.8)
    last_train = s.where("split = 'train'").agg(F.max("order_purchase_timestamp")).first()[0]
    first_test = s.where("split = 'test'").agg(F.min("order_purchase_timestamp")).first()[0]
    assert last_train <= first_test


def test_sample_is_exact_and_repeatable(spark, features):
    from parcelrisk.operators import reports

    a = reports.sample_orders(features, k=100)
    b = reports.sample_orders(features.repartition(5), k=100)
    assert a.count() == 100 and sorted(a.collect()) == sorted(b.collect())
    assert reports.sample_orders(features, k=10 ** 6).count() == features.count()


def _norm(df):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_stream_survives_restart_and_matches_batch(spark, sf001):
    """Orders arrive as several files; the stream stops after one and resumes."""
    root = shared_path(spark, "test_stream", unique=True)
    landing = os.path.join(root, "landing")
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet"))
    # Split the table into four files to arrive one by one.
    orders.repartition(4).write.parquet(landing)
    out, ck = os.path.join(root, "rows"), os.path.join(root, "ck")
    feature_stream.run_feature_stream(spark, sf001, landing, out, ck, files_per_batch=1)
    # A second start with the same checkpoint finds nothing new: no doubling.
    feature_stream.run_feature_stream(spark, sf001, landing, out, ck, files_per_batch=1)
    got = feature_stream.read_feature_stream(spark, out)
    want = tables.feature_table(spark, sf001).select(*feature_stream.STREAM_COLUMNS)
    assert _norm(got) == _norm(want)


def test_resumed_build_equals_uninterrupted(spark, sf001):
    root = shared_path(spark, "test_resume", unique=True)
    assert restartable.build_resumable(spark, sf001, root, stop_after="located_orders") is None
    path = restartable.build_resumable(spark, sf001, root)
    again = restartable.build_resumable(spark, sf001, root)
    assert path == again
    got = sorted(spark.read.parquet(path).select("order_id", "delay_days", "distance_km").collect())
    want = sorted(tables.feature_table(spark, sf001).select("order_id", "delay_days", "distance_km").collect())
    assert got == want


def test_defaults_are_typed_and_null_or_unk_without_history(spark):
    history = spark.createDataFrame([(None, 2.0, None, "7"), (None, 4.0, None, "x"), (None, None, None, "x")],
                                    "is_weekend int, distance_km double, route_pair string, distance_band string")
    form = spark.createDataFrame([(1,), (2,)], "scenario_id long")
    wanted = ["is_weekend", "distance_km", "route_pair", "distance_band", "customer_lat", "month"]
    got = scenario_jobs.scenarios.fill_default_features(form, history, wanted)
    assert sorted(map(tuple, got.collect())) == [(i, None, 3.0, "UNK", "7.0", 0.0, "0") for i in (1, 2)]
    assert [t for _, t in got.dtypes] == ["bigint", "double", "double", "string", "string", "double", "string"]


def test_stored_reading_lookups_equal_fresh_ones_and_are_reused(spark, odd_dir):
    from parcelrisk.sources.tables import read_table

    readings = read_table(spark, odd_dir, "geo_readings")
    for name, build in tables.READING_LOOKUPS.items():
        first = tables.stored_reading_lookup(spark, odd_dir, name)
        assert _norm(first) == _norm(build(readings)), name
        again = tables.stored_reading_lookup(spark, odd_dir, name)
        assert again.inputFiles() == first.inputFiles(), name


def test_stored_lookups_follow_the_readings(spark, odd_dir, tmp_path):
    """A changed readings table gets its own stored aggregates."""
    copy = str(tmp_path / "tables")
    for t in ("geo_readings", "merchants"):
        spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")).write.parquet(
            os.path.join(copy, f"{t}.parquet"))
    before = tables.stored_reading_lookup(spark, copy, "state_centroids")
    extra = spark.createDataFrame([(99999, 10.0, 20.0, "made up city", "made-up-state")],
                                  "geolocation_zip_code_prefix int, geolocation_lat double, "
                                  "geolocation_lng double, geolocation_city string, "
                                  "geolocation_state string")
    # A made-up reading in a new state, appended to the copy.
    extra.write.mode("append").parquet(os.path.join(copy, "geo_readings.parquet"))
    after = tables.stored_reading_lookup(spark, copy, "state_centroids")
    assert after.inputFiles() != before.inputFiles()
    assert after.where("state = 'made-up-state'").count() == 1
    assert before.where("state = 'made-up-state'").count() == 0
