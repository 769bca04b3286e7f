"""Shipments, backlog, calibration, drift, backtest and open orders on small tables worked out by hand."""

import datetime as dt
import random

import pytest

from parcelrisk.functions.stats import with_running_sums
from parcelrisk.operators import calibration
from parcelrisk.operators.shipments import COPIED, shipments


def test_running_sums_match_a_plain_loop(spark):
    rnd = random.Random(1)
    rows = [(k, float(v), rnd.randrange(9)) for k in "ab" for v in rnd.sample(range(10_000), 700)]
    got = with_running_sums(spark.createDataFrame(rows, "k string, v double, n long"), ["k"], "v", ["n"]).collect()
    assert len(got) == 1400
    assert all(r.n_upto == sum(n for k, v, n in rows if k == r.k and v <= r.v) for r in got[::7])


def test_shipments_of_none_one_and_several_known_sellers(spark):
    copied = {"customer_state": "SP", "customer_lat": 0.0, "customer_lng": 0.0, "promised_lead_days": 9.0, "purchase_hour": 1,
              "is_holiday": 0, "is_weekend": 0, "day_of_week": "Monday", "month": "Jan", "is_delayed": 0}
    own = {"distance_km": 10.0, "proxy_seller_id": "near", "proxy_seller_state": "RJ", "distance_band": "0-50",
           "route_pair": "SP->RJ", "seller_state_match": 0}
    names = ["order_id", *own, *copied]
    rows = [(o, *own.values(), *copied.values()) for o in ("none", "one", "two", "two", "nowhere")]
    features = spark.createDataFrame(rows, names)
    items = spark.createDataFrame([("none", None), ("none", "gone"), ("one", "a"), ("one", "a"), ("two", "a"), ("two", "b"),
                                   ("nowhere", "c"), (None, "a")], "order_id string, seller_id string")
    sellers = spark.createDataFrame([("a", "SP", 0.0, 1.0), ("b", None, 0.0, 9.0), ("c", "MG", None, 1.0)],
                                    "seller_id string, seller_state string, seller_lat double, seller_lng double")
    got = sorted((r.order_id, r.seller_id, r.seller_source, r.seller_state or "", round(r.distance_km, 2), r.distance_band,
                  r.route_pair, r.seller_state_match) for r in shipments(features, items, sellers).collect())
    a = ("a", "shipping", "SP", 111.2, "50-150", "SP->SP", 1)
    b = ("b", "shipping", "", 1000.76, "1000+", "SP->UNK", 0)
    assert got == [("none", "near", "nearest", "RJ", 10.0, "0-50", "SP->RJ", 0),
                   ("nowhere", "c", "shipping", "MG", 10.0, "0-50", "SP->MG", 0),
                   ("one", *a), ("two", *a), ("two", *a), ("two", *b), ("two", *b)]
    assert set(COPIED) <= set(shipments(features, items, sellers).columns)


@pytest.mark.parametrize("most", [100_000, 10])
def test_calibration_matches_the_largest_smallest_mean(spark, monkeypatch, most):
    """With few scores allowed at once, the fit is pooled in ranges first."""
    monkeypatch.setattr(calibration, "RANGE_SCORES", most)
    rnd = random.Random(2)
    known = [(rnd.randrange(60) / 60, int(rnd.random() < 0.4)) for _ in range(150)]
    rows = [(1, "validation", s, y) for s, y in known] + [(1, "test", rnd.random() * 1.2 - 0.1, 0) for _ in range(80)]
    rows += [(2, "validation", 0.2, 0), (2, "validation", 0.4, 1), (2, "validation", 0.6, 0), (2, "validation", 0.8, 1)]
    rows += [(2, "test", 0.7, 1), (2, "test", 0.7, 1), (2, "test", None, 1), (3, "test", 0.5, 0), (2, "test", float("nan"), 0)]
    scores = spark.createDataFrame([(e, f"o{i}", split, s, y) for i, (e, split, s, y) in enumerate(rows)],
                                   "experiment_id long, order_id string, split string, score double, is_delayed int")
    got = {}
    for r in calibration.calibrate(scores).collect():
        got.setdefault(r.experiment_id, []).append((r.score, r.calibrated_probability))
    assert sorted(p for _, p in got[2] if p is not None) == pytest.approx([0.75, 0.75]) and len(got[2]) == 4 and got[3] == [(0.5, None)]

    ends = sorted({s for s, _ in known})

    def mean(a, b):
        inside = [y for s, y in known if a <= s <= b]
        return sum(inside) / len(inside)

    fit = {s: max(min(mean(a, b) for b in ends if b >= s) for a in ends if a <= s) for s in ends}
    assert len(got[1]) == 80
    for s, p in got[1]:
        low, high = max((e for e in ends if e <= s), default=ends[0]), min((e for e in ends if e >= s), default=ends[-1])
        share = (s - low) / (high - low) if high > low else 0
        assert p == pytest.approx(fit[low] + share * (fit[high] - fit[low]))


def day(n):
    return None if n is None else dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
