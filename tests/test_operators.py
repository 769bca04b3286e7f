"""Edge cases of single operators on tiny tables built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from parcelrisk.functions import columns as C
from parcelrisk.functions.stats import exact_median, modal_value
from parcelrisk.operators import evaluation as ev
from parcelrisk.operators import features as feat
from parcelrisk.operators import geo, reports
from parcelrisk.operators.splits import _ceil_fraction, largest_remainder


def one(df):
    return df.collect()[0]


def test_haversine_reference_points(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (0.0, 0.0, None, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(C.haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.195080, abs=1e-6)
    assert got[1] == pytest.approx(20015.114442, abs=1e-6)
    assert got[2] is None


def test_distance_bands_are_right_closed(spark):
    vals = [0.0, 50.0, 50.001, 1000.0, 1000.1, None, -1.0, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r[0] for r in df.select(C.distance_band("d")).collect()]
    assert got == ["0-50", "0-50", "50-150", "600-1000", "1000+", None, None, None]


def test_label_compares_full_timestamps(spark):
    est = dt.datetime(2018, 3, 1)
    df = spark.createDataFrame([(est, est), (est + dt.timedelta(seconds=1), est), (None, est)],
                               "d timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(feat.delay_label("d", "e")).collect()]
    assert got == [0, 1, 0]


def test_zero_duration_kept_negative_dropped(spark):
    t = dt.datetime(2018, 1, 1, 10)
    df = spark.createDataFrame([("a", t, t, t), ("b", t, t - dt.timedelta(seconds=1), t)],
                               "order_id string, order_purchase_timestamp timestamp_ntz, "
                               "order_delivered_customer_date timestamp_ntz, "
                               "order_estimated_delivery_date timestamp_ntz")
    kept = feat.valid_durations(feat.with_durations(df)).select("order_id").collect()
    assert [r[0] for r in kept] == ["a"]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 3, 3, 12),)], "order_purchase_timestamp timestamp_ntz")
    r = one(feat.with_calendar(df))
    assert (r.day_of_week, r.month, r.month_num, r.purchase_hour, r.is_weekend) == ("Saturday", "Mar", 3, 12, 1)


def test_route_and_lane_keys(spark):
    df = spark.createDataFrame([("RJ", "SP"), (None, "SP"), ("SP", None)], "c string, s string")
    got = df.select(C.route_pair("c", "s"), C.state_match("c", "s"), C.shipping_lane("s", "c")).collect()
    assert tuple(got[0]) == ("RJ->SP", 0, "SP -> RJ")
    assert got[1][0] is None and got[1][1] == 0
    assert tuple(got[2])[:2] == ("SP->UNK", 0)


def test_parse_zip_text(spark):
    df = spark.createDataFrame([("01310-100",), (" 1310 ",), ("abc",), ("n/a",), ("",), (None,)], "z string")
    assert [r[0] for r in df.select(C.parse_zip_text("z")).collect()] == [1310100, 1310, None, None, None, None]


def test_strip_handles_unicode_space(spark):
    df = spark.createDataFrame([("  Sao Paulo\t",), ("  X  ",)], "c string")
    assert [r[0] for r in df.select(C.city_key("c")).collect()] == ["sao paulo", "x"]


def test_median_even_count_and_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("b", None)],
                               "k string, v double")
    got = {r.k: r.v_median for r in exact_median(df, ["k"], ["v"]).collect()}
    assert got == {"a": 2.5, "b": 5.0}
    assert one(exact_median(df.where("k = 'x'"), [], ["v"])).v_median is None


def test_median_matches_sorted_values_on_many_rows(spark):
    import random

    rnd = random.Random(7)
    vals = [rnd.choice([rnd.gauss(0, 1), 3.0, -2.0]) for _ in range(20001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(7)
    s = sorted(vals)
    assert one(exact_median(df, [], ["v"])).v_median == s[len(s) // 2]


def test_hot_group_median_and_mode_match_brute_force(spark):
    """One key holds 40% of the rows, with heavy repeats and nulls; all groups are exact."""
    import random
    import statistics

    rnd = random.Random(11)
    rows = []
    for i in range(30000):
        k = "hot" if i % 5 < 2 else f"k{rnd.randrange(50)}"
        v = None if rnd.random() < 0.05 else rnd.choice([round(rnd.gauss(0, 3), 2), 1.5, 1.5, -4.0])
        rows.append((k, v, rnd.choice(["x", "y", "z", None])))
    df = spark.createDataFrame(rows, "k string, v double, c string").repartition(9)
    groups = {}
    for k, v, c in rows:
        groups.setdefault(k, ([], []))
        if v is not None:
            groups[k][0].append(v)
        if c is not None:
            groups[k][1].append(c)
    got = {r.k: r.v_median for r in exact_median(df, ["k"], ["v"]).collect()}
    assert got == {k: statistics.median(vs) for k, (vs, _) in groups.items()}
    modes = {r.k: r.m for r in modal_value(df, ["k"], "c", "m").collect()}

    def brute_mode(cs):
        counts = {c: cs.count(c) for c in set(cs)}
        return min(counts, key=lambda c: (-counts[c], c))

    assert modes == {k: brute_mode(cs) for k, (_, cs) in groups.items()}


def test_mode_ignores_nulls_and_prefers_smallest(spark):
    df = spark.createDataFrame([(1, c) for c in ["b", "a", "b", "a", None, None, None]], "z int, c string")
    assert one(modal_value(df, ["z"], "c", "m")).m == "a"


def test_nearest_seller_tie_goes_to_lowest_id(spark):
    buyers = spark.createDataFrame([(1.0, 1.0)], "customer_lat double, customer_lng double")
    sellers = spark.createDataFrame([("s2", "SP", 0.0, 0.0), ("s1", "RJ", 0.0, 0.0), ("s3", "MG", 5.0, 5.0)],
                                    "seller_id string, seller_state string, seller_lat double, seller_lng double")
    r = one(geo.nearest_seller(buyers, sellers))
    assert (r.proxy_seller_id, r.proxy_seller_state) == ("s1", "RJ")


def test_fill_uses_median_of_located_rows(spark):
    rows = spark.createDataFrame(
        [("o1", 1.0, 1.0, 10.0, "s", "SP"), ("o2", 1.0, 1.0, 10.0, "s", "SP"),
         ("o3", 2.0, 2.0, 40.0, "t", "RJ"), ("o4", None, None, None, None, None)],
        "order_id string, customer_lat double, customer_lng double, distance_km double, "
        "proxy_seller_id string, proxy_seller_state string")
    got = {r.order_id: r for r in geo.fill_missing_distance(rows).collect()}
    assert got["o4"].distance_km == 10.0 and got["o4"].proxy_seller_state == "UNK"
    assert got["o4"].proxy_seller_id is None


def test_no_located_seller_leaves_distances_null(spark):
    rows = spark.createDataFrame([("o1", 1.0, 1.0, None, None, None), ("o2", None, None, None, None, None)],
                                 "order_id string, customer_lat double, customer_lng double, "
                                 "distance_km double, proxy_seller_id string, proxy_seller_state string")
    got = geo.fill_missing_distance(rows).collect()
    assert all(r.distance_km is None and r.proxy_seller_state == "UNK" for r in got)


def test_holiday_listed_twice_flags_once(spark):
    orders = spark.createDataFrame([("o1", dt.datetime(2000, 4, 21, 9))],
                                   "order_id string, order_purchase_timestamp timestamp_ntz")
    cal = spark.createDataFrame([(dt.date(2000, 4, 21), "a"), (dt.date(2000, 4, 21), "b")],
                                "holiday_date date, holiday_name string")
    got = feat.with_holiday_flag(orders, cal).collect()
    assert len(got) == 1 and got[0].is_holiday == 1


def test_weekday_report_always_has_seven_rows(spark):
    df = spark.createDataFrame([("Monday", 1), ("Monday", 0), ("Friday", 1)], "day_of_week string, is_delayed int")
    got = reports.delay_by_weekday(df).collect()
    assert [r.day_of_week for r in got][0] == "Monday" and len(got) == 7
    sunday = got[6]
    assert sunday.orders == 0 and sunday.delayed_pct is None


def test_histogram_edges_and_constant_values(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (50.0,)], "delay_days double")
    got = reports.duration_histogram(df).collect()
    assert len(got) == 50 and sum(r.orders for r in got) == 4
    assert got[1].orders == 1 and got[2].orders == 1 and got[49].orders == 1
    const = spark.createDataFrame([(3.0,), (3.0,)], "delay_days double")
    got = reports.duration_histogram(const).collect()
    assert sum(r.orders for r in got) == 2 and got[0].bin_start == 2.5


def test_split_quotas_reproduce_published_sizes():
    n = 96_470
    t = _ceil_fraction(n, 0.2)
    v = _ceil_fraction(n - t, 0.2)
    assert (n - t - v, v, t) == (61_740, 15_436, 19_294)
    assert largest_remainder(3, {0: 1, 1: 1}) == {0: 2, 1: 1}


def test_threshold_tuning_examples(spark):
    scores = spark.createDataFrame(
        [(1, "a", "validation", 0.9, 1), (1, "b", "validation", 0.7, 1),
         (1, "c", "validation", 0.6, 0), (1, "d", "validation", 0.2, 0),
         (2, "e", "validation", 0.5, 0)],
        "experiment_id bigint, order_id string, split string, score double, is_delayed int")
    got = {r.experiment_id: r.best_threshold for r in ev.tune_threshold(scores).collect()}
    assert got == {1: 0.62, 2: 0.10}
    sweep = ev.threshold_sweep(scores).where("experiment_id = 1").collect()
    assert len(sweep) == 36 and 0.7 in {r.threshold for r in sweep}


def test_metrics_from_published_counts(spark):
    df = spark.createDataFrame([(15769, 1960, 847, 718)],
                               "true_negative bigint, false_positive bigint, false_negative bigint, "
                               "true_positive bigint")
    r = one(ev.metrics_from_counts(df))
    assert (round(r.accuracy, 6), round(r.precision, 6), round(r.recall, 6), round(r.f1_score, 6)) == \
        (0.854514, 0.268111, 0.458786, 0.338440)


def test_confusion_matrix_has_four_cells_with_one_class(spark):
    scores = spark.createDataFrame([(7, "a", "test", 0.9, 0), (7, "b", "test", None, 1)],
                                   "experiment_id bigint, order_id string, split string, score double, "
                                   "is_delayed int")
    results = spark.createDataFrame([(7, 0.5)], "experiment_id bigint, decision_threshold double")
    got = ev.confusion_matrix(scores, results).collect()
    assert len(got) == 4 and sum(r["count"] for r in got) == 1


def test_nan_is_not_a_valid_band(spark):
    assert one(spark.range(1).select(C.distance_band(F.lit(math.nan))))[0] is None
