"""Raw-table validation, delivery promises and returning buyers on small tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from parcelrisk.operators.promises import suggest_promises
from parcelrisk.operators.repurchase import next_purchases, repurchase_curve
from parcelrisk.operators.validation import failing_rows, validation_report

START = dt.datetime(2024, 5, 1)


def test_next_purchase_of_another_order_equals_a_search_through_all(spark):
    rnd = random.Random(4)

    def moment():
        return START + dt.timedelta(hours=6 * rnd.randrange(60))

    purchases = {(rnd.choice("ab"), rnd.choice("xyz"), moment()) for _ in range(60)} | {
        ("c", "x", moment()) for _ in range(9)} | {("d", "x", START), ("d", "y", START), ("d", "z", START)}
    deliveries = {(rnd.choice("abcde"), rnd.choice("xyzw"), moment()) for _ in range(300)} | {("d", "x", START)}
    types = "person string, order_id string, at timestamp_ntz"
    got = next_purchases(spark.createDataFrame(sorted(deliveries), types), spark.createDataFrame(sorted(purchases), types)).collect()
    assert len(got) == len(deliveries)
    for row in got:
        later = [at for person, order, at in purchases if person == row.person and order != row.order_id and at > row.at]
        assert row.back_at == min(later, default=None), row


def test_repurchase_curve_counts_the_unreturned_while_they_are_observed(spark):
    day = dt.timedelta(days=1)
    orders = spark.createDataFrame(
        [("1", "o1", START), ("1", "o2", START + 12 * day), ("2", "o3", START), ("3", "o4", START + 30 * day), (None, "o5", START)],
        "customer_id string, order_id string, order_purchase_timestamp timestamp_ntz")
    buyers = spark.createDataFrame([("1", "ann"), ("2", "bob"), ("3", "eve")], "customer_id string, customer_unique_id string")
    features = spark.createDataFrame(
        [("ann", "o1", START + 2 * day, 0), ("ann", "o1", START + 2 * day, 0), ("bob", "o3", START + 5 * day, 0),
         ("eve", "o4", START + 31 * day, 0), (None, "o5", START, 0), ("ann", "o2", START + 29 * day, 1)],
        "customer_unique_id string, order_id string, order_delivered_customer_date timestamp_ntz, is_delayed int")
    assert [tuple(r) for r in repurchase_curve(features, orders, buyers).collect()] == [(0, 10, 2, 1, 50.0)]
    assert repurchase_curve(features.limit(0), orders, buyers).count() == 0


def test_promise_at_midnight_and_lanes_without_train_rows(spark):
    def order(split, seller, hours, late, promised=20.0):
        bought = START + dt.timedelta(hours=10)
        return split, seller, "SP", bought, START + dt.timedelta(hours=hours), late, promised

    types = ("split string, proxy_seller_state string, customer_state string, order_purchase_timestamp timestamp_ntz, "
             "order_delivered_customer_date timestamp_ntz, is_delayed int, promised_lead_days double")
    rows = [order("train", "RJ", 8 * 24 + 14, 0), order("train", "RJ", 48, 0), order("train", "MG", 72, 1), order("train", "MG", 96, 0),
            order("test", "RJ", 9 * 24, 0), order("test", "RJ", 9 * 24 + 1, 1), order("test", "BA", 24, 0)]
    got = {r.shipping_lane: r for r in suggest_promises(spark.createDataFrame(rows, types)).collect()}
    # A quarter of all train rows is late, so both orders of a lane must arrive in time.
    assert (got["RJ -> SP"].lead_days, got["MG -> SP"].lead_days) == (9, 4)
    assert (got["RJ -> SP"].old_delayed_pct, got["RJ -> SP"].new_delayed_pct) == (50.0, 50.0)
    assert abs(got["RJ -> SP"].new_promised_days - (9 - 10 / 24)) < 1e-9
    assert (got["BA -> SP"].train_orders, got["BA -> SP"].lead_days) == (0, 4)
    assert got["MG -> SP"].test_orders == 0 and got["MG -> SP"].new_promised_days is None
    untrained = suggest_promises(spark.createDataFrame(rows[4:], types)).collect()
    assert {(r.lead_days, r.new_delayed_pct, r.new_promised_days) for r in untrained} == {(None, None, None)}


def test_failing_rows_name_their_check_and_keep_their_copies(spark):
    tables = {
        "merchants": spark.createDataFrame([("a", 1, "X", "SP"), ("a", 1, "X", "SP"), ("a", 2, "X", "SP"), ("b", None, "Y", None)],
                                           "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"),
        "geo_readings": spark.createDataFrame([(1,), (None,)], "geolocation_zip_code_prefix int"),
    }
    failing = failing_rows(tables, "merchants").unionByName(failing_rows(tables, "geo_readings"))
    report = {tuple(r)[:3]: tuple(r)[3:] for r in validation_report(tables, failing).collect()}
    assert len(report) == 9
    assert report["merchants", "repeated", "*"] == (4, 1)
    assert report["merchants", "conflicting", "seller_id"] == (4, 3)
    assert report["merchants", "unmatched", "seller_zip_code_prefix"] == (4, 1)
    assert report["merchants", "missing", "seller_state"] == (4, 1)
    assert report["merchants", "missing", "seller_id"] == (4, 0)
    assert report["geo_readings", "missing", "geolocation_zip_code_prefix"] == (2, 1)
    unmatched = failing.where(F.col("check_name") == "unmatched").first()
    assert unmatched.raw_row == '{"seller_id":"a","seller_zip_code_prefix":2,"seller_city":"X","seller_state":"SP"}'
