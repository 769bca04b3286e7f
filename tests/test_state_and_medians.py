"""Medians by counts, durations without time zones, and jobs that keep their state."""

import datetime as dt
import os
import statistics

import pytest

from parcelrisk.functions import stats
from parcelrisk.functions.columns import days_between
from parcelrisk.functions.stats import exact_median, median_of_counts
from parcelrisk.operators import features as feat
from parcelrisk.operators.reports import dashboard_charts, duration_histogram
from parcelrisk.sources import store


def test_median_of_a_column_that_is_nearly_all_zeros(spark):
    df = spark.range(50_000).selectExpr("CASE WHEN id % 50 = 0 THEN id ELSE 0 END * 1.0D AS v")
    assert exact_median(df, [], ["v"]).first()[0] == 0.0


def test_median_of_counts_beyond_32_bits(spark):
    counts = spark.createDataFrame([(0, 1.0, 2**33), (0, 2.0, 2**33 - 1), (0, 3.0, 5)], "zone int, value double, n long")
    row = median_of_counts(counts, []).first()
    assert (row["lower"]["value"], row["upper"]["value"]) == (2.0, 2.0)


def test_counts_are_narrowed_in_rounds(spark, monkeypatch):
    """60,000 distinct values may only be sorted ten at a time: three rounds of counting come first."""
    real, rounds = stats.narrow, []
    monkeypatch.setattr(stats, "FEW_VALUES", 10)
    monkeypatch.setattr(stats, "narrow", lambda counts, keys: rounds.append(1) or real(counts, keys))
    rows = spark.range(60_000).selectExpr("id % 2 AS k", "IF(id = 1, -1, 0) AS zone", "IF(id = 1, NULL, id * 0.5D) AS value", "1 + id % 3 AS n")
    got = {r.k: (r.lower.value, r.upper.value) for r in median_of_counts(rows, ["k"]).collect()}
    for k in (0, 1):
        values = [i * 0.5 for i in range(k, 60_000, 2) for _ in range(1 + i % 3)]
        assert got[k] == (values[(len(values) - 1) // 2], values[len(values) // 2])
    assert len(rounds) >= 3
    whole = median_of_counts(rows.select("zone", "value", "n"), []).first()
    values = sorted(i * 0.5 for i in range(60_000) for _ in range(1 + i % 3))
    assert (whole.lower.value, whole.upper.value) == (values[(len(values) - 1) // 2], values[len(values) // 2])


def test_medians_with_a_third_of_the_rows_in_one_group(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 'hot', CAST(id % 40 AS STRING)) AS k", "id * 0.5D AS v")
    got = {r.k: r.v_median for r in exact_median(df, ["k"], ["v"]).collect()}
    assert got["hot"] == statistics.median(i * 0.5 for i in range(0, 30_000, 3))
    assert got["1"] == statistics.median(i * 0.5 for i in range(30_000) if i % 3 and i % 40 == 1)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_durations_and_labels_do_not_depend_on_the_time_zone(spark, zone):
    """In the second zone clocks skipped the hour after this midnight."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2017, 10, 15), dt.datetime(2017, 10, 15, 1))],
                                   "due timestamp_ntz, came timestamp_ntz")
        row = df.select(days_between("due", "came"), feat.delay_label("came", "due")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row[0], row[1]) == (1 / 24, 1)


def test_histogram_of_no_rows_has_all_bins(spark):
    rows = duration_histogram(spark.createDataFrame([], "delay_days double")).collect()
    assert [r.bin for r in rows] == list(range(50)) and all(r.orders == 0 and r.bin_start is None for r in rows)


def test_rename_does_not_move_into_an_existing_folder(spark, tmp_path):
    for name in ("new", "old"):
        spark.range(1).write.parquet(str(tmp_path / name))
    assert not store.rename(spark, str(tmp_path / "new"), str(tmp_path / "old"))
    assert (tmp_path / "new").exists() and not (tmp_path / "old" / "new").exists()


def order(order_id, status, delivered=None):
    day = dt.datetime(2018, 1, 1)
    return (order_id, "c", status, day, None, None, delivered, day)


def test_dashboard_charts_of_an_empty_slice(spark):
    """Fifty bins without edges, seven empty weekdays and no month."""
    empty = spark.createDataFrame([], "delay_days double, day_of_week string, month_num int, month string, is_delayed int")
    rows = dashboard_charts(empty).collect()
    assert sorted((r.chart, r.position) for r in rows) == (
        [("distribution", i) for i in range(50)] + [("weekday", i) for i in range(7)])
    assert all((r.bin_start, r.bin_end, r.orders, r.delayed_pct) == (None, None, 0, None) for r in rows)
