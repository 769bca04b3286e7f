"""Dashboard and report jobs over the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import BAND_LABELS, WEEKDAYS
from ..operators import reports
from ..session import shared_path
from ..sources.tables import read_table
from . import tables
from .tables import days_sql, with_feature_table

# The dashboard slice these jobs report on.
SLICE_MONTHS = ["Feb", "Mar", "Nov"]
SLICE_WEEKDAYS = WEEKDAYS[:5]
SLICE_DISTANCE = (0.0, 1000.0)


def _ft(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.feature_table(spark, data_dir)


def _slice(ft: DataFrame) -> DataFrame:
    return reports.slice_orders(ft, SLICE_MONTHS, SLICE_WEEKDAYS, SLICE_DISTANCE)


_SLICE_WHERE = ("month IN ('Feb', 'Mar', 'Nov') AND day_of_week IN ('Monday', 'Tuesday', "
                "'Wednesday', 'Thursday', 'Friday') AND distance_km BETWEEN 0 AND 1000")


def slice_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slice(_ft(spark, data_dir)).select("order_id", "month", "day_of_week", "distance_km",
                                               "is_delayed", "delay_days")


SLICE_ORDERS_SQL = with_feature_table(
    "SELECT order_id, month, day_of_week, distance_km, is_delayed, delay_days FROM feature_table "
    "WHERE " + _SLICE_WHERE)

_KPI_SQL = ("SELECT avg(is_delayed) * 100.0 AS delayed_pct, avg(delay_days) AS avg_delay_days, "
            "median(delay_days) AS median_delay_days, CAST(count(*) AS BIGINT) AS orders FROM {src}")


def delay_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_kpis(_ft(spark, data_dir))


DELAY_KPIS_SQL = with_feature_table(_KPI_SQL.format(src="feature_table"))


def sliced_delay_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_kpis(_slice(_ft(spark, data_dir)))


SLICED_DELAY_KPIS_SQL = with_feature_table(
    _KPI_SQL.format(src="(SELECT * FROM feature_table WHERE " + _SLICE_WHERE + ")"))


def delay_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_weekday(_ft(spark, data_dir))


DELAY_BY_WEEKDAY_SQL = with_feature_table("""
SELECT CAST(d.i AS INTEGER) AS day_index, d.name AS day_of_week,
       CAST(count(f.order_id IS NOT NULL OR NULL) AS BIGINT) AS orders,
       avg(f.is_delayed) * 100.0 AS delayed_pct
FROM (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                            (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(i, name)) d
LEFT JOIN feature_table f ON f.day_of_week = d.name
GROUP BY d.i, d.name""")


def delay_by_purchase_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivery share by hour of purchase, every hour listed."""
    return reports.delay_by_purchase_hour(_ft(spark, data_dir))


DELAY_BY_PURCHASE_HOUR_SQL = with_feature_table("""
SELECT CAST(h.hour AS INTEGER) AS purchase_hour,
       CAST(count(f.order_id IS NOT NULL OR NULL) AS BIGINT) AS orders,
       avg(f.is_delayed) * 100.0 AS delayed_pct
FROM range(24) h(hour) LEFT JOIN feature_table f ON f.purchase_hour = h.hour
GROUP BY h.hour""")


def delay_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_month(_ft(spark, data_dir))


DELAY_BY_MONTH_SQL = with_feature_table("""
SELECT month_num, month, CAST(count(*) AS BIGINT) AS orders, avg(is_delayed) * 100.0 AS delayed_pct
FROM feature_table GROUP BY month_num, month""")


def duration_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_histogram(_ft(spark, data_dir))


DURATION_HISTOGRAM_SQL = with_feature_table("""
SELECT CAST(b.i AS INTEGER) AS bin, r.lo + b.i * r.w AS bin_start, r.lo + (b.i + 1) * r.w AS bin_end,
       CAST(count(v.delay_days) AS BIGINT) AS orders
FROM r CROSS JOIN (SELECT range AS i FROM range(50)) b
LEFT JOIN (SELECT delay_days FROM feature_table WHERE delay_days IS NOT NULL) v
  ON v.delay_days >= r.lo + b.i * r.w
 AND (v.delay_days < r.lo + (b.i + 1) * r.w OR (b.i = 49 AND v.delay_days <= r.hi))
GROUP BY b.i, r.lo, r.w""", extra_ctes="""
r0 AS (SELECT min(delay_days) AS mn, max(delay_days) AS mx FROM feature_table
       WHERE delay_days IS NOT NULL),
r1 AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
              CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r0 WHERE mn IS NOT NULL),
r AS (SELECT lo, hi, (hi - lo) / 50.0 AS w FROM r1)""")


# Points of the distance versus transit-time chart, which draws a sample of the slice.
SCATTER_POINTS = 4_000


def sliced_dashboard_charts_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Data of the slice's charts; the points of its scatter chart are written to ``path``."""
    orders = _slice(_ft(spark, data_dir))
    path = path or shared_path(spark, "scatter_points", unique=True)
    reports.sample_orders(orders, SCATTER_POINTS).write.mode("errorifexists").parquet(path)
    return reports.dashboard_charts(orders)


SLICED_DASHBOARD_CHARTS_SQL = with_feature_table("""
SELECT 'distribution' AS chart, CAST(b.i AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS label,
       r.lo + b.i * r.w AS bin_start, r.lo + (b.i + 1) * r.w AS bin_end,
       CAST(count(s.delay_days) AS BIGINT) AS orders, CAST(NULL AS DOUBLE) AS delayed_pct
FROM r CROSS JOIN (SELECT range AS i FROM range(50)) b
LEFT JOIN slice s ON s.delay_days >= r.lo + b.i * r.w
 AND (s.delay_days < r.lo + (b.i + 1) * r.w OR (b.i = 49 AND s.delay_days <= r.hi))
GROUP BY b.i, r.lo, r.w
UNION ALL
SELECT 'weekday', CAST(d.i AS INTEGER), d.name, NULL, NULL, CAST(count(s.order_id) AS BIGINT),
       avg(s.is_delayed) * 100.0
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
             (5, 'Saturday'), (6, 'Sunday')) d(i, name)
LEFT JOIN slice s ON s.day_of_week = d.name GROUP BY d.i, d.name
UNION ALL
SELECT 'month', CAST(month_num AS INTEGER), month, NULL, NULL, CAST(count(*) AS BIGINT),
       avg(is_delayed) * 100.0
FROM slice GROUP BY month_num, month""", extra_ctes="""
slice AS (SELECT * FROM feature_table WHERE """ + _SLICE_WHERE + """),
ends AS (SELECT min(delay_days) AS mn, max(delay_days) AS mx FROM slice),
r AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, (hi - lo) / 50.0 AS w FROM ends)""")


def top_lanes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_lanes(_ft(spark, data_dir))


_LANE_COUNTS = """
lanes AS (SELECT *, proxy_seller_state || ' -> ' || customer_state AS shipping_lane FROM {src}),
lane_counts AS (SELECT shipping_lane, CAST(count(*) AS BIGINT) AS orders FROM lanes GROUP BY 1),
top AS (SELECT shipping_lane, orders,
               CAST(row_number() OVER (ORDER BY orders DESC, shipping_lane) AS INTEGER) AS rank
        FROM lane_counts QUALIFY rank <= 12)"""

TOP_LANES_SQL = with_feature_table("SELECT shipping_lane, orders, rank FROM top",
                                   extra_ctes=_LANE_COUNTS.format(src="feature_table"))

_LANE_RISK_SELECT = """
SELECT l.shipping_lane, l.distance_band, avg(l.is_delayed) * 100.0 AS delayed_rate,
       avg(l.late_days_vs_estimate) AS avg_late_days, CAST(count(l.order_id) AS BIGINT) AS orders
FROM lanes l WHERE l.shipping_lane IN (SELECT shipping_lane FROM top)
  AND l.distance_band IS NOT NULL
GROUP BY 1, 2"""


def lane_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lane_risk(_ft(spark, data_dir))


LANE_RISK_SQL = with_feature_table(_LANE_RISK_SELECT,
                                   extra_ctes=_LANE_COUNTS.format(src="feature_table"))


def sliced_lane_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lane_risk(_slice(_ft(spark, data_dir)))


SLICED_LANE_RISK_SQL = with_feature_table(
    _LANE_RISK_SELECT,
    extra_ctes=_LANE_COUNTS.format(src="(SELECT * FROM feature_table WHERE " + _SLICE_WHERE + ")"))


def lane_risk_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lane_risk_matrix(_ft(spark, data_dir))


LANE_RISK_MATRIX_SQL = with_feature_table("""
SELECT t.rank AS lane_rank, t.shipping_lane,
  max(CASE WHEN r.distance_band = '0-50' THEN r.delayed_rate END) AS band_0_50,
  max(CASE WHEN r.distance_band = '50-150' THEN r.delayed_rate END) AS band_50_150,
  max(CASE WHEN r.distance_band = '150-300' THEN r.delayed_rate END) AS band_150_300,
  max(CASE WHEN r.distance_band = '300-600' THEN r.delayed_rate END) AS band_300_600,
  max(CASE WHEN r.distance_band = '600-1000' THEN r.delayed_rate END) AS band_600_1000,
  max(CASE WHEN r.distance_band = '1000+' THEN r.delayed_rate END) AS band_1000_plus
FROM top t LEFT JOIN risk r ON r.shipping_lane = t.shipping_lane
GROUP BY t.rank, t.shipping_lane""", extra_ctes=_LANE_COUNTS.format(src="feature_table")
    + ", risk AS (" + _LANE_RISK_SELECT + ")")


def lane_lateness_and_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lane_lateness_and_volume(_ft(spark, data_dir))


def _matrix_sql(metric: str) -> str:
    cells = ", ".join(f"max(CASE WHEN r.distance_band = '{b}' THEN CAST(r.{metric} AS DOUBLE) END) AS {c}"
                      for b, c in zip(BAND_LABELS, reports.BAND_COLUMNS))
    return (f"SELECT '{metric}' AS metric, t.rank AS lane_rank, t.shipping_lane, {cells} "
            "FROM top t LEFT JOIN risk r ON r.shipping_lane = t.shipping_lane GROUP BY t.rank, t.shipping_lane")


LANE_LATENESS_AND_VOLUME_SQL = with_feature_table(
    _matrix_sql("avg_late_days") + " UNION ALL " + _matrix_sql("orders"),
    extra_ctes=_LANE_COUNTS.format(src="feature_table") + ", risk AS (" + _LANE_RISK_SELECT + ")")


def delay_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_stages(_ft(spark, data_dir))


DELAY_STAGES_SQL = with_feature_table(f"""
SELECT proxy_seller_state || ' -> ' || customer_state AS shipping_lane, is_delayed, count(*) AS orders,
       avg({days_sql("order_purchase_timestamp", "order_approved_at")}) AS approval_days,
       avg({days_sql("order_approved_at", "order_delivered_carrier_date")}) AS handover_days,
       avg({days_sql("order_delivered_carrier_date", "order_delivered_customer_date")}) AS transport_days,
       avg(delay_days) AS avg_delay_days
FROM feature_table WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL GROUP BY 1, 2""")


def filter_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_domains(_ft(spark, data_dir))


FILTER_DOMAINS_SQL = with_feature_table("""
SELECT list_filter(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov',
                    'Dec'], lambda m: list_contains(ms, m)) AS months,
       list_filter(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'],
                   lambda d: list_contains(ds, d)) AS weekdays,
       max_distance_km, customer_states, seller_states
FROM (SELECT list_distinct(list(month)) AS ms, list_distinct(list(day_of_week)) AS ds,
             max(distance_km) AS max_distance_km,
             list_sort(list_distinct(list(customer_state))) AS customer_states,
             list_sort(list_distinct(list(proxy_seller_state))) AS seller_states
      FROM feature_table)""")


def sample_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sample_orders(_ft(spark, data_dir))


def cleaning_audit_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Compute the cleaning funnel and store it as a table."""
    audit = reports.cleaning_audit(
        read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "buyers"),
        read_table(spark, data_dir, "merchants"), read_table(spark, data_dir, "geo_readings"),
        _ft(spark, data_dir))
    path = path or shared_path(spark, "cleaning_audit", unique=True)
    audit.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CLEANING_AUDIT_SQL = with_feature_table("""
SELECT CAST(step AS INTEGER) AS step, metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 1 AS step, 'raw_orders' AS metric, (SELECT count(*) FROM shop_orders) AS value
  UNION ALL SELECT 2, 'raw_customers', (SELECT count(*) FROM buyers)
  UNION ALL SELECT 3, 'raw_sellers', (SELECT count(*) FROM merchants)
  UNION ALL SELECT 4, 'raw_geolocation_rows', (SELECT count(*) FROM geo_readings)
  UNION ALL SELECT 5, 'delivered_orders',
    (SELECT count(*) FROM shop_orders WHERE order_status = 'delivered')
  UNION ALL SELECT 6, 'target_ready_orders',
    (SELECT count(*) FROM shop_orders WHERE order_status = 'delivered'
       AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
       AND order_estimated_delivery_date IS NOT NULL)
  UNION ALL SELECT 7, 'distinct_geolocation_zips',
    (SELECT count(DISTINCT geolocation_zip_code_prefix) FROM geo_readings)
  UNION ALL SELECT 8, 'customer_zip_coverage_pct',
    (SELECT 100.0 * count(z.zip) / count(*) FROM buyers b LEFT JOIN
       (SELECT DISTINCT geolocation_zip_code_prefix AS zip FROM geo_readings) z
       ON b.customer_zip_code_prefix = z.zip)
  UNION ALL SELECT 9, 'seller_zip_coverage_pct',
    (SELECT 100.0 * count(z.zip) / count(*) FROM merchants m LEFT JOIN
       (SELECT DISTINCT geolocation_zip_code_prefix AS zip FROM geo_readings) z
       ON m.seller_zip_code_prefix = z.zip)
  UNION ALL SELECT 10, 'modelled_rows', (SELECT count(*) FROM feature_table)
  UNION ALL SELECT 11, 'delayed_pct',
    (SELECT coalesce(avg(is_delayed) * 100.0, 0.0) FROM feature_table))""")


def lane_risk_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lane_risk_by_month(_ft(spark, data_dir))


LANE_RISK_BY_MONTH_SQL = with_feature_table("""
SELECT l.shipping_lane, l.month_num, l.month, CAST(count(*) AS BIGINT) AS orders,
       avg(l.is_delayed) * 100.0 AS delayed_rate
FROM lanes l WHERE l.shipping_lane IN (SELECT shipping_lane FROM top)
GROUP BY 1, 2, 3""", extra_ctes=_LANE_COUNTS.format(src="feature_table"))


def seller_delay_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seller_delay_profile(_ft(spark, data_dir))


SELLER_DELAY_PROFILE_SQL = with_feature_table("""
SELECT proxy_seller_id, proxy_seller_state, CAST(count(*) AS BIGINT) AS orders,
       avg(is_delayed) * 100.0 AS delayed_pct, avg(late_days_vs_estimate) AS avg_late_days,
       avg(distance_km) AS avg_distance_km
FROM feature_table WHERE proxy_seller_id IS NOT NULL GROUP BY 1, 2""")
