"""Order-level jobs: status filter, completeness, durations, label and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import distance_band, route_pair, shipping_lane, state_match
from ..operators import features as feat
from ..session import shared_path
from ..sources.tables import read_table
from . import tables
from .tables import BAND_SQL, days_sql

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date"]


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.delivered_orders(read_table(spark, data_dir, "shop_orders"))


def delivered_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(spark, data_dir)


DELIVERED_ORDERS_SQL = f"SELECT {', '.join(ORDER_COLUMNS)} FROM shop_orders WHERE order_status = 'delivered'"


def _delivered_with_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.with_buyers(_delivered(spark, data_dir), read_table(spark, data_dir, "buyers"))


def enrich_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its buyer's columns (left join on customer_id).

    Orders without a buyer keep null buyer columns; a buyer id stored twice
    gives the order once per buyer row, as a plain join does.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    buyers = read_table(spark, data_dir, "buyers")
    return feat.with_buyers(orders, buyers).select(*ORDER_COLUMNS, *BUYER_COLUMNS)


BUYER_COLUMNS = ["customer_unique_id", "customer_zip_code_prefix", "customer_city",
                 "customer_state"]
ENRICH_ORDERS_SQL = f"""
SELECT {', '.join('o.' + c for c in ORDER_COLUMNS)}, {', '.join('b.' + c for c in BUYER_COLUMNS)}
FROM shop_orders o LEFT JOIN buyers b ON o.customer_id = b.customer_id
"""


def complete_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.complete_orders(_delivered_with_buyers(spark, data_dir)).select(
        "order_id", "customer_id", "customer_state", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date")


COMPLETE_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, b.customer_state, o.order_purchase_timestamp,
       o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM shop_orders o LEFT JOIN buyers b ON o.customer_id = b.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
  AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
  AND b.customer_state IS NOT NULL
"""


def valid_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.complete_orders(_delivered(spark, data_dir), require_state=False)
    df = feat.valid_durations(feat.with_durations(df))
    return df.select("order_id", "delay_days", "promised_lead_days")


VALID_DURATIONS_SQL = f"""
SELECT order_id, d AS delay_days, p AS promised_lead_days FROM (
  SELECT order_id,
         {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS d,
         {days_sql('order_purchase_timestamp', 'order_estimated_delivery_date')} AS p
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
WHERE d >= 0 AND p >= 0
"""


def delivery_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.with_durations(_delivered(spark, data_dir))
    return df.select("order_id", "delay_days", "late_days_vs_estimate", "promised_lead_days")


DELIVERY_DURATIONS_SQL = f"""
SELECT order_id,
       {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS delay_days,
       {days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')} AS late_days_vs_estimate,
       {days_sql('order_purchase_timestamp', 'order_estimated_delivery_date')} AS promised_lead_days
FROM shop_orders WHERE order_status = 'delivered'
"""


def delay_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivered(spark, data_dir).select("order_id", feat.delay_label().alias("is_delayed"))


DELAY_LABEL_SQL = """
SELECT order_id, CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)
                      AS INTEGER) AS is_delayed
FROM shop_orders WHERE order_status = 'delivered'
"""


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.with_calendar(read_table(spark, data_dir, "shop_orders"))
    return df.select("order_id", "day_of_week", "month", "month_num", "purchase_hour", "is_weekend")


CALENDAR_FEATURES_SQL = """
SELECT order_id, strftime(order_purchase_timestamp, '%A') AS day_of_week,
       strftime(order_purchase_timestamp, '%b') AS month,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month_num,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       CAST(CASE WHEN isodow(order_purchase_timestamp) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM shop_orders
"""


def holiday_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders")
    cal = read_table(spark, data_dir, "holiday_calendar")
    df = feat.with_holiday_flag(orders, cal)
    return df.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"),
                     "is_holiday")


HOLIDAY_FLAG_SQL = """
WITH d AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL)
SELECT o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(CASE WHEN d.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_holiday
FROM shop_orders o LEFT JOIN d ON CAST(o.order_purchase_timestamp AS DATE) = d.holiday_date
"""


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered order rows the label and features cannot use, with the first reason."""
    df = _delivered_with_buyers(spark, data_dir)
    return (df.select("order_id", "customer_id", feat.quarantine_reason().alias("reason"))
              .where(F.col("reason").isNotNull()))


def quarantine_invalid_orders_job(spark: SparkSession, data_dir: str,
                                  path: str | None = None) -> DataFrame:
    """Write quarantined rows to their own table, apart from the feature table."""
    path = path or shared_path(spark, "quarantine", unique=True)
    quarantine_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


QUARANTINE_INVALID_ORDERS_SQL = """
SELECT order_id, customer_id, reason FROM (
  SELECT o.order_id, o.customer_id,
    CASE WHEN o.order_purchase_timestamp IS NULL OR o.order_delivered_customer_date IS NULL
              OR o.order_estimated_delivery_date IS NULL THEN 'missing_time'
         WHEN b.customer_state IS NULL THEN 'missing_state'
         WHEN o.order_delivered_customer_date < o.order_purchase_timestamp THEN 'negative_transit'
         WHEN o.order_estimated_delivery_date < o.order_purchase_timestamp THEN 'negative_lead'
    END AS reason
  FROM shop_orders o LEFT JOIN buyers b ON o.customer_id = b.customer_id
  WHERE o.order_status = 'delivered')
WHERE reason IS NOT NULL
"""


def route_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = tables.base_table(spark, data_dir)
    return base.select("order_id", "customer_state", "proxy_seller_state",
                       route_pair("customer_state", "proxy_seller_state").alias("route_pair"),
                       state_match("customer_state", "proxy_seller_state").alias("seller_state_match"))


ROUTE_FEATURES_SQL = "WITH " + tables.BASE_TABLE_CTES + """
SELECT order_id, customer_state, proxy_seller_state,
       customer_state || '->' || coalesce(proxy_seller_state, 'UNK') AS route_pair,
       CAST(coalesce(customer_state = coalesce(proxy_seller_state, 'UNK'), false) AS INTEGER)
         AS seller_state_match
FROM base_table
"""


def distance_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = tables.base_table(spark, data_dir)
    return base.select("order_id", "distance_km", distance_band("distance_km").alias("distance_band"))


DISTANCE_BAND_SQL = "WITH " + tables.BASE_TABLE_CTES + f"""
SELECT order_id, distance_km, {BAND_SQL.format(d='distance_km')} AS distance_band FROM base_table
"""


def shipping_lane_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = tables.feature_table(spark, data_dir)
    return ft.select("order_id", shipping_lane("proxy_seller_state", "customer_state")
                     .alias("shipping_lane"))


SHIPPING_LANE_SQL = tables.with_feature_table(
    "SELECT order_id, proxy_seller_state || ' -> ' || customer_state AS shipping_lane FROM feature_table")
