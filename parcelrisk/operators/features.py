"""Order filters, labels and features of delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (days_between, distance_band, is_weekend, month_abbrev,
                                 route_pair, state_match, weekday_name)

DELIVERED = "delivered"
PURCHASE = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
REQUIRED_TIMES = [PURCHASE, DELIVERED_AT, ESTIMATED]

BUYER_COLUMNS = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'delivered' (case and spaces matter)."""
    return orders.where(F.col("order_status") == F.lit(DELIVERED))


def with_buyers(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Left join on customer_id; a repeated buyer id gives one row per buyer row.

    Null ids never match (SQL equality), so such orders keep null buyer columns.
    """
    b = buyers.withColumnRenamed("customer_id", "__cid")
    j = orders.join(b, orders["customer_id"] == b["__cid"], "left")
    return j.drop("__cid")


def complete_orders(df: DataFrame, require_state: bool = True) -> DataFrame:
    """Rows with all three times and, by default, a non-null customer_state."""
    cond = F.col(PURCHASE).isNotNull() & F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATED).isNotNull()
    if require_state:
        cond = cond & F.col("customer_state").isNotNull()
    return df.where(cond)


def with_durations(df: DataFrame) -> DataFrame:
    """delay_days (transit), late_days_vs_estimate (signed) and promised_lead_days."""
    return df.withColumns({
        "delay_days": days_between(PURCHASE, DELIVERED_AT),
        "late_days_vs_estimate": days_between(ESTIMATED, DELIVERED_AT),
        "promised_lead_days": days_between(PURCHASE, ESTIMATED),
    })


def delay_label(delivered_at="order_delivered_customer_date",
                estimated="order_estimated_delivery_date"):
    """1 when delivery is strictly after the estimate (full timestamps); else 0."""
    return F.coalesce((F.col(delivered_at) > F.col(estimated)).cast("int"), F.lit(0))


def with_calendar(df: DataFrame, ts: str = PURCHASE) -> DataFrame:
    """Weekday and month names, month number, hour and weekend flag, wall-clock."""
    return df.withColumns({
        "day_of_week": weekday_name(ts),
        "month": month_abbrev(ts),
        "month_num": F.month(ts),
        "purchase_hour": F.hour(ts),
        "is_weekend": is_weekend(ts),
    })


def with_holiday_flag(df: DataFrame, calendar: DataFrame, ts: str = PURCHASE,
                      out: str = "is_holiday") -> DataFrame:
    """is_holiday = 1 when the purchase date is a listed holiday.

    The calendar is de-duplicated to dates first, so a date with two holidays
    cannot double a row.  It covers a fixed span of years and does not grow
    with the orders, which is what makes the broadcast safe.
    """
    dates = calendar.select(F.col("holiday_date").alias("__hd")).where("__hd IS NOT NULL").distinct()
    j = df.join(F.broadcast(dates), F.to_date(F.col(ts)) == F.col("__hd"), "left")
    return j.withColumn(out, F.col("__hd").isNotNull().cast("int")).drop("__hd")


def with_route(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "route_pair": route_pair("customer_state", "proxy_seller_state"),
        "seller_state_match": state_match("customer_state", "proxy_seller_state"),
    })


def with_distance_band(df: DataFrame) -> DataFrame:
    return df.withColumn("distance_band", distance_band("distance_km"))


def valid_durations(df: DataFrame) -> DataFrame:
    """Drop impossible rows: delivered before purchase or promised before purchase."""
    return df.where((F.col("delay_days") >= 0) & (F.col("promised_lead_days") >= 0))


def quarantine_reason() -> F.Column:
    """First failing rule of a delivered order row joined to its buyer, or null."""
    return (F.when(F.col(PURCHASE).isNull() | F.col(DELIVERED_AT).isNull() | F.col(ESTIMATED).isNull(),
                   F.lit("missing_time"))
            .when(F.col("customer_state").isNull(), F.lit("missing_state"))
            .when(F.col(DELIVERED_AT) < F.col(PURCHASE), F.lit("negative_transit"))
            .when(F.col(ESTIMATED) < F.col(PURCHASE), F.lit("negative_lead")))


def build_features(base: DataFrame, calendar: DataFrame) -> DataFrame:
    """Base table to labelled feature rows of valid delivered orders."""
    df = complete_orders(base)
    df = with_durations(df)
    df = df.withColumn("is_delayed", delay_label())
    df = with_calendar(df)
    df = with_holiday_flag(df, calendar)
    df = with_route(df)
    df = with_distance_band(df)
    return valid_durations(df)
