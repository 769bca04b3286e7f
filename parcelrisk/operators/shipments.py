"""Shipments: orders with the sellers that really shipped them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import distance_band, haversine_km, route_pair, state_match

COPIED = ["customer_state", "customer_lat", "customer_lng", "promised_lead_days", "purchase_hour", "is_holiday",
          "is_weekend", "day_of_week", "month", "is_delayed"]
SHIPMENT_COLUMNS = ["order_id", "seller_id", "seller_source", "seller_state", "distance_km", "nearest_distance_km",
                    "distance_band", "route_pair", "seller_state_match", *COPIED]


def shipments(features: DataFrame, order_sellers: DataFrame, sellers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per feature row and known seller that shipped its order (``seller_source`` 'shipping').

    A feature row whose order has no known seller gives one row with its nearest seller ('nearest').
    ``order_sellers`` may repeat a pair once per item; ``sellers`` are located and hold each id once.
    When either end has no point, the distance to the nearest seller stands in.  ``keep`` names
    further feature columns to carry along.
    """
    items = order_sellers.where("order_id IS NOT NULL AND seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
    known = items.join(sellers.select("seller_id", "seller_state", "seller_lat", "seller_lng"), "seller_id")
    rows = features.join(known, "order_id", "left").withColumn("shipped", F.col("seller_id").isNotNull())

    def either(shipping, nearest):
        return F.when(F.col("shipped"), shipping).otherwise(nearest)

    apart = haversine_km("customer_lat", "customer_lng", "seller_lat", "seller_lng")
    rows = rows.withColumnsRenamed({"distance_km": "nearest_distance_km", "distance_band": "__band",
                                    "route_pair": "__route", "seller_state_match": "__match"})
    rows = rows.withColumn("distance_km", F.coalesce(apart, F.col("nearest_distance_km")))
    return rows.select(
        "order_id", either(F.col("seller_id"), F.col("proxy_seller_id")).alias("seller_id"),
        either(F.lit("shipping"), F.lit("nearest")).alias("seller_source"),
        either(F.col("seller_state"), F.col("proxy_seller_state")).alias("seller_state"),
        "distance_km", "nearest_distance_km",
        either(distance_band("distance_km"), F.col("__band")).alias("distance_band"),
        either(route_pair("customer_state", "seller_state"), F.col("__route")).alias("route_pair"),
        either(state_match("customer_state", "seller_state"), F.col("__match")).alias("seller_state_match"),
        *COPIED, *(keep or []))
