"""Whether buyers come back: the share that buys again within each number of days after a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, micros_between
from ..functions.rows import with_row
from ..session import materialize
from .features import DELIVERED_AT, PURCHASE


def _with_next(events: DataFrame, keys: list[str]) -> DataFrame:
    """Adds the next purchase after each event, and the next one of yet another order.

    Events have ``at``, ``order_id`` and ``bought``.  ``next`` is the first purchase later than the
    event and ``other`` the first one whose order is not that of ``next``.  For purchases,
    ``own_other`` is the first later one of another order than their own.  Purchases made at the same
    time follow each other by order id.
    """
    back = Window.partitionBy(*keys).orderBy(F.desc("at"), F.asc("bought"), F.desc("order_id"))
    before = back.rowsBetween(Window.unboundedPreceding, -1)
    purchase = F.struct("at", "order_id")
    events = events.withColumn("next", F.last(F.when(F.col("bought"), purchase), ignorenulls=True).over(before))
    change = F.when(F.col("bought") & (F.col("next.order_id") != F.col("order_id")), F.col("next"))
    return events.withColumn("change", change).withColumns({
        "other": F.last("change", ignorenulls=True).over(before),
        "own_other": F.last("change", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))}).drop("change")


def next_purchases(deliveries: DataFrame, purchases: DataFrame) -> DataFrame:
    """``deliveries`` (``person, order_id, at`` and more) with ``back_at``, the person's next purchase of another order.

    ``purchases`` are distinct ``person, order_id, at``.  Events are put in order within a person's
    day; the first purchases of later days come from a summary of at most two per day.  So a person
    with very many orders is spread over tasks by day.
    """
    day = F.to_date("at").alias("day")
    more = [c for c in deliveries.columns if c not in ("person", "order_id", "at")]
    events = purchases.select("person", day, "at", "order_id", F.lit(True).alias("bought")).unionByName(
        deliveries.select("person", day, "at", "order_id", F.lit(False).alias("bought"), *more), allowMissingColumns=True)
    placed = materialize(_with_next(events, ["person", "day"]), "purchases_by_day")

    firsts = placed.where("bought").groupBy("person", "day").agg(F.min(F.struct("at", "order_id", "own_other")).alias("f"))
    leading = firsts.select("person", "day", F.explode(F.array(F.struct("f.at", "f.order_id"), F.col("f.own_other"))).alias("p"))
    asked = placed.where("NOT bought").select("person", "day").distinct()
    day_end = F.expr("cast(date_add(day, 1) AS timestamp_ntz) - INTERVAL '0.000001' SECOND")
    steps = leading.where("p IS NOT NULL").select("person", "day", "p.*", F.lit(True).alias("bought")).unionByName(
        asked.select("person", "day", day_end.alias("at"), F.lit(None).cast("string").alias("order_id"), F.lit(False).alias("bought")))
    later = _with_next(steps, ["person"]).where("NOT bought").select(
        "person", "day", F.col("next").alias("later_next"), F.col("other").alias("later_other"))

    def another(first: str, second: str):
        return F.when(F.col(f"{first}.order_id") != F.col("order_id"), F.col(f"{first}.at")).otherwise(F.col(f"{second}.at"))

    return placed.where("NOT bought").join(later, ["person", "day"], "left").select(
        "person", "order_id", "at", *more,
        F.coalesce(another("next", "other"), another("later_next", "later_other")).alias("back_at"))


def repurchase_curve(features: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per ``is_delayed`` and number of days, how many deliveries were still observed and how many led to a return.

    A delivery ends at the person's next purchase of another order; without one it is observed until
    the latest purchase of all, and left out if it came after that.  ``returned_pct`` therefore does
    not suffer from recent deliveries, whose buyers had little time to return.  People are told apart
    by ``customer_unique_id``; rows without one are left out.
    """
    deliveries = features.select(F.col("customer_unique_id").alias("person"), "order_id", F.col(DELIVERED_AT).alias("at"),
                                 "is_delayed").dropna().distinct()
    owners = buyers.select("customer_id", F.col("customer_unique_id").alias("person")).dropna().distinct()
    purchases = (orders.select("customer_id", "order_id", F.col(PURCHASE).alias("at")).dropna().join(owners, "customer_id")
                 .select("person", "order_id", "at").distinct())
    followed = with_row(next_purchases(deliveries, purchases), orders.agg(F.max(PURCHASE).alias("latest")))
    days = F.floor(micros_between("at", F.coalesce("back_at", "latest")) / MICROS_PER_DAY)
    counts = (followed.where("back_at IS NOT NULL OR at <= latest").groupBy("is_delayed", days.alias("days"))
              .agg(F.count("*").alias("n"), F.count("back_at").alias("returned")))
    # One row per number of days is left.
    by_days = Window.partitionBy("is_delayed").orderBy("days")
    observed = counts.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return observed.select("is_delayed", "days", "at_risk", "returned", (100 * (1 - stayed)).alias("returned_pct"))
