"""Delivery promises: how many days each lane needs to keep the usual share of late orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import days_between
from ..functions.rows import with_row
from ..session import materialize
from .features import DELIVERED_AT, PURCHASE
from .reports import with_lane


def days_needed() -> Column:
    """The smallest number of days after the purchase date whose first midnight is no earlier than the delivery."""
    midnight = F.to_date(DELIVERED_AT).cast("timestamp_ntz")
    days = F.date_diff(F.to_date(DELIVERED_AT), F.to_date(PURCHASE)) + (F.col(DELIVERED_AT) > midnight).cast("int")
    return F.greatest(days, F.lit(0))


def _shortest(counts: DataFrame, keys: list[str]) -> Column:
    """The least ``need`` of each key at which the train rows that need more are late no more often than usual."""
    longer = Window.partitionBy(*keys).orderBy(F.desc("need")).rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    late = F.coalesce(F.sum("train").over(longer), F.lit(0)).cast("decimal(19,0)")
    return F.when((F.sum("train").over(whole) > 0)
                  & (late * F.col("all_train").cast("decimal(19,0)")
                     <= F.col("all_late").cast("decimal(19,0)") * F.sum("train").over(whole).cast("decimal(19,0)")), F.col("need"))


def suggest_promises(orders: DataFrame) -> DataFrame:
    """Per lane, the shortest promise that would have kept the overall delayed share, and how later orders fare under it.

    ``orders`` are feature rows with ``split``: promises are chosen on 'train' and tested on the rest.
    Shares compare as exact fractions.  A lane without train rows takes the promise found over all of
    them.  Orders are counted per lane and number of days needed first, so all that follows is small.
    Orders without a lane share one row.
    """
    trained = F.col("split") == "train"
    tested = F.when(~trained, 1)
    start = F.to_date(PURCHASE).cast("timestamp_ntz")
    counts = materialize(with_lane(orders).groupBy("shipping_lane", days_needed().alias("need")).agg(
        F.count(F.when(trained, 1)).alias("train"), F.count(tested).alias("test"),
        F.coalesce(F.sum(F.when(trained, F.col("is_delayed"))), F.lit(0)).alias("train_late"),
        F.sum(tested * F.col("is_delayed")).alias("test_late"),
        F.sum(tested * F.col("promised_lead_days")).alias("promised"),
        F.sum(tested * days_between(start, PURCHASE)).alias("day_parts")), "promise_counts")
    usual = counts.agg(F.sum("train").alias("all_train"), F.sum("train_late").alias("all_late"))

    # A promise of no days at all is a candidate even where no order came that fast.
    none = counts.select("shipping_lane").distinct().select("shipping_lane", F.lit(0).alias("need"))
    lanes = with_row(counts.unionByName(none, allowMissingColumns=True).withColumn("train", F.coalesce("train", F.lit(0))), usual)
    overall = with_row(lanes.groupBy("need").agg(F.sum("train").alias("train")), usual)
    overall = overall.select(_shortest(overall, []).alias("lead")).agg(F.min("lead").alias("overall_lead"))

    found = lanes.withColumn("own", _shortest(lanes, ["shipping_lane"]))
    found = with_row(found.withColumn("own", F.min("own").over(Window.partitionBy("shipping_lane"))), overall)
    lead = F.coalesce("own", "overall_lead")
    test = F.sum("test")
    per_lane = found.withColumn("lead", lead).groupBy("shipping_lane").agg(
        F.sum("train").alias("train_orders"), F.first("lead").alias("lead_days"), test.alias("test_orders"),
        F.sum("test_late").alias("old_late"), F.sum(F.when(F.col("need") > F.col("lead"), F.col("test")).otherwise(0)).alias("new_late"),
        F.sum("promised").alias("promised"), F.sum("day_parts").alias("day_parts"))

    def mean(column) -> Column:
        return F.try_divide(column, F.col("test_orders"))

    known = F.col("lead_days").isNotNull()
    return per_lane.select(
        "shipping_lane", "train_orders", "lead_days", "test_orders",
        (100 * mean(F.col("old_late"))).alias("old_delayed_pct"),
        F.when(known, 100 * mean(F.col("new_late"))).alias("new_delayed_pct"),
        mean(F.col("promised")).alias("old_promised_days"),
        (F.col("lead_days") - mean(F.col("day_parts"))).alias("new_promised_days"))
