"""How a shipment's lane and seller had performed by the time it was purchased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, micros_between
from ..functions.stats import with_running_sums
from ..session import materialize
from .features import DELIVERED_AT, PURCHASE

HISTORY_COLUMNS = ["order_id", "seller_id", "seller_source", "seller_state", "customer_state", PURCHASE, "is_delayed",
                   "lane_known", "lane_delayed_pct", "lane_avg_delay_days",
                   "seller_known", "seller_delayed_pct", "seller_avg_delay_days"]


def _moment(time: str) -> Column:
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time).alias("moment")


def known_before(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key and purchase time, how the key's rows delivered strictly before it turned out.

    Deliveries and purchases are first added up per key and moment; a delivery counts from the next
    moment on.  Running sums over the moments then replace a comparison of every two rows, and a
    busy key is cut into ranges of time.  Transit times are summed as whole microseconds.
    """
    rows = rows.dropna(subset=keys)

    def moments(time: str, **sums):
        return rows.select(*keys, _moment(time), *[v.alias(c) for c, v in sums.items()])

    none = F.lit(0).cast("long")
    done = moments(DELIVERED_AT, n=F.lit(1).cast("long"), late=F.col("is_delayed").cast("long"),
                   micros=micros_between(PURCHASE, DELIVERED_AT), asked=none)
    asked = moments(PURCHASE, n=none, late=none, micros=none, asked=F.lit(1).cast("long"))
    sums = ["n", "late", "micros"]
    steps = done.unionByName(asked).groupBy(*keys, "moment").agg(*[F.sum(c).alias(c) for c in (*sums, "asked")])
    before = with_running_sums(steps, keys, "moment", sums).where("asked > 0")
    n, late, micros = (F.col(f"{c}_upto") - F.col(c) for c in sums)
    return before.select(*keys, "moment", n.alias(f"{name}_known"),
                         F.when(n > 0, 100 * late / n).alias(f"{name}_delayed_pct"),
                         F.when(n > 0, micros / n / MICROS_PER_DAY).alias(f"{name}_avg_delay_days"))


def with_history(shipments: DataFrame) -> DataFrame:
    """Each shipment with the record of its lane (seller and buyer state) and of its seller so far.

    Only rows delivered before its purchase count, so nothing is learned from the future.  Shares and
    means are null without any.  The seller's record is null where the seller is not the one that
    shipped; a lane without a seller state has no record.
    """
    rows = materialize(shipments.withColumn("moment", _moment(PURCHASE)), "shipments")
    lanes = known_before(rows, ["seller_state", "customer_state"], "lane")
    sellers = known_before(rows.where("seller_source = 'shipping'"), ["seller_id"], "seller")
    sellers = sellers.withColumn("seller_source", F.lit("shipping"))
    return (rows.join(lanes, ["seller_state", "customer_state", "moment"], "left")
            .join(sellers, ["seller_id", "seller_source", "moment"], "left")
            .withColumn("lane_known", F.coalesce("lane_known", F.lit(0))).select(*HISTORY_COLUMNS))
