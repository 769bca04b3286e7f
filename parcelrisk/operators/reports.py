"""Aggregates behind the delay dashboard and static reports.

Every report is a DataFrame-in, DataFrame-out aggregation.  Constant frames
(seven weekdays, fifty bins, six bands) are tiny and fixed, so they are
broadcast; everything that grows with the orders is aggregated with
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import BAND_LABELS, MONTHS, WEEKDAYS, days_between, shipping_lane
from ..functions.stats import exact_median
from ..functions.rows import with_row

TOP_LANES = 12
HISTOGRAM_BINS = 50
SAMPLE_SIZE = 5000
SAMPLE_SEED = 42

# Column names of the lane-by-band matrix, in band order.
BAND_COLUMNS = ["band_0_50", "band_50_150", "band_150_300", "band_300_600", "band_600_1000",
                "band_1000_plus"]


def slice_orders(df: DataFrame, months: Sequence[str] | None = None,
                 weekdays: Sequence[str] | None = None,
                 distance_range: tuple[float, float] | None = None) -> DataFrame:
    """Dashboard slice: months and weekdays in the given sets, distance in a closed range.

    ``None`` means no filter on that dimension; an empty set keeps no rows.
    A given range drops null distances.
    """
    cond = F.lit(True)
    if months is not None:
        cond = cond & (F.col("month").isin(list(months)) if months else F.lit(False))
    if weekdays is not None:
        cond = cond & (F.col("day_of_week").isin(list(weekdays)) if weekdays else F.lit(False))
    if distance_range is not None:
        lo, hi = distance_range
        cond = cond & F.col("distance_km").between(float(lo), float(hi))
    return df.where(cond)


def delay_kpis(df: DataFrame) -> DataFrame:
    """One row: delayed %, mean and exact median transit days, order count."""
    med = exact_median(df, [], ["delay_days"])
    agg = df.agg((F.avg("is_delayed") * 100.0).alias("delayed_pct"),
                 F.avg("delay_days").alias("avg_delay_days"),
                 F.count(F.lit(1)).alias("orders"))
    return with_row(agg, med).select(
        "delayed_pct", "avg_delay_days",
        F.col("delay_days_median").alias("median_delay_days"), "orders")


def delay_kpis_approx(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``delay_kpis`` in one pass, with a rank-bounded approximate median."""
    return df.agg((F.avg("is_delayed") * 100.0).alias("delayed_pct"),
                  F.avg("delay_days").alias("avg_delay_days"),
                  F.percentile_approx("delay_days", 0.5, accuracy).alias("median_delay_days"),
                  F.count(F.lit(1)).alias("orders"))


def _calendar_frame(spark, names: Sequence[str], index_col: str, name_col: str, start: int):
    rows = [(i + start, n) for i, n in enumerate(names)]
    return F.broadcast(spark.createDataFrame(rows, f"{index_col} int, {name_col} string"))


def delay_by_weekday(df: DataFrame) -> DataFrame:
    """Seven rows Monday..Sunday: order count and delayed %, null where empty."""
    days = _calendar_frame(df.sparkSession, WEEKDAYS, "day_index", "day_of_week", 0)
    agg = df.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("orders"),
                                        (F.avg("is_delayed") * 100.0).alias("delayed_pct"))
    return (days.join(agg, "day_of_week", "left")
            .select("day_index", "day_of_week", F.coalesce("orders", F.lit(0)).alias("orders"),
                    "delayed_pct")
            .orderBy("day_index"))


def delay_by_month(df: DataFrame) -> DataFrame:
    """Delayed % per month of year present, pooled across years."""
    return (df.groupBy("month_num", "month")
              .agg(F.count(F.lit(1)).alias("orders"),
                   (F.avg("is_delayed") * 100.0).alias("delayed_pct"))
              .orderBy("month_num"))


def delay_by_purchase_hour(df: DataFrame) -> DataFrame:
    """24 rows, hours 0..23 of purchase: order count and delayed %, null where empty."""
    hours = df.sparkSession.range(24).select(F.col("id").cast("int").alias("purchase_hour"))
    agg = df.groupBy("purchase_hour").agg(F.count(F.lit(1)).alias("orders"),
                                          (F.avg("is_delayed") * 100.0).alias("delayed_pct"))
    return (F.broadcast(hours).join(agg, "purchase_hour", "left")
            .select("purchase_hour", F.coalesce("orders", F.lit(0)).alias("orders"), "delayed_pct")
            .orderBy("purchase_hour"))


def duration_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS, column: str = "delay_days") -> DataFrame:
    """Counts in ``bins`` equal-width bins of ``column``; the last bin is closed.

    The range is one small aggregate, broadcast to the rows; each value is
    placed by arithmetic and then nudged across an edge if rounding put it on
    the wrong side of ``lo + i*w``, so inner edges belong to the upper bin.
    Without values all bins are there, with null edges and no orders.
    """
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    rng = rng.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    rng = rng.select("lo", "hi", ((F.col("hi") - F.col("lo")) / float(bins)).alias("w"))
    j = with_row(vals, rng)
    b = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))

    def edge(i):
        return F.col("lo") + i * F.col("w")

    b = (F.when((b > 0) & (F.col("v") < edge(b)), b - 1)
         .when((b < bins - 1) & (F.col("v") >= edge(b + 1)), b + 1)
         .otherwise(b))
    counts = j.select(b.alias("bin")).groupBy("bin").count()
    frame = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (with_row(frame, rng).join(counts, "bin", "left")
            .select("bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("orders"))
            .orderBy("bin"))


def dashboard_charts(df: DataFrame) -> DataFrame:
    """Transit-time distribution, delay by weekday and by month in one table, a row per chart position.

    The bin edges come from the given rows.  Without rows there are still 50 bins, with null edges,
    and seven weekdays, but no month.
    """
    no_edge, no_rate = F.lit(None).cast("double"), F.lit(None).cast("double")
    bins = duration_histogram(df).select(
        F.lit("distribution").alias("chart"), F.col("bin").alias("position"),
        F.lit(None).cast("string").alias("label"), "bin_start", "bin_end", "orders",
        no_rate.alias("delayed_pct"))

    def calendar(chart: str, rows: DataFrame, position: str, label: str) -> DataFrame:
        return rows.select(F.lit(chart).alias("chart"), F.col(position).cast("int").alias("position"),
                           F.col(label).alias("label"), no_edge.alias("bin_start"),
                           no_edge.alias("bin_end"), "orders", "delayed_pct")

    return (bins.unionByName(calendar("weekday", delay_by_weekday(df), "day_index", "day_of_week"))
            .unionByName(calendar("month", delay_by_month(df), "month_num", "month")))


def with_lane(df: DataFrame) -> DataFrame:
    return df.withColumn("shipping_lane", shipping_lane("proxy_seller_state", "customer_state"))


def top_lanes(df: DataFrame, k: int = TOP_LANES) -> DataFrame:
    """The k busiest lanes; equal counts ordered by lane text, which decides the cut."""
    counts = with_lane(df).groupBy("shipping_lane").agg(F.count(F.lit(1)).alias("orders"))
    top = counts.orderBy(F.desc("orders"), F.asc("shipping_lane")).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("orders"), F.asc("shipping_lane"))
    return top.select("shipping_lane", "orders", F.row_number().over(w).alias("rank"))


def lane_risk(df: DataFrame, k: int = TOP_LANES) -> DataFrame:
    """Delayed %, mean signed lateness and volume per (top lane, non-null band)."""
    lanes = with_lane(df)
    top = top_lanes(df, k).select("shipping_lane")
    return (lanes.join(F.broadcast(top), "shipping_lane", "left_semi")
            .where(F.col("distance_band").isNotNull())
            .groupBy("shipping_lane", "distance_band")
            .agg((F.avg("is_delayed") * 100.0).alias("delayed_rate"),
                 F.avg("late_days_vs_estimate").alias("avg_late_days"),
                 F.count("order_id").alias("orders")))


def lane_lateness_and_volume(df: DataFrame, k: int = TOP_LANES) -> DataFrame:
    """The lane matrix of mean signed lateness, then that of order counts, told apart by ``metric``."""
    parts = [lane_risk_matrix(df, metric, k).select(F.lit(metric).alias("metric"), "*") for metric in ("avg_late_days", "orders")]
    return parts[0].unionByName(parts[1])


def delay_stages(df: DataFrame) -> DataFrame:
    """Mean days that late and punctual orders of each lane spend in approval, handover and transport.

    Rows without an approval or carrier time are left out; times out of order count as they are, so
    the three stages add up to the whole transit time.
    """
    approved, handed = "order_approved_at", "order_delivered_carrier_date"
    return (with_lane(df).dropna(subset=[approved, handed]).groupBy("shipping_lane", "is_delayed").agg(
        F.count("*").alias("orders"),
        F.avg(days_between("order_purchase_timestamp", approved)).alias("approval_days"),
        F.avg(days_between(approved, handed)).alias("handover_days"),
        F.avg(days_between(handed, "order_delivered_customer_date")).alias("transport_days"),
        F.avg("delay_days").alias("avg_delay_days")))


def lane_risk_matrix(df: DataFrame, metric: str = "delayed_rate", k: int = TOP_LANES) -> DataFrame:
    """Top lanes by six fixed band columns of one lane-risk metric; empty cells null."""
    risk = lane_risk(df, k)
    ranks = top_lanes(df, k).select(F.col("rank").alias("lane_rank"), "shipping_lane")
    wide = (risk.groupBy("shipping_lane").pivot("distance_band", BAND_LABELS)
                .agg(F.first(metric)))
    wide = wide.select("shipping_lane", *[F.col(f"`{b}`").cast("double").alias(c)
                                          for b, c in zip(BAND_LABELS, BAND_COLUMNS)])
    return (F.broadcast(ranks).join(wide, "shipping_lane", "left")
            .select("lane_rank", "shipping_lane", *BAND_COLUMNS).orderBy("lane_rank"))


def filter_domains(df: DataFrame) -> DataFrame:
    """Values the slicing filters can offer, in calendar or code-point order."""
    agg = df.agg(F.collect_set("month").alias("m"), F.collect_set("day_of_week").alias("d"),
                 F.max("distance_km").alias("max_distance_km"),
                 F.sort_array(F.collect_set("customer_state")).alias("customer_states"),
                 F.sort_array(F.collect_set("proxy_seller_state")).alias("seller_states"))
    months = F.filter(F.array(*[F.lit(m) for m in MONTHS]), lambda m: F.array_contains(F.col("m"), m))
    days = F.filter(F.array(*[F.lit(d) for d in WEEKDAYS]), lambda d: F.array_contains(F.col("d"), d))
    return agg.select(months.alias("months"), days.alias("weekdays"), "max_distance_km",
                      "customer_states", "seller_states")


def sample_orders(df: DataFrame, k: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, k) rows without replacement, repeatable for a seed.

    Rows are ranked by a seeded hash of the order id, tie-broken by a hash of
    the whole row, and the k smallest kept: a top-k that Spark runs per
    partition and merges, independent of partitioning.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("order_id"), F.lit(""))))
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    ranked = df.select("order_id", "distance_km", "delay_days", "is_delayed",
                       key.alias("__k"), tie.alias("__t"))
    top = ranked.orderBy("__k", "__t").limit(k)
    return top.select("order_id", "distance_km", "delay_days", "is_delayed",
                      F.when(F.col("is_delayed") == 1, F.lit("Delayed")).otherwise(F.lit("On time"))
                      .alias("status"))


def cleaning_audit(orders: DataFrame, buyers: DataFrame, merchants: DataFrame, geo: DataFrame,
                   features: DataFrame) -> DataFrame:
    """Eleven-step data-cleaning funnel as (step, metric, value) rows."""
    from .geo import zip_coverage

    o = orders.agg(
        F.count(F.lit(1)).cast("double").alias("raw_orders"),
        F.count_if(F.col("order_status") == "delivered").cast("double").alias("delivered_orders"),
        F.count_if((F.col("order_status") == "delivered")
                   & F.col("order_purchase_timestamp").isNotNull()
                   & F.col("order_delivered_customer_date").isNotNull()
                   & F.col("order_estimated_delivery_date").isNotNull())
        .cast("double").alias("target_ready_orders"))
    c = buyers.agg(F.count(F.lit(1)).cast("double").alias("raw_customers"))
    s = merchants.agg(F.count(F.lit(1)).cast("double").alias("raw_sellers"))
    g = geo.agg(F.count(F.lit(1)).cast("double").alias("raw_geolocation_rows"),
                F.count_distinct("geolocation_zip_code_prefix").cast("double")
                .alias("distinct_geolocation_zips"))
    cov = zip_coverage(buyers, merchants, geo)
    cov = cov.agg(
        F.max(F.when(F.col("entity") == "customers", F.col("coverage_pct"))).alias("customer_zip_coverage_pct"),
        F.max(F.when(F.col("entity") == "sellers", F.col("coverage_pct"))).alias("seller_zip_coverage_pct"))
    f = features.agg(F.count(F.lit(1)).cast("double").alias("modelled_rows"),
                     F.coalesce(F.avg("is_delayed") * 100.0, F.lit(0.0)).alias("delayed_pct"))
    wide = with_row(with_row(with_row(with_row(with_row(o, c), s), g), cov), f)
    steps = ["raw_orders", "raw_customers", "raw_sellers", "raw_geolocation_rows",
             "delivered_orders", "target_ready_orders", "distinct_geolocation_zips",
             "customer_zip_coverage_pct", "seller_zip_coverage_pct", "modelled_rows", "delayed_pct"]
    stack = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(m).alias("metric"),
                 F.col(m).cast("double").alias("value"))
        for i, m in enumerate(steps)]))
    return wide.select(stack.alias("r")).select("r.step", "r.metric", "r.value")


def lane_risk_by_month(df: DataFrame, k: int = TOP_LANES) -> DataFrame:
    """Delayed % and volume per (top lane, month of year), pooled across years."""
    lanes = with_lane(df)
    top = top_lanes(df, k).select("shipping_lane")
    return (lanes.join(F.broadcast(top), "shipping_lane", "left_semi")
            .groupBy("shipping_lane", "month_num", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 (F.avg("is_delayed") * 100.0).alias("delayed_rate")))


def seller_delay_profile(df: DataFrame) -> DataFrame:
    """Per nearest (proxy) seller: orders, delayed %, mean signed lateness and distance."""
    return (df.where(F.col("proxy_seller_id").isNotNull())
            .groupBy("proxy_seller_id", "proxy_seller_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 (F.avg("is_delayed") * 100.0).alias("delayed_pct"),
                 F.avg("late_days_vs_estimate").alias("avg_late_days"),
                 F.avg("distance_km").alias("avg_distance_km")))
