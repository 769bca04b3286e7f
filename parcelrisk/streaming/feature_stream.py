"""Keep the feature table and lane volumes current while orders arrive as a stream.

Orders are read with Structured Streaming from a folder (or file glob) of
Parquet files, in file order, with no watermark: late and re-sent rows are
never dropped.  The geography is static, so the buyer point and nearest
seller of every order come from stream-static joins against lookups
materialised once when the stream starts.

Only one value changes meaning as rows arrive: the fill distance of orders
whose buyer has no point, the median over all located rows.  So the stream
stores rows without it, and readers apply the current median when they
read; earlier filled rows are thus restated whenever the median moves.

Durability: each stream has its own checkpoint folder (offsets and state),
and micro-batch outputs are written under their batch id, so a replayed
batch overwrites itself instead of adding rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import distance_band, route_pair, shipping_lane
from ..functions.stats import exact_median
from ..operators import features as feat
from ..plans import tables
from ..sources import store
from ..sources.tables import SCHEMAS, read_table, table_path
from ..functions.rows import with_row

STREAM_COLUMNS = ["order_id", "customer_state", "distance_km", "proxy_seller_state", "delay_days",
                  "late_days_vs_estimate", "is_delayed", "promised_lead_days", "distance_band",
                  "route_pair"]
# Order files taken into one micro-batch, so a first run does not hold a whole backlog.
FILES_PER_BATCH = 1_000


def order_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Orders as a stream with the declared schema; files are taken in name order.

    ``path`` is a folder of Parquet files, a glob, or a single file (which
    the file source needs as a glob matching just that file).
    """
    reader = spark.readStream.schema(SCHEMAS["shop_orders"]).option("latestFirst", "false")
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


class StaticGeography:
    """Buyer points and nearest sellers, stored once per version of their tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.customers = tables.stored_buyers(spark, data_dir)
        self.calendar = read_table(spark, data_dir, "holiday_calendar")

    def enrich(self, orders: DataFrame) -> DataFrame:
        """Delivered rows with buyer, point, nearest seller, label and features, before the fill.

        Keeps every delivered row (the fill median counts rows that later
        filters drop) and flags the ones the feature table keeps.
        """
        rows = feat.with_buyers(feat.delivered_orders(orders), self.customers)
        rows = feat.with_durations(rows)
        rows = feat.with_holiday_flag(rows, self.calendar)
        rows = feat.with_calendar(rows)
        located = (F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull()
                   & F.col("distance_km").isNotNull())
        keep = (F.col("order_purchase_timestamp").isNotNull()
                & F.col("order_delivered_customer_date").isNotNull()
                & F.col("order_estimated_delivery_date").isNotNull()
                & F.col("customer_state").isNotNull()
                & (F.col("delay_days") >= 0) & (F.col("promised_lead_days") >= 0))
        return rows.select(
            "order_id", "customer_state", located.alias("located"),
            F.when(located, F.col("distance_km")).alias("distance_km"),
            F.when(located, F.col("proxy_seller_id")).alias("proxy_seller_id"),
            F.when(located, F.col("proxy_seller_state")).otherwise(F.lit("UNK")).alias("proxy_seller_state"),
            "delay_days", "late_days_vs_estimate",
            feat.delay_label().alias("is_delayed"),
            "promised_lead_days", F.coalesce(keep, F.lit(False)).alias("kept"))


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Writing under the batch id makes a replayed batch replace itself.
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
    return write


def run_feature_stream(spark: SparkSession, data_dir: str, orders_path: str, out: str,
                       checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every available order file into ``out`` and stop."""
    geo_static = StaticGeography(spark, data_dir)
    stream = geo_static.enrich(order_stream(spark, orders_path, files_per_batch))
    q = (stream.writeStream.foreachBatch(_batch_writer(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_feature_stream(spark: SparkSession, out: str) -> DataFrame:
    """The current feature table: stored rows with today's fill applied."""
    rows = spark.read.parquet(out)
    med = exact_median(rows.where("located"), [], ["distance_km"]).select(
        F.col("distance_km_median").alias("__fill"))
    filled = with_row(rows.where("kept"), med).withColumn(
        "distance_km", F.when(F.col("located"), F.col("distance_km")).otherwise(F.col("__fill")))
    return filled.select(
        "order_id", "customer_state", "distance_km", "proxy_seller_state", "delay_days",
        "late_days_vs_estimate", "is_delayed", "promised_lead_days",
        distance_band("distance_km").alias("distance_band"),
        route_pair("customer_state", "proxy_seller_state").alias("route_pair"))


def publish_feature_stream(spark: SparkSession, out: str, folder: str) -> DataFrame:
    """The current feature table, stored under ``folder`` once per micro-batch that it ends with."""
    last = max((int(name.split("=")[1]) for name in store.list_names(spark, out) if name.startswith("batch=")), default=-1)
    path = os.path.join(folder, f"through-{last}")
    if store.exists(spark, path):
        return spark.read.parquet(path)
    return tables.publish(read_feature_stream(spark, out), path)


def stream_feature_table_job(spark: SparkSession, data_dir: str, out: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Stream the orders table through the feature build and return the result.

    Rows and progress are kept per version of the inputs, so a later call goes on where the last
    one stopped and takes only order files it has not seen.
    """
    root = tables.state_folder(spark, data_dir, "feature_stream")
    out = out or os.path.join(root, "rows")
    checkpoint = checkpoint or os.path.join(root, "checkpoint")
    run_feature_stream(spark, data_dir, table_path(data_dir, "shop_orders"), out, checkpoint)
    return publish_feature_stream(spark, out, os.path.join(os.path.dirname(out), "feature_table"))


# ---------------------------------------------------------------------------
# Running lane volumes
# ---------------------------------------------------------------------------

def _complete_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole running table; keep it per batch
        # id so a reader always finds one finished copy.
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
    return write


def run_lane_volume_stream(spark: SparkSession, data_dir: str, orders_path: str, out: str,
                           checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Running totals per (lane, band) and per located distance, kept in streaming state.

    Rows without a buyer point have no band until the fill median is known,
    so their totals are kept under a null band with ``filled`` set; the
    reader assigns the band of the current median.
    """
    geo_static = StaticGeography(spark, data_dir)
    rows = geo_static.enrich(order_stream(spark, orders_path, files_per_batch))
    lanes = rows.where("kept").select(
        shipping_lane("proxy_seller_state", "customer_state").alias("shipping_lane"),
        distance_band("distance_km").alias("band"), (~F.col("located")).alias("filled"),
        "is_delayed", "late_days_vs_estimate")
    totals = lanes.groupBy("shipping_lane", "band", "filled").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_delayed").cast("bigint").alias("delayed"),
        F.sum("late_days_vs_estimate").alias("late_days_sum"))
    dist = rows.where("located").groupBy("distance_km").agg(F.count(F.lit(1)).alias("n"))
    q1 = (totals.writeStream.outputMode("complete").foreachBatch(_complete_writer(os.path.join(out, "totals")))
          .option("checkpointLocation", os.path.join(checkpoint, "totals"))
          .trigger(availableNow=True).start())
    q2 = (dist.writeStream.outputMode("complete").foreachBatch(_complete_writer(os.path.join(out, "distances")))
          .option("checkpointLocation", os.path.join(checkpoint, "distances"))
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()


def _latest(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch").alias("batch"))
    return df.join(F.broadcast(last), "batch").drop("batch")


def weighted_median(df: DataFrame, value: str, weight: str) -> DataFrame:
    """Exact median of a (value, count) table; one row.

    The table holds one row per distinct located distance, which is bounded
    by the number of distinct buyer points, so one ordered pass is cheap.
    """
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = df.agg(F.sum(weight).alias("__total"))
    cum = with_row(df.withColumn("__cum", F.sum(weight).over(w)), total)
    lo_rank = F.floor((F.col("__total") - 1) / 2)
    hi_rank = F.floor(F.col("__total") / 2)
    picked = cum.select(
        F.when((F.col("__cum") - F.col(weight) <= lo_rank) & (F.col("__cum") > lo_rank), F.col(value)).alias("a"),
        F.when((F.col("__cum") - F.col(weight) <= hi_rank) & (F.col("__cum") > hi_rank), F.col(value)).alias("b"))
    return picked.agg(F.max("a").alias("a"), F.max("b").alias("b")).select(
        (F.col("a") + (F.col("b") - F.col("a")) * 0.5).alias("median"))


def read_lane_volume(spark: SparkSession, out: str) -> DataFrame:
    totals = _latest(spark, os.path.join(out, "totals"))
    fill = weighted_median(_latest(spark, os.path.join(out, "distances")), "distance_km", "n")
    band = F.when(F.col("filled"), distance_band(F.col("median"))).otherwise(F.col("band"))
    return (with_row(totals, fill).withColumn("distance_band", band)
            .groupBy("shipping_lane", "distance_band")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("delayed").cast("bigint").alias("delayed"),
                 F.sum("late_days_sum").alias("late_days_sum")))


def stream_lane_volume_job(spark: SparkSession, data_dir: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Running lane totals over the orders table, kept and continued like the feature stream."""
    root = tables.state_folder(spark, data_dir, "lane_volume_stream")
    out = out or os.path.join(root, "state")
    checkpoint = checkpoint or os.path.join(root, "checkpoint")
    run_lane_volume_stream(spark, data_dir, table_path(data_dir, "shop_orders"), out, checkpoint)
    return read_lane_volume(spark, out)
