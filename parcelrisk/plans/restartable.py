"""A feature-table build that resumes after an interruption.

The build runs in stages, each of which writes its output to a fresh
staging folder and then renames it to the stage's fixed name.  A stage
whose folder exists is complete and is never recomputed; a staging folder
left by a crash is simply ignored.  The last stage publishes the feature
table itself by rename, so readers see the complete table or none, and a
second run over a finished build changes nothing.

Stages: 1 ZIP and state centroids; 2 delivered orders with buyer point and
nearest seller (before the fill); 3 the feature table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import geo
from ..sources import store
from ..sources.tables import read_table
from . import tables

STAGES = ["centroids", "located_orders", "feature_table"]


def _publish(spark: SparkSession, df_writer, final: str) -> None:
    stage = f"{final}.staging-{uuid.uuid4().hex[:8]}"
    df_writer(stage)
    if not store.rename(spark, stage, final):
        if not store.exists(spark, final):
            raise RuntimeError(f"could not publish {final}")
        store.remove_staged(spark, stage)


def build_resumable(spark: SparkSession, data_dir: str, root: str,
                    stop_after: str | None = None) -> str | None:
    """Run or resume the staged build under ``root``; return the table path when done.

    ``stop_after`` ends the run after the named stage, as an interruption
    would (used to exercise resumption).
    """
    centroids = os.path.join(root, "centroids")
    located = os.path.join(root, "located_orders")
    final = os.path.join(root, "feature_table")

    if not store.exists(spark, centroids):
        readings = read_table(spark, data_dir, "geo_readings")

        def write_centroids(path):
            geo.zip_centroids(readings).write.parquet(os.path.join(path, "zips"))
            geo.state_centroids(readings).write.parquet(os.path.join(path, "states"))
        _publish(spark, write_centroids, centroids)
    if stop_after == "centroids":
        return None

    if not store.exists(spark, located):
        lk = tables.GeoLookups(zips=spark.read.parquet(os.path.join(centroids, "zips")),
                               states=spark.read.parquet(os.path.join(centroids, "states")))
        rows, cust, sellers = tables.located_rows(spark, data_dir, lk)
        near = geo.nearest_seller(
            cust.where(F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull()), sellers)
        joined = geo.attach_nearest_seller(rows, near)
        _publish(spark, lambda p: joined.write.parquet(p), located)
    if stop_after == "located_orders":
        return None

    if not store.exists(spark, final):
        joined = spark.read.parquet(located)
        base = geo.fill_missing_distance(joined).withColumn(
            "distance_proxy_note", F.lit(tables.NEAREST_SELLER_NOTE)).select(*tables.BASE_COLUMNS)
        ft = feat.build_features(base, read_table(spark, data_dir, "holiday_calendar"))
        _publish(spark, lambda p: ft.write.parquet(p), final)
    return final


def restart_feature_build_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build (or resume, or reuse) the staged feature table and return it."""
    root = root or tables.state_folder(spark, data_dir, "resumable_build")
    path = build_resumable(spark, data_dir, root)
    return spark.read.parquet(path).select("order_id", "delay_days", "is_delayed", "distance_km",
                                           "distance_band")
