"""Typed readers for the marketplace tables.

Columns are always selected by name and cast to declared types, so a file
whose column order or physical types differ still reads correctly, and a
missing column fails the load instead of shifting values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()

ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType(
        [T.StructField("order_id", T.StringType()),
         T.StructField("customer_id", T.StringType()),
         T.StructField("order_status", T.StringType())]
        + [T.StructField(c, TS) for c in ORDER_TIME_COLUMNS]),
    "buyers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.IntegerType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType())]),
    "merchants": T.StructType([
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_zip_code_prefix", T.IntegerType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_state", T.StringType())]),
    "geo_readings": T.StructType([
        T.StructField("geolocation_zip_code_prefix", T.IntegerType()),
        T.StructField("geolocation_lat", T.DoubleType()),
        T.StructField("geolocation_lng", T.DoubleType()),
        T.StructField("geolocation_city", T.StringType()),
        T.StructField("geolocation_state", T.StringType())]),
    "what_if_shipments": T.StructType([
        T.StructField("scenario_id", T.LongType()),
        T.StructField("promised_lead_days", T.DoubleType()),
        T.StructField("purchase_hour", T.IntegerType()),
        T.StructField("is_holiday", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_zip_prefix", T.StringType()),
        T.StructField("seller_state", T.StringType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_zip_prefix", T.StringType())]),
    "holiday_calendar": T.StructType([
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType())]),
    "experiment_results": T.StructType([
        T.StructField("experiment_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("feature_set", T.StringType()),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("decision_threshold", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
        T.StructField("true_negative", T.LongType()),
        T.StructField("false_positive", T.LongType()),
        T.StructField("false_negative", T.LongType()),
        T.StructField("true_positive", T.LongType()),
        T.StructField("avg_predicted_delay_probability", T.DoubleType())]),
    "feature_weights": T.StructType([
        T.StructField("experiment_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType())]),
    "model_scores": T.StructType([
        T.StructField("experiment_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("is_delayed", T.IntegerType())]),
    "order_sellers": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("seller_id", T.StringType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _check_columns(df: DataFrame, name: str, schema: T.StructType) -> None:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table by column name with its declared types.

    Columns already stored with the declared type pass through untouched, so
    the scan keeps column pruning and filter push-down.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    _check_columns(df, name, schema)
    stored = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        if stored[f.name] == f.dataType.simpleString():
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_typed_with_quarantine(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to the declared schema of ``name`` by column name.

    Returns (typed rows, quarantine).  A row is quarantined when any non-null
    value fails its cast; the quarantine names the table and the first failing
    column and keeps the raw values as JSON.  Nothing turns into null silently.
    """
    schema = SCHEMAS[name]
    _check_columns(df, name, schema)
    stored = dict(df.dtypes)
    typed, failed = [], []
    for f in schema.fields:
        src = F.col(f.name)
        if stored[f.name] == f.dataType.simpleString():
            typed.append(src.alias(f.name))
            continue
        cast = src.try_cast(f.dataType)
        typed.append(cast.alias(f.name))
        failed.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f.name)))
    bad = F.coalesce(*failed) if failed else F.lit(None).cast("string")
    marked = df.select(*typed, bad.alias("__bad_column"),
                       F.to_json(F.struct(*[F.col(f.name).cast("string") for f in schema.fields]))
                       .alias("__raw"))
    good = marked.where(F.col("__bad_column").isNull()).select(*[f.name for f in schema.fields])
    quarantine = marked.where(F.col("__bad_column").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("__bad_column").alias("column_name"),
        F.col("__raw").alias("raw_row"))
    return good, quarantine
