"""Checks of the raw tables: missing values, repeated rows, conflicting keys, broken references, impossible times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import ORDER_TIME_COLUMNS
from .features import PURCHASE

ENTITY_KEYS = {"shop_orders": "order_id", "buyers": "customer_id", "merchants": "seller_id"}

# Column of a table, and the table and column that must know its values.
REFERENCES = {
    ("shop_orders", "customer_id"): ("buyers", "customer_id"),
    ("order_sellers", "order_id"): ("shop_orders", "order_id"),
    ("order_sellers", "seller_id"): ("merchants", "seller_id"),
    ("buyers", "customer_zip_code_prefix"): ("geo_readings", "geolocation_zip_code_prefix"),
    ("merchants", "seller_zip_code_prefix"): ("geo_readings", "geolocation_zip_code_prefix"),
}


def table_checks(name: str, columns: list[str]) -> list[tuple[str, str]]:
    """The checks that apply to a table, as pairs of check and column."""
    checks = [("missing", c) for c in columns] + [("repeated", "*")]
    if name in ENTITY_KEYS:
        checks.append(("conflicting", ENTITY_KEYS[name]))
    checks += [("unmatched", column) for table, column in REFERENCES if table == name]
    if PURCHASE in columns:
        checks += [("before_purchase", c) for c in ORDER_TIME_COLUMNS if c != PURCHASE]
    return checks


def failing_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Each distinct row of table ``name`` once per check it fails, with the number of ``copies`` that fail.

    Equal rows are counted first, nulls being equal, so a row repeated very often costs one row from
    there on.  A null key conflicts with nothing and a null reference is missing, not unmatched.
    """
    table = tables[name]
    columns = table.columns
    rows = table.groupBy(*columns).agg(F.count("*").alias("copies"))
    failed: dict[tuple[str, str], Column] = {}
    for check, column in table_checks(name, columns):
        fails = F.lit(True)
        if check == "missing":
            fails = F.col(column).isNull()
        elif check == "before_purchase":
            fails = F.col(column) < F.col(PURCHASE)
        elif check == "conflicting":
            versions = table.where(F.col(column).isNotNull()).distinct().groupBy(column).count()
            rows = rows.join(versions.where("count > 1").select(column, F.lit(True).alias("__conflicting")), column, "left")
            fails = F.col("__conflicting")
        elif check == "unmatched":
            known_table, known_column = REFERENCES[name, column]
            known = tables[known_table].select(F.col(known_column).alias(column)).distinct()
            rows = rows.join(known.withColumn(f"__{column}", F.lit(True)), column, "left")
            fails = F.col(column).isNotNull() & F.col(f"__{column}").isNull()
        counted = F.col("copies") - 1 if check == "repeated" else F.col("copies")
        failed[check, column] = F.when(fails, counted).otherwise(0)
    marks = F.array(*[F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), n.alias("copies"))
                      for (check, column), n in failed.items()])
    raw = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return (rows.select(F.explode(F.filter(marks, lambda m: m["copies"] > 0)).alias("mark"), raw.alias("raw_row"))
            .select(F.lit(name).alias("table_name"), "mark.*", "raw_row"))


def validation_report(tables: dict[str, DataFrame], failing: DataFrame) -> DataFrame:
    """One row per table, check and column: the table's rows and those that fail, also when none does."""
    spark = failing.sparkSession
    checks = spark.createDataFrame([(name, *check) for name, table in tables.items() for check in table_checks(name, table.columns)],
                                   "table_name string, check_name string, column_name string")
    sizes = None
    for name, table in tables.items():
        size = table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        sizes = size if sizes is None else sizes.unionByName(size)
    key = ["table_name", "check_name", "column_name"]
    return (checks.join(sizes, "table_name").join(failing.groupBy(*key).agg(F.sum("copies").alias("failed")), key, "left")
            .select(*key, "rows", F.coalesce("failed", F.lit(0).cast("long")).alias("failed")))
