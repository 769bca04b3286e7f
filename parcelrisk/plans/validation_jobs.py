"""Validation of the raw tables before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators.validation import REFERENCES, failing_rows, table_checks, validation_report
from ..session import shared_path
from ..sources import store
from ..sources.tables import SCHEMAS, read_table, table_path
from . import tables

VALIDATED = ["shop_orders", "buyers", "merchants", "geo_readings", "order_sellers"]
# Raised when a change of the code changes what is stored.
VALIDATION_FORMAT = 1


def failing_rows_path(spark: SparkSession, data_dir: str) -> str:
    """Where the failing rows of these inputs are stored, each with its table, check and column."""
    key = store.fingerprint(spark, [table_path(data_dir, t) for t in VALIDATED])
    return shared_path(spark, "failing_rows", f"v{VALIDATION_FORMAT}-{key}")


def validate_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows fail each check; the rows themselves are stored apart, once per version of the inputs."""
    raw = {name: read_table(spark, data_dir, name) for name in VALIDATED}
    path = failing_rows_path(spark, data_dir)
    if store.exists(spark, path):
        failing = spark.read.parquet(path)
    else:
        failing = tables.publish(reduce(DataFrame.unionByName, [failing_rows(raw, name) for name in VALIDATED]), path)
    return validation_report(raw, failing)


def _failed_sql(table: str, check: str, column: str) -> str:
    if check == "repeated":
        return f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    where = {
        "missing": f"{column} IS NULL",
        "before_purchase": f"{column} < order_purchase_timestamp",
        "conflicting": f"{column} IN (SELECT {column} FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1 HAVING count(*) > 1)",
    }
    if check == "unmatched":
        known, key = REFERENCES[table, column]
        where[check] = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {known} WHERE {key} IS NOT NULL)"
    return f"(SELECT count(*) FROM {table} WHERE {where[check]})"


VALIDATE_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, "
    f'(SELECT count(*) FROM {table}) AS "rows", {_failed_sql(table, check, column)} AS failed'
    for table in VALIDATED for check, column in table_checks(table, SCHEMAS[table].names))
