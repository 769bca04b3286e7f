"""Attaching one-row results, such as global statistics, to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """``df`` with the columns of the one-row table ``row`` added to each row.

    ``row`` must hold exactly one row, as a global aggregate does.  It runs
    once as a scalar subquery whose values reach every task as constants, so
    no join is planned; more than one row fails the query.
    """
    packed = row.select(F.struct(*[F.col(f"`{c}`") for c in row.columns]).alias("__row")).scalar()
    return df.withColumn("__row", packed).select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col(f"__row.`{c}`").alias(c) for c in row.columns])
