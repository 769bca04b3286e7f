"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str | Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; null ids count as the text "null"."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("null")).cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    where: Column | None = None) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, chosen by a hash of their ids.

    Each class gives at most half of the rows, so a rare class is well covered.  Null labels and
    ids are left out; a document labelled twice counts with its larger label.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
    if where is not None:
        known = known.where(where)
    known = known.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(order, "doc_id").limit(rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
