"""Groups of rows of bounded size, and the connected components of links found in them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.session import materialize

BROADCAST_ROWS = 1_000_000


def small_side(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` of a few numbers each, marked for broadcast if they are counted to be few.

    Wide rows that join them then stay where they are; with more rows Spark joins by shuffling.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def bounded_cells(rows: DataFrame, key: str, weight, limit: int, member: str) -> DataFrame:
    """Rows dealt to cells so that any two rows of one ``key`` meet in some cell.

    A key whose weights sum to at most ``limit`` is one cell.  A heavier key is split into blocks
    of about ``limit``, and each pair of its blocks is a cell, so no task ever holds more than two
    blocks.  The result is grouped and sorted by the added columns ``key, cell``.
    """
    heavy = materialize(
        rows.groupBy(key).agg(F.sum(weight).alias("total")).where(F.col("total") > limit)
        .select(key, F.ceil(F.col("total") / limit).cast("int").alias("blocks")), "heavy-groups")
    if not heavy.isEmpty():
        block = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
        pairs = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: j != F.col("block"))
        cells = F.transform(pairs, lambda j: F.least("block", j).cast("long") * F.col("blocks")
                            + F.greatest("block", j))
        rows = (rows.join(small_side(heavy), key, "left")
                .withColumn("block", block)
                .withColumn("cell", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                                              .otherwise(cells)))
                .drop("block", "blocks"))
    else:
        rows = rows.withColumn("cell", F.lit(0).cast("long"))
    return rows.repartition(key, "cell").sortWithinPartitions(key, "cell")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of complete (key, cell) groups of a sorted partition, with the rows where groups begin.

    The bounds have one entry more than there are groups; the last is the number of rows.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, cells = batch.column(key).to_numpy(False), batch.column("cell").to_numpy(False)
        last = np.flatnonzero((keys != keys[-1]) | (cells != cells[-1]))
        cut = int(last[-1]) + 1 if len(last) else 0
        if not cut and rest:
            before = rest[-1]
            if (before.column(key)[-1].as_py(), before.column("cell")[-1].as_py()) != (keys[0], cells[0]):
                yield _bounds(rest, key)
                rest = []
        if cut:
            yield _bounds([*rest, batch.slice(0, cut)], key)
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield _bounds(rest, key)


def _bounds(parts: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    keys, cells = table.column(key).to_numpy(), table.column("cell").to_numpy()
    changes = np.flatnonzero((keys[1:] != keys[:-1]) | (cells[1:] != cells[:-1])) + 1
    return table, np.concatenate([[0], changes, [len(keys)]])


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  The number of rounds grows with the logarithm of
    the longest path.  Each step is an aggregation and a join, so a node with very many links is
    neither gathered in one place nor sent to the driver.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))

    def hand_over(edges: DataFrame, larger: bool) -> DataFrame:
        joined = edges.join(smallest(edges), "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.unionByName(smallest(edges).select("a", F.col("least").alias("b")))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    edges = materialize(ordered.distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = materialize(hand_over(hand_over(both, True).where("a != b").distinct(), False)
                            .where("a != b").distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
