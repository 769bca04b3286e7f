"""Exact-size splits without a single-task sort.

A window over all rows (or partitioned only by a two-valued label) funnels
the table through one or two tasks.  Both splits here rank rows inside many
small buckets instead and add each bucket's offset from a prefix sum over
the (small) table of bucket counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rows import with_row

SPLIT_SEED = 42
# Hash prefix length in hex digits: 16**4 buckets per class.
_BUCKET_HEX = 4


def _row_hash(df: DataFrame, seed: int, id_col: str):
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))))
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    return key, tie


def largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Share ``total`` among classes in proportion to ``counts``.

    Floors first, then one more to the largest remainders; equal remainders
    favour the lower label.  Exact integer arithmetic.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def _ceil_fraction(n: int, fraction: float) -> int:
    # ceil(n * fraction) on exact decimals, so 0.2 * 96,470 gives 19,294.
    num = round(fraction * 1_000_000)
    return -((-n * num) // 1_000_000)


def stratified_split(df: DataFrame, label: str = "is_delayed", id_col: str = "order_id",
                     test_fraction: float = 0.2, validation_fraction: float = 0.2,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` (train / validation / test) with exact, label-stratified sizes.

    test takes ceil(test_fraction * n) rows and validation
    ceil(validation_fraction * rest); within each cut the classes share the
    rows by largest remainder.  Rows of a class are taken in seeded hash
    order, so the result is repeatable and independent of partitioning.
    """
    key, tie = _row_hash(df, seed, id_col)
    ranked = df.withColumns({"__k": key, "__t": tie})
    ranked = ranked.withColumn("__b", F.substring("__k", 1, _BUCKET_HEX))
    counts = ranked.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n"))
    # Class sizes are two numbers; the quotas follow on the driver.
    class_counts = {r[label]: r["n"] for r in
                    counts.groupBy(label).agg(F.sum("__n").alias("n")).collect()}
    n = sum(class_counts.values())
    t = _ceil_fraction(n, test_fraction)
    test_q = largest_remainder(t, class_counts)
    rest = {c: k - test_q[c] for c, k in class_counts.items()}
    v = _ceil_fraction(n - t, validation_fraction)
    val_q = largest_remainder(v, rest)
    quotas = df.sparkSession.createDataFrame(
        [(c, test_q[c], val_q[c]) for c in class_counts],
        f"{label} {dict(df.dtypes)[label]}, __tq long, __vq long")

    # Offsets of each bucket within its class: a prefix sum over at most
    # 16**4 rows per class.
    w = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    within = Window.partitionBy(label, "__b").orderBy("__k", "__t")
    out = (ranked.join(F.broadcast(offsets.select(label, "__b", "__off")), [label, "__b"])
                 .join(F.broadcast(quotas), label)
                 .withColumn("__r", F.col("__off") + F.row_number().over(within) - 1))
    split = (F.when(F.col("__r") < F.col("__tq"), F.lit("test"))
             .when(F.col("__r") < F.col("__tq") + F.col("__vq"), F.lit("validation"))
             .otherwise(F.lit("train")))
    return out.withColumn("split", split).drop("__k", "__t", "__b", "__off", "__tq", "__vq", "__r")


def chronological_split(df: DataFrame, ts: str = "order_purchase_timestamp",
                        id_col: str = "order_id", train_fraction: float = 0.8) -> DataFrame:
    """Add ``split``: the first floor(n * fraction) rows by (ts, id) train, the rest test.

    Rows are counted per hour; hours wholly before the cut are train and
    wholly after are test without any sort.  Only the hour holding the cut
    is ranked row by row.
    """
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    hours = df.withColumns({"__h": F.date_trunc("hour", F.col(ts)), "__t": tie})
    counts = hours.groupBy("__h").agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("n"))
    cut = total.select(F.floor(F.col("n") * F.lit(train_fraction)).cast("long").alias("__cut"))
    w = Window.orderBy("__h").rowsBetween(Window.unboundedPreceding, -1)
    # One row per distinct purchase hour.
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    j = with_row(hours.join(F.broadcast(offsets), "__h"), cut)
    before = F.col("__off") + F.col("__n") <= F.col("__cut")
    after = F.col("__off") >= F.col("__cut")
    settled = j.where(before | after).withColumn(
        "split", F.when(before, F.lit("train")).otherwise(F.lit("test")))
    edge = j.where(~(before | after))
    within = Window.partitionBy("__h").orderBy(F.col(ts), F.col(id_col), F.col("__t"))
    edge = edge.withColumn("split", F.when(F.col("__off") + F.row_number().over(within) <= F.col("__cut"),
                                           F.lit("train")).otherwise(F.lit("test")))
    cols = df.columns + ["split"]
    return settled.select(*cols).unionByName(edge.select(*cols))
