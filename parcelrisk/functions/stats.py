"""Exact order statistics that scale past one group per task.

``F.median`` keeps every distinct value of a group in one in-memory map, which
fails when one key (a state, or the whole table) holds a third of 100 TB.  The
medians here are exact but distributed:

1. One aggregation brackets the two middle ranks of each group with
   ``percentile_approx``, whose rank error is bounded by ``1/accuracy``.
2. A second aggregation counts the rows below and above the bracket and the
   occurrences of each value inside it.  Both aggregations are partial before
   any exchange, and repeated values cost one row however often they occur.
3. While a bracket holds more distinct values than one task should sort, it is cut into
   ranges, and only those that hold the middle ranks are kept.
4. The middle values are read off the running counts.  If a bracket should miss
   them, its group is counted again over its whole range.

Modes are computed from per-(group, value) counts, which Spark pre-aggregates
map-side, so hot keys never reach one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .rows import with_row

# A finer sketch takes most of the time on many rows; a coarser one only leaves more values to count.
MEDIAN_ACCURACY = 10_000
# Bracket half-width in quantile units: five times the sketch's rank error.
_BRACKET = 5.0 / MEDIAN_ACCURACY
# Groups up to this number have their brackets broadcast; more are joined by shuffling.
BROADCAST_GROUPS = 500_000

BELOW, INSIDE, ABOVE, MISSING = -1, 0, 1, 2


# Distinct values of a group that one task may sort; more are narrowed down first.
FEW_VALUES = 1_000_000
NARROWING = 64


def narrow(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table of ``zone, value, n`` with only the values near each group's middle ranks kept apart.

    Each group's values are cut into ``NARROWING`` ranges.  Those without a middle rank are added
    to the counts of the rows below and above.
    """
    shares = F.array(*[F.lit(i / NARROWING) for i in range(1, NARROWING)])
    inside = F.col("zone") == INSIDE
    cuts = counts.where(inside).groupBy(*keys).agg(F.percentile_approx("value", shares, 10 * NARROWING).alias("cuts"))
    part = F.when(inside, F.size(F.filter("cuts", lambda c: c < F.col("value")))).when(F.col("zone") == BELOW, -1).otherwise(NARROWING)
    ranged = (counts.join(cuts, list(keys), "left") if keys else with_row(counts, cuts)).withColumn("part", part).drop("cuts")
    upto = Window.partitionBy(*keys).orderBy("part")
    sums = (ranged.groupBy(*keys, "part").agg(F.sum("n").alias("n"))
            .select(*keys, "part", F.sum("n").over(upto).alias("reached"), F.sum("n").over(Window.partitionBy(*keys)).alias("total")))
    middle = sums.groupBy(*keys).agg(F.min(F.when(F.col("reached") > F.expr("(total - 1) div 2"), F.col("part"))).alias("first"),
                                     F.min(F.when(F.col("reached") > F.expr("total div 2"), F.col("part"))).alias("last"))
    placed = ranged.join(middle, list(keys)) if keys else with_row(ranged, middle)
    zone = F.when(F.col("part") < F.col("first"), BELOW).when(F.col("part") > F.col("last"), ABOVE).otherwise(F.col("zone"))
    return (placed.select(*keys, zone.alias("zone"), F.when(zone == INSIDE, F.col("value")).alias("value"), "n")
            .groupBy(*keys, "zone", "value").agg(F.sum("n").alias("n")))


def median_of_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group, the two middle entries of a table of ``zone, value, n``.

    ``n`` is how often a value occurs; entries are ordered by zone, then value.  The result has
    ``lower`` and ``upper`` structs of zone and value, equal for an odd total.
    """
    while (counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) > FEW_VALUES:
        counts = materialize(narrow(counts, keys), "median_counts")
    ordered = Window.partitionBy(*keys).orderBy("zone", "value")
    total = F.sum("n").over(Window.partitionBy(*keys))
    ranked = counts.select(*keys, F.struct("zone", "value").alias("entry"), total.alias("total"),
                           F.sum("n").over(ordered).alias("reached"))
    # Ranks count from 0 and stay 64-bit integers.
    lower, upper = F.expr("(total - 1) div 2"), F.expr("total div 2")
    return ranked.groupBy(*keys).agg(F.min(F.when(F.col("reached") > lower, F.col("entry"))).alias("lower"),
                                     F.min(F.when(F.col("reached") > upper, F.col("entry"))).alias("upper"))


def _bracketed_counts(rows: DataFrame, brackets: DataFrame, groups: list[str]) -> DataFrame:
    joined = rows.join(brackets, groups)
    zone = (F.when(F.col("value").isNull(), MISSING).when(F.col("value") < F.col("low"), BELOW)
            .when(F.col("value") > F.col("high"), ABOVE).otherwise(INSIDE))
    zoned = joined.select(*groups, zone.alias("zone"), F.when(zone == INSIDE, F.col("value")).alias("value"))
    return zoned.groupBy(*groups, "zone", "value").agg(F.count(F.lit(1)).alias("n"))


def exact_median(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 suffix: str = "_median") -> DataFrame:
    """Per group of ``keys``, the exact median of each of ``columns``.

    Nulls and NaNs are ignored; with an even count the median is the midpoint
    of the two middle values.  A group without values gets null.  Without keys
    the result has exactly one row.  Null keys are treated as a group only when
    ``keys`` is empty; callers filter null keys first.
    """
    keys, groups = list(keys), [*keys, "measure"]
    values = [F.when(~F.isnan(F.col(c)), F.col(c).cast("double")) for c in columns]
    rows = df.select(*keys, F.posexplode(F.array(*values)).alias("measure", "value"))
    middle = F.percentile_approx("value", F.array(F.lit(0.5 - _BRACKET), F.lit(0.5 + _BRACKET)), MEDIAN_ACCURACY)
    brackets = materialize(rows.groupBy(*groups).agg(middle.alias("q"))
                           .select(*groups, F.get("q", F.lit(0)).alias("low"), F.get("q", F.lit(1)).alias("high")),
                           "median_brackets")

    def counted(part: DataFrame) -> DataFrame:
        side = F.broadcast(part) if not keys or part.count() <= BROADCAST_GROUPS else part
        counts = materialize(_bracketed_counts(rows, side, groups), "median_counts")
        found = median_of_counts(counts.where(F.col("zone") != MISSING), groups)
        return counts.select(*groups).distinct().join(found, groups, "left")

    found = counted(brackets)
    missed = (F.col("lower.zone") != INSIDE) | (F.col("upper.zone") != INSIDE)
    again = found.where(missed).select(*groups)
    if not again.isEmpty():
        whole = again.withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
        found = found.where(~F.coalesce(missed, F.lit(False))).unionByName(counted(materialize(whole, "median_brackets")))
    low, high = F.col("lower.value"), F.col("upper.value")
    medians = [F.max(F.when(F.col("measure") == i, low + (high - low) * 0.5)).alias(f"{c}{suffix}")
               for i, c in enumerate(columns)]
    return found.groupBy(*keys).agg(*medians) if keys else found.agg(*medians)


def modal_value(df: DataFrame, keys: Sequence[str], column: str | Column, alias: str) -> DataFrame:
    """Per group, the most frequent non-null value; ties go to the smallest value.

    Groups whose values are all null are absent from the result.
    """
    keys = list(keys)
    value = F.col(column) if isinstance(column, str) else column
    counts = (df.select(*keys, value.alias("__value"))
                .where(F.col("__value").isNotNull())
                .groupBy(*keys, "__value").count())
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("__value").alias("value")))
    agg = counts.groupBy(*keys).agg(best.alias("__best")) if keys else counts.agg(best.alias("__best"))
    return agg.select(*keys, F.col("__best.value").alias(alias))


RUNNING_RANGES = 64


def with_running_sums(counts: DataFrame, keys: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """``counts`` plus ``<column>_upto`` for each of ``sums``: its total over rows up to this ``value``.

    ``counts`` holds one row per combination of ``keys`` and ``value``, none of them null.  Each key's
    values are cut into ranges of about equal numbers of rows; sums run within a range and start from
    the total of the ranges before, so no task has to sort all values of one key.
    """
    keys = list(keys)
    shares = F.array(*[F.lit(i / RUNNING_RANGES) for i in range(1, RUNNING_RANGES)])
    cuts = counts.groupBy(*keys).agg(F.percentile_approx(value, shares, 10 * RUNNING_RANGES).alias("__cuts"))
    ranged = materialize(
        counts.join(cuts, keys).withColumn("__range", F.size(F.filter("__cuts", lambda c: c < F.col(value)))).drop("__cuts"),
        "running_sums")
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*keys, "__range").agg(*[F.sum(c).alias(f"__{c}") for c in sums])
              .withColumns({f"__{c}": F.coalesce(F.sum(f"__{c}").over(earlier), F.lit(0)) for c in sums}))
    within = Window.partitionBy(*keys, "__range").orderBy(value)
    return (ranged.join(starts, [*keys, "__range"])
            .withColumns({f"{c}_upto": F.col(f"__{c}") + F.sum(c).over(within) for c in sums})
            .select(*counts.columns, *[f"{c}_upto" for c in sums]))
