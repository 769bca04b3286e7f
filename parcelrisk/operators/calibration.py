"""Delay probabilities that match observed rates, by isotonic regression of labels on scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# An experiment with more distinct scores than this is fitted in ranges of scores first.
RANGE_SCORES = 100_000
RANGES = 256
BLOCK = "experiment_id long, low double, high double, n long, delayed long"


def pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merges neighbouring blocks, ordered by score, until their delay rates rise strictly.

    Rates are compared as whole numbers.  Pooling parts first and the results afterwards gives the
    same blocks as pooling everything at once.
    """
    blocks = blocks.sort_values("low")
    pooled: list[list] = []
    for low, high, n, delayed in zip(blocks["low"], blocks["high"], blocks["n"].tolist(), blocks["delayed"].tolist()):
        while pooled and pooled[-1][3] * n >= delayed * pooled[-1][2]:
            low, _, more, late = pooled.pop()
            n, delayed = n + more, delayed + late
        pooled.append([low, high, n, delayed])
    found = pd.DataFrame(pooled, columns=["low", "high", "n", "delayed"])
    found.insert(0, "experiment_id", blocks["experiment_id"].iloc[0])
    return found


def interpolate(scores: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """The fit at each score: a block's rate inside it, linear between blocks, constant beyond the ends."""
    blocks = blocks.sort_values("low")
    knots = blocks[["low", "high"]].to_numpy().ravel()
    rates = np.repeat((blocks["delayed"] / blocks["n"]).to_numpy(), 2)
    fit = np.interp(scores["score"], knots, rates) if len(blocks) else np.nan
    return scores[["experiment_id", "score"]].assign(calibrated_probability=fit)


def calibrate(scores: DataFrame) -> DataFrame:
    """Each 'test' row with ``calibrated_probability``, fitted on its experiment's 'validation' rows.

    The fit is the non-decreasing function of the score with the least squared error against
    ``is_delayed``.  It is null for a null or not-a-number score and without validation rows.
    Scores are counted before they are shuffled, so repeated scores cost one row each.
    """
    number = F.col("score").isNotNull() & ~F.isnan("score")
    counts = scores.where(number).groupBy("experiment_id", "score", "split").agg(
        F.count("*").alias("n"), F.sum("is_delayed").cast("long").alias("delayed"))
    cuts = F.percentile_approx("score", F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)]), 10 * RANGES)
    counts = materialize(counts, "score_counts")
    ranges = counts.groupBy("experiment_id").agg(
        F.when(F.count("*") > RANGE_SCORES, cuts).otherwise(F.array().cast("array<double>")).alias("cuts"))
    ranged = counts.join(ranges, "experiment_id").withColumn(
        "part", F.size(F.filter("cuts", lambda c: c < F.col("score"))))

    points = ranged.where("split = 'validation'").select(
        "experiment_id", "part", F.col("score").alias("low"), F.col("score").alias("high"), "n", "delayed")
    blocks = points.groupBy("experiment_id", "part").applyInPandas(pool_violators, BLOCK)
    # What is left of a range are blocks of rising rates, far fewer than its scores.
    blocks = materialize(blocks.groupBy("experiment_id").applyInPandas(pool_violators, BLOCK), "calibration_blocks")

    wanted = ranged.where("split = 'test'").select("experiment_id", "part", "score")
    near = blocks.join(wanted.select("experiment_id", F.col("part").alias("near_part")).distinct(), "experiment_id")
    fitted = wanted.groupBy("experiment_id", "part").cogroup(near.groupBy("experiment_id", "near_part")).applyInPandas(
        interpolate, "experiment_id long, score double, calibrated_probability double")
    fitted = fitted.withColumn("calibrated_probability", F.nanvl("calibrated_probability", F.lit(None).cast("double")))
    return scores.where("split = 'test'").join(fitted, ["experiment_id", "score"], "left").select(
        "experiment_id", "order_id", "score", "is_delayed", "calibrated_probability")
