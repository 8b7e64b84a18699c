"""Recalibration of scores by the defaults seen at each score, and comparison of two scorers.

The recalibrated value is the isotonic fit: of all functions that never
decrease in the score, the one closest to the labels in squared error.  It
comes from counts per score: neighbouring scores whose default rates fall are
pooled until none do.  Pooling within ranges of scores first and then over
the pools gives the same fit, so no task holds all distinct scores.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import as_column, missing_as_null
from ..session import stored_table
from .metrics import LABEL, SCORE
from .quantiles import order_bucket, running_sums

# Buckets of scores pooled by one task in the first pass: a sixteenth of a power of two.
_RANGE_BITS = 6


def pool_falling(rows: pd.DataFrame) -> pd.DataFrame:
    """Pools of ``rows`` (low, high, n, y) whose rates y / n rise with the score."""
    pools: list[list] = []
    for row in rows.sort_values("low")[["low", "high", "n", "y"]].itertuples(index=False):
        pools.append(list(row))
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, high, n, y = pools.pop()
            pools[-1][1] = high
            pools[-1][2] += n
            pools[-1][3] += y
    return pd.DataFrame(pools, columns=["low", "high", "n", "y"])


def isotonic_pools(df: DataFrame, group: str, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """The isotonic fit of a 0/1 label as steps: ``group``, low, high, n, y.

    The fit is y / n from score ``low`` to ``high``.  Rows without a score or
    label don't count.  The second pass holds a group's pools only: their
    rates all differ, and n rows can't make more than about n^(2/3) of those.
    """
    x = missing_as_null(as_column(score).cast("double"))
    counts = (df.select(group, x.alias("low"), F.col(label).cast("bigint").alias("_y")).na.drop(subset=["low", "_y"])
              .groupBy(group, "low").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("y")).withColumn("high", F.col("low")))

    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        return pool_falling(rows).assign(**{group: rows[group].iloc[0]})

    schema = f"`{group}` string, low double, high double, n bigint, y bigint"
    ranges = counts.groupBy(group, F.shiftright(order_bucket("low"), _RANGE_BITS)).applyInPandas(pool, schema)
    return ranges.groupBy(group).applyInPandas(pool, schema)


def fitted_values(scores: DataFrame, pools: DataFrame, group: str, score: str = SCORE, into: str = "p_calibrated") -> DataFrame:
    """Distinct (``group``, ``score``) of ``scores`` with the fit at each, ``into``.

    Between two pools the fit is linear, beyond the outer ones it keeps their
    value, and it is NULL in a group without pools.  Each score looks for the
    ends of pools next to it in its own bucket, then in the bucket table.
    """
    rate = F.col("y") / F.col("n")
    ends = pools.select(group, F.explode(F.array("low", "high")).alias("x"), rate.alias("fit")).distinct()
    rows = (scores.select(group, F.col(score).cast("double").alias("x")).distinct().withColumn("fit", F.lit(None).cast("double"))
            .union(ends).withColumn("end", F.when(F.col("fit").isNotNull(), F.struct("x", "fit"))).withColumn("bucket", order_bucket("x")))
    rows = stored_table(rows, "calibration_scores")
    by_bucket = Window.partitionBy(group).orderBy("bucket")
    buckets = rows.groupBy(group, "bucket").agg(F.min("end").alias("first"), F.max("end").alias("last")).select(
        group, "bucket", F.last("last", True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("first", True).over(by_bucket.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    inside = Window.partitionBy(group, "bucket").orderBy("x")
    near = rows.withColumns({"below": F.last("end", True).over(inside.rangeBetween(Window.unboundedPreceding, 0)),
                             "above": F.first("end", True).over(inside.rangeBetween(0, Window.unboundedFollowing))}).where("end is null")
    near = near.join(buckets, [group, "bucket"]).select(
        group, "x", F.coalesce("below", "before").alias("a"), F.coalesce("above", "after").alias("b"))
    part = (F.col("x") - F.col("a.x")) / F.nullif(F.col("b.x") - F.col("a.x"), F.lit(0.0))
    between = F.least(F.col("a.fit") + F.coalesce(part, F.lit(0.0)) * (F.col("b.fit") - F.col("a.fit")), F.col("b.fit"))
    return near.select(group, F.col("x").alias(score), F.coalesce(between, "a.fit", "b.fit").alias(into))


def recalibrate(train: DataFrame, rows: DataFrame, group: str, score: str = SCORE, label: str = LABEL, into: str = "p_calibrated") -> DataFrame:
    """``rows`` with ``into``, the isotonic fit of ``train`` at their score, for each ``group``."""
    pools = stored_table(isotonic_pools(train, group, score, label), "calibration_pools")
    values = stored_table(fitted_values(rows, pools, group, score, into), "calibration_values")
    return rows.join(values, [group, score], "left")


def _placements(df: DataFrame, group: str, score: str, label: str, into: str) -> DataFrame:
    """Per (``group``, ``score``): for a positive row the share of negatives below it, and for a negative row that of
    positives above it, ties counted one half."""
    counts = stored_table(df.groupBy(group, score).agg(F.count(F.when(F.col(label) == 1, 1)).alias("p"), F.count(F.when(F.col(label) == 0, 1)).alias("m")), "score_counts")
    ranked = running_sums(counts, [group], score, ["p", "m"])
    below = F.try_divide(F.col("_cum_m") - F.col("m") / 2, F.col("_total_m"))
    above = F.try_divide(F.col("_total_p") - F.col("_cum_p") + F.col("p") / 2, F.col("_total_p"))
    return ranked.select(group, score, F.struct(below.alias("positive"), above.alias("negative")).alias(into))


def auc_difference(df: DataFrame, group: str, score_a: str, score_b: str, label: str = LABEL) -> DataFrame:
    """ROC AUC of two scores over the same rows per ``group``, their difference and its standard error.

    The AUC is the mean share of negative rows that a positive one beats.
    Both scores rank the same rows, so the error follows from how much these
    shares differ row by row, over positive and over negative rows.  Rows
    need both scores, a label and a group.
    """
    rows = df.select(group, score_a, score_b, label).na.drop()
    for score, into in ((score_a, "_a"), (score_b, "_b")):
        rows = rows.join(_placements(rows.select(group, score, label), group, score, label, into), [group, score])
    positive, negative = F.col(label) == 1, F.col(label) == 0
    sums = rows.groupBy(group).agg(
        F.count(F.when(positive, 1)).alias("n_pos"), F.count(F.when(negative, 1)).alias("n_neg"),
        F.avg(F.when(positive, F.col("_a.positive"))).alias("auc_a"), F.avg(F.when(positive, F.col("_b.positive"))).alias("auc_b"),
        F.var_samp(F.when(positive, F.col("_a.positive") - F.col("_b.positive"))).alias("_v"),
        F.var_samp(F.when(negative, F.col("_a.negative") - F.col("_b.negative"))).alias("_u"))
    error: Column = F.when((F.col("n_pos") > 1) & (F.col("n_neg") > 1), F.sqrt(F.col("_v") / F.col("n_pos") + F.col("_u") / F.col("n_neg")))
    return sums.select(group, "n_pos", "n_neg", "auc_a", "auc_b", (F.col("auc_a") - F.col("auc_b")).alias("auc_diff"), error.alias("std_error"))
