"""Score quality per group: ROC AUC, Brier score, top-fraction lift,
calibration bands and population stability.

Everything is computed from grouped counts.  Rows are first collapsed to
one row per (group, distinct score); ranks across many rows are then built
from running counts over coarse score buckets, so no task ever has to hold
a whole group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import ratio, require_columns
from ..session import reliable_checkpoint, stored_table
from .quantiles import exact_quantiles, running_sums

SCORE = "p_hat"
LABEL = "default_next"
KEY = "record_id"
# Record ids are cut into runs of 2**16 consecutive ids when ranking ties.
_KEY_RUN_BITS = 16


def auc_by(df: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Exact ROC AUC per group, tied scores counting one half, and the Brier score.

    With pos/neg the label counts at each distinct score and cum_neg the
    running count of negatives up to and including that score,
    auc = sum(pos * (cum_neg - neg / 2)) / (n_pos * n_neg); NULL when a class
    is absent.  Also returns n_pos, n_neg, brier (see :func:`brier_by`) and n,
    all from one pass over the rows.
    """
    g = list(group_cols)
    y = F.when(F.col(score).isNotNull(), F.col(label))
    error = F.pow(F.col(score) - F.col(label), 2)
    counts = df.groupBy(*g, score).agg(
        F.count(F.when(y == 1, 1)).cast("double").alias("_pos"), F.count(F.when(y == 0, 1)).cast("double").alias("_neg"),
        F.sum(error).alias("_error"), F.count(error).alias("_errors"), F.count(F.lit(1)).alias("_rows"))
    # The per-score table feeds both the bucket table and the rows; materialise it once.
    counts = reliable_checkpoint(counts)
    ranked = running_sums(counts, g, score, ["_neg"])
    out = (ranked.groupBy(*g)
           .agg(F.sum(F.col("_pos") * (F.col("_cum__neg") - F.col("_neg") / 2)).alias("_num"),
                F.sum("_pos").alias("_np"), F.sum("_neg").alias("_nn"),
                ratio(F.sum("_error"), F.sum("_errors")).alias("brier"), F.sum("_rows").alias("n")))
    return out.select(*g, ratio(F.col("_num"), F.col("_np") * F.col("_nn")).alias("auc"),
                      F.col("_np").cast("bigint").alias("n_pos"),
                      F.col("_nn").cast("bigint").alias("n_neg"), "brier", "n")


def brier_by(df: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Mean of (score - label)^2 and the row count per group."""
    err = F.pow(F.col(score) - F.col(label), 2)
    return df.groupBy(*group_cols).agg(F.avg(err).alias("brier"), F.count(F.lit(1)).alias("n"))


def top_k(n: Column, frac: float) -> Column:
    """ceil(frac * n) in double precision."""
    return F.ceil(F.lit(float(frac)) * n.cast("double")).cast("bigint")


def check_fraction(frac: float) -> None:
    if not (0.0 < float(frac) <= 1.0) or math.isnan(frac):
        raise ValueError(f"top fraction must lie in (0, 1], got {frac}")


def _tie_positions(df: DataFrame, same: list[str], key: str) -> DataFrame:
    """Adds ``_pos``, a row's position by ``key`` among rows equal in ``same``.

    It is the rows in earlier key runs plus the position inside the row's own
    run, so no window exceeds 2**16 rows however many rows are tied.
    """
    rows = stored_table(df.withColumn("_run", F.shiftright(F.col(key), _KEY_RUN_BITS)), "tied_rows")
    per_run = rows.groupBy(*same, "_run").agg(F.count(F.lit(1)).alias("_rc"))
    wr = Window.partitionBy(*same).orderBy("_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_run = per_run.withColumn("_before", F.sum("_rc").over(wr) - F.col("_rc")).drop("_rc")
    wk = Window.partitionBy(*same, "_run").orderBy(key)
    return (rows.withColumn("_in_run", F.row_number().over(wk))
            .join(per_run, on=[*same, "_run"])
            .withColumn("_pos", F.col("_before") + F.col("_in_run")).drop("_run", "_before", "_in_run"))


def _score_ends(df: DataFrame, g: list[str], score: str, sums: dict[str, Column]) -> DataFrame:
    """Per distinct score: its row count ``_c``, the rows above it ``_above``, the group's rows ``_n``.

    Each entry of ``sums`` adds its total at the score and, as ``_above_<name>``, above it.
    """
    names = ["_c", *sums]
    counts = df.groupBy(*g, score).agg(F.count(F.lit(1)).alias("_c"), *[c.alias(name) for name, c in sums.items()])
    ends = running_sums(stored_table(counts, "score_counts"), g, score, names, descending=True)
    return ends.select(*g, score, *names, (F.col("_cum__c") - F.col("_c")).alias("_above"), F.col("_total__c").alias("_n"),
                       *[(F.col(f"_cum_{name}") - F.col(name)).alias(f"_above_{name}") for name in sums],
                       *[F.col(f"_total_{name}") for name in sums])


def rank_by_score(df: DataFrame, group_cols: list[str], score: str = SCORE, key: str = KEY) -> DataFrame:
    """Adds ``rank`` (1 = highest score, ties by lower key) and ``_n``, the row count, per group.

    rank = rows with a higher score + position among the rows with the same score.
    """
    g = list(group_cols)
    rows = _tie_positions(df, [*g, score], key)
    above = _score_ends(rows, g, score, {}).select(*g, score, "_above", "_n")
    return (rows.join(above, on=[*g, score])
            .withColumn("rank", (F.col("_above") + F.col("_pos")).cast("bigint")).drop("_pos", "_above"))


def top_fraction(df: DataFrame, frac: float, score: str = SCORE, key: str = KEY) -> DataFrame:
    """The ceil(frac * n) highest-scoring rows with their rank; only rows down to the last of their scores are ranked."""
    check_fraction(frac)
    ends = _score_ends(df, [], score, {}).where(F.col("_above") < top_k(F.col("_n"), frac))
    last = stored_table(ends.agg(F.min(score).alias("score"), top_k(F.max("_n"), frac).alias("k")), "last_score")
    ranked = rank_by_score(df.where(F.col(score) >= last.select("score").scalar()), [], score, key)
    return ranked.where(F.col("rank") <= last.select("k").scalar()).drop("_n")


def lift_at(df: DataFrame, group_cols: list[str], fracs, score: str = SCORE, label: str = LABEL,
            key: str = KEY) -> DataFrame:
    """Per group and fraction: n, k, top default rate, base rate and lift.

    lift = top_default_rate / base_rate, and 0.0 when n or the base rate is 0.
    Counts per score give all but the rows that share the score at the end of
    a top fraction; only those are ranked (lower keys first).  Rows without a
    score don't count.
    """
    fracs = [float(f) for f in fracs]
    for f in fracs:
        check_fraction(f)
    require_columns(df, [label], "lift")
    g = list(group_cols)
    y = F.col(label).cast("double")
    rows = stored_table(df.where(F.col(score).isNotNull()).select(*g, score, key, y.alias("_label")), "scored_rows")
    ends = _score_ends(rows, g, score, {"_y": F.coalesce(F.sum("_label"), F.lit(0.0)), "_m": F.count("_label")})
    k = F.transform(F.array(*[F.lit(f) for f in fracs]),
                    lambda f: F.struct(f.alias("top_frac"), F.ceil(f * F.col("_n").cast("double")).cast("bigint").alias("k")))
    reached = F.filter(k, lambda t: (F.col("_above") < t.k) & (t.k <= F.col("_above") + F.col("_c")))
    last = stored_table(ends.withColumn("_t", F.explode(reached)).select("*", "_t.*").drop("_t"), "last_scores")
    # Where all rows of the last score belong to the top, their order doesn't matter.
    split = last.where(F.col("k") < F.col("_above") + F.col("_c"))
    ties = _tie_positions(rows.join(split.select(*g, score).distinct(), on=[*g, score], how="left_semi"), [*g, score], key)
    taken = (ties.join(split.select(*g, score, "top_frac", (F.col("k") - F.col("_above")).alias("_need")), on=[*g, score])
             .where(F.col("_pos") <= F.col("_need"))
             .groupBy(*g, "top_frac").agg(F.coalesce(F.sum("_label"), F.lit(0.0)).alias("_ty"), F.count("_label").alias("_tm")))
    top_rate = ratio(F.col("_above__y") + F.coalesce("_ty", "_y"), F.col("_above__m") + F.coalesce("_tm", "_m"))
    base = ratio("_total__y", "_total__m")
    lift = F.when(base.isNull() | (base == 0), F.lit(0.0)).otherwise(top_rate / base)
    return last.join(taken, on=[*g, "top_frac"], how="left").select(
        *g, F.col("_n").alias("n"), "top_frac", "k", top_rate.alias("top_default_rate"), base.alias("base_rate"), lift.alias("lift"))


def score_band(score: str | Column = SCORE, bands: int = 10) -> Column:
    """Band b holds b/bands <= p < (b+1)/bands (edges: nearest doubles); the top band holds 1.0."""
    p = F.col(score) if isinstance(score, str) else score
    guess = F.floor(p * bands).cast("int")
    lower = guess.cast("double") / F.lit(float(bands))
    upper = (guess + 1).cast("double") / F.lit(float(bands))
    band = (F.when(p < lower, guess - 1).when(p >= upper, guess + 1).otherwise(guess))
    return F.least(F.greatest(band, F.lit(0)), F.lit(bands - 1))


def calibration(df: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL,
                bands: int = 10) -> DataFrame:
    return (df.withColumn("band", score_band(score, bands))
            .groupBy(*group_cols, "band")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_p_hat"),
                 F.avg(F.col(label).cast("double")).alias("default_rate")))


PSI_FLOOR = 0.0001


def psi_by(df: DataFrame, group_cols: list[str], value: str, period: str,
           base_period: str = "train", null_bin: bool = False) -> DataFrame:
    """Population stability index of ``value`` between two periods, per group.

    Edges are the 0.1..0.9 quantiles (linear interpolation) of the base
    period's non-NULL values.  Bins: x <= e1, e_j < x <= e_j+1, x > e9, plus a
    NULL bin when ``null_bin``; shares use all rows of the period and are
    floored at 0.0001.  psi = sum((d - t) * ln(d / t)); NULL when either
    period has no rows (there is no share to compare).
    """
    g = list(group_cols)
    probs = {f"e{i}": i / 10 for i in range(1, 10)}
    edges = exact_quantiles(df.where(F.col(period) == base_period), g, value, probs)
    rows = df.join(edges.select(*g, *probs), on=g, how="left") if g else df
    x = F.col(value)
    bin_expr = F.lit(9)
    for i in range(9, 0, -1):
        bin_expr = F.when(x <= F.col(f"e{i}"), F.lit(i - 1)).otherwise(bin_expr)
    bin_expr = F.when(x.isNull(), F.lit(10)).otherwise(bin_expr)
    binned = (rows.withColumn("_bin", bin_expr)
              .groupBy(*g, "_bin")
              .agg(F.count(F.when(F.col(period) == base_period, 1)).alias("_t"),
                   F.count(F.when(F.col(period) != base_period, 1)).alias("_d")))
    nbins = 11 if null_bin else 10
    totals = binned.groupBy(*g).agg(F.sum("_t").alias("train_n"), F.sum("_d").alias("deploy_n"),
                                    *[F.sum(F.when(F.col("_bin") == b, F.col("_t"))).alias(f"_t{b}")
                                      for b in range(nbins)],
                                    *[F.sum(F.when(F.col("_bin") == b, F.col("_d"))).alias(f"_d{b}")
                                      for b in range(nbins)])
    terms = []
    for b in range(nbins):
        t = F.greatest(ratio(F.coalesce(F.col(f"_t{b}"), F.lit(0)), "train_n"), F.lit(PSI_FLOOR))
        d = F.greatest(ratio(F.coalesce(F.col(f"_d{b}"), F.lit(0)), "deploy_n"), F.lit(PSI_FLOOR))
        terms.append((d - t) * F.log(d / t))
    psi = terms[0]
    for t in terms[1:]:
        psi = psi + t
    psi = F.when((F.col("train_n") > 0) & (F.col("deploy_n") > 0), psi)
    return totals.select(*g, psi.alias("psi"), F.col("train_n").cast("bigint").alias("train_n"),
                         F.col("deploy_n").cast("bigint").alias("deploy_n"))


def approx_lift(df: DataFrame, group_cols: list[str], frac: float, score: str = SCORE,
                label: str = LABEL) -> DataFrame:
    """Top-fraction lift from per-score counts only (no row ranking).

    Rows with a score above the boundary count fully; of the boundary
    score's rows, the needed number is taken at that score's default rate.
    Exact n and base rate.
    """
    g = list(group_cols)
    y = F.col(label).cast("double")
    per_score = df.groupBy(*g, score).agg(F.count(F.lit(1)).alias("_c"), F.sum(y).alias("_y"))
    per_score = (running_sums(per_score, g, score, ["_c"], descending=True)
                 .withColumnRenamed("_total__c", "_n").withColumnRenamed("_cum__c", "_end")
                 .withColumn("_k", top_k(F.col("_n"), frac)))
    take = F.least(F.greatest(F.col("_k") - (F.col("_end") - F.col("_c")), F.lit(0)), F.col("_c"))
    out = (per_score.groupBy(*g)
           .agg(F.sum("_c").alias("n"), F.sum("_y").alias("_yall"),
                F.sum(take * F.col("_y") / F.col("_c")).alias("_ytop"), F.max("_k").alias("_k")))
    base = F.col("_yall") / F.col("n")
    top = F.col("_ytop") / F.col("_k")
    lift = F.when((F.col("n") == 0) | (base == 0), F.lit(0.0)).otherwise(top / base)
    return out.select(*g, F.col("n").cast("bigint").alias("n"), base.alias("base_rate"), lift.alias("lift"))


def binned_auc(df: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL,
               bins: int = 1 << 14) -> DataFrame:
    """ROC AUC with scores in [0, 1] rounded down to ``bins`` equal bins.

    Pairs that share a bin count one half, so the error is at most the share
    of positive/negative pairs inside one bin.  The bin table is small and
    its running sums fit one task per group.
    """
    g = list(group_cols)
    y = F.col(label)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = (df.where(F.col(score).isNotNull() & y.isNotNull())
              .groupBy(*g, b.alias("_bin"))
              .agg(F.count(F.when(y == 1, 1)).cast("double").alias("_pos"),
                   F.count(F.when(y == 0, 1)).cast("double").alias("_neg")))
    w = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum_neg", F.sum("_neg").over(w))
    out = (counts.groupBy(*g)
           .agg(F.sum(F.col("_pos") * (F.col("_cum_neg") - F.col("_neg") / 2)).alias("_num"),
                F.sum("_pos").alias("_np"), F.sum("_neg").alias("_nn"),
                F.sum(F.col("_pos") + F.col("_neg")).alias("_n")))
    return out.select(*g, ratio(F.col("_num"), F.col("_np") * F.col("_nn")).alias("auc"),
                      F.col("_n").cast("bigint").alias("n"))
