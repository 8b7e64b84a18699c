"""Comparisons of cohorts over time and under other shares of the book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import require_columns

DEFAULT_SHARES = (0.10, 0.20, 0.30, 0.45, 0.60)
MEASURES = {"default_rate": "default_next", "mean_profit": "profit_true"}


def _over_cohorts(column: str) -> Column:
    """Sum over a table of one row per cohort; account-months never reach this window."""
    return F.sum(column).over(Window.partitionBy(F.lit(0)))


def _total(column: str) -> Column:
    return F.coalesce(F.sum(F.col(column).cast("double")), F.lit(0.0))


def share_stress(rows: DataFrame, cohort: str | None = None, shares: Sequence[float] = DEFAULT_SHARES) -> DataFrame:
    """Expected profit per row if one cohort made up each share of the book.

    Without ``cohort``, every cohort is taken in turn.  A named cohort without
    rows changes nothing, so it gives the overall mean at every share.
    """
    require_columns(rows, ["age_group", "profit_true"], "share_stress")
    sums = rows.groupBy(F.col("age_group").alias("cohort")).agg(F.count(F.lit(1)).alias("n"), _total("profit_true").alias("profit"))
    if cohort is None:
        sums = sums.select("cohort", "n", "profit", (_over_cohorts("n") - F.col("n")).alias("n_rest"),
                           (_over_cohorts("profit") - F.col("profit")).alias("rest"))
    else:
        own, part = F.col("cohort").eqNullSafe(cohort), lambda when, c: F.sum(F.when(when, F.col(c)).otherwise(0))
        sums = sums.agg(part(own, "n").alias("n"), part(own, "profit").alias("profit"), part(~own, "n").alias("n_rest"),
                        part(~own, "profit").alias("rest")).withColumn("cohort", F.lit(cohort))
    mean, mean_rest = F.try_divide("profit", "n"), F.try_divide("rest", "n_rest")
    share = F.col("share")
    expected = (F.when(F.col("n") == 0, mean_rest).when(F.col("n_rest") == 0, share * mean)
                .otherwise(share * mean + (1 - share) * mean_rest))
    return (sums.withColumn("share", F.explode(F.array(*[F.lit(float(s)) for s in shares])))
            .select("cohort", "share", expected.alias("expected_profit")))


def change_attribution(rows: DataFrame) -> DataFrame:
    """Change of default rate and mean profit from train to deploy rows, by cohort.

    The mix effect comes from a cohort's changed share of the rows, the within
    effect from its changed behaviour; together they add up to the change.
    """
    in_train, in_deploy = F.col("split") == "train", F.col("split") == "deploy"
    counts = rows.where(in_train | in_deploy).groupBy("age_group").agg(
        F.count(F.when(in_train, 1)).alias("n_t"), F.count(F.when(in_deploy, 1)).alias("n_d"),
        *[F.sum(F.when(when, F.coalesce(F.col(c).cast("double"), F.lit(0.0))).otherwise(0.0)).alias(f"{m}_{s}")
          for m, c in MEASURES.items() for s, when in (("t", in_train), ("d", in_deploy))])
    measured = counts.withColumns({"all_t": _over_cohorts("n_t"), "all_d": _over_cohorts("n_d")} | {f"{m}_all": _over_cohorts(f"{m}_t") for m in MEASURES})
    each = measured.withColumn("m", F.explode(F.array(*[F.struct(
        F.lit(m).alias("measure"), F.try_divide(f"{m}_t", "n_t").alias("r_t"), F.try_divide(f"{m}_d", "n_d").alias("r_d"),
        F.try_divide(f"{m}_all", "all_t").alias("r_all")) for m in MEASURES])))
    w_t, w_d = F.try_divide("n_t", "all_t"), F.try_divide("n_d", "all_d")
    r_t, r_d, r_all = F.col("m.r_t"), F.col("m.r_d"), F.col("m.r_all")
    both = (F.col("all_t") > 0) & (F.col("all_d") > 0)
    mix = F.when(F.col("n_t") == 0, w_d * (r_d - r_all)).otherwise((w_d - w_t) * (r_t - r_all))
    within = F.when((F.col("n_t") == 0) | (F.col("n_d") == 0), 0.0).otherwise(w_d * (r_d - r_t))
    return each.select("m.measure", "age_group", w_t.alias("train_share"), w_d.alias("deploy_share"),
                       F.when(both, mix).alias("mix_effect"), F.when(both, within).alias("within_effect"))


def vintage_curves(rows: DataFrame) -> DataFrame:
    """Cumulative share of accounts that have defaulted, by first month and months since."""
    month = F.col("month").cast("bigint")
    accounts = rows.groupBy("user_id").agg(
        F.min(month).alias("vintage"), F.min(F.when(F.col("default_next") == 1, month)).alias("defaulted"), F.collect_set(month).alias("months"))
    # An account has at most one entry per calendar month.
    seen = (accounts.select("vintage", "defaulted", F.explode("months").alias("month")).groupBy("vintage", "month")
            .agg(F.count(F.when(F.col("month") == F.col("vintage"), 1)).alias("started"),
                 F.count(F.when(F.col("month") == F.col("defaulted"), 1)).alias("newly")))
    vintage = Window.partitionBy("vintage")
    so_far = vintage.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (seen.select("vintage", (F.col("month") - F.col("vintage")).alias("months_on_book"),
                        F.sum("started").over(vintage).alias("n_accounts"), F.sum("newly").over(so_far).alias("n_defaulted"))
            .withColumn("cum_default_rate", F.col("n_defaulted") / F.col("n_accounts")))
