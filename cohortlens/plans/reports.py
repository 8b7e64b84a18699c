"""Portfolio reports over cleaned account-months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.columns import ratio
from ..operators import cleaning, metrics
from .common import TRAIN, DEPLOY, cleaned_accounts

COHORT = "age_group"
PSI_COLUMNS = (*cleaning.SPEND_COLUMNS, "monthly_spend", "payment_rate", "apr", "statement_balance",
               "credit_limit")


def category_cohort_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaned_accounts(spark, data_dir)
    counts = rows.groupBy("split", COHORT, "primary_category").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("split", COHORT))
    return counts.withColumn("share", F.col("n") / total)


def cohort_default_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaned_accounts(spark, data_dir)
    y = F.col("default_next").cast("double")
    out = rows.groupBy(COHORT).agg(
        F.count(F.when(F.col("split") == TRAIN, 1)).alias("train_n"),
        F.avg(F.when(F.col("split") == TRAIN, y)).alias("train_default_rate"),
        F.count(F.when(F.col("split") == DEPLOY, 1)).alias("deploy_n"),
        F.avg(F.when(F.col("split") == DEPLOY, y)).alias("deploy_default_rate"))
    return out.withColumn("rate_change", F.col("deploy_default_rate") - F.col("train_default_rate"))


def feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each numeric account column between train and deploy rows."""
    rows = cleaned_accounts(spark, data_dir).where(F.col("split").isin(TRAIN, DEPLOY))
    long = rows.select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in PSI_COLUMNS])).alias("_x")).select("split", "_x.*")
    return metrics.psi_by(long, ["column_name"], "value", "split", base_period=TRAIN, null_bin=True)


def monthly_cohort_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaned_accounts(spark, data_dir)
    out = rows.groupBy("month", COHORT).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("default_next").cast("bigint").alias("n_defaults"),
        F.sum("profit_true").alias("total_profit"))
    return (out.withColumn("default_rate", F.col("n_defaults") / F.col("n"))
            .withColumn("mean_profit", F.col("total_profit") / F.col("n"))
            .select("month", COHORT, "n", "n_defaults", "default_rate", "total_profit", "mean_profit"))


def rolling_cohort_default(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Trailing ``months``-month default rate per cohort, by month value.

    Rows are first reduced to one per (cohort, month); the range window then
    runs over that small table.
    """
    rows = cleaned_accounts(spark, data_dir)
    per_month = rows.groupBy(COHORT, "month").agg(F.count(F.lit(1)).alias("_n"),
                                                  F.sum("default_next").alias("_d"))
    w = Window.partitionBy(COHORT).orderBy("month").rangeBetween(-(months - 1), 0)
    return (per_month.select(COHORT, "month",
                             F.sum("_n").over(w).cast("bigint").alias("win_rows"),
                             F.sum("_d").over(w).cast("bigint").alias("win_defaults"))
            .withColumn("win_default_rate", F.col("win_defaults") / F.col("win_rows")))


def spend_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend totals and mix per (split, cohort), per split and overall."""
    rows = cleaned_accounts(spark, data_dir)
    total = None
    for c in cleaning.SPEND_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    out = (rows.withColumn("_total", total)
           .rollup("split", COHORT)
           .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_rows"),
                F.sum("_total").alias("total_spend"), F.sum("spend_travel").alias("_travel"),
                F.sum("spend_dining").alias("_dining"), F.avg("monthly_spend").alias("mean_monthly_spend")))
    level = F.when(F.col("_gid") == 0, "cohort").when(F.col("_gid") == 1, "split").otherwise("all")
    return out.select(level.alias("level"), "split", COHORT, "n_rows", "total_spend",
                      ratio("_travel", "total_spend").alias("travel_share"),
                      ratio("_dining", "total_spend").alias("dining_share"),
                      "mean_monthly_spend")
