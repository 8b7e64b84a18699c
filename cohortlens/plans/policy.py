"""Profit what-ifs: incentive-offer policies and cohort-mix stress tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.columns import require_columns
from ..operators import policy as pol
from ..session import new_path
from ..sources import tables
from .common import DEPLOY, cleaned_accounts, scored_rows

BASELINE = "baseline"
SWEEP_STEPS = 20
SEARCH_STEPS = 1000
# Relative tolerance when several thresholds tie for the best profit.
BEST_TOLERANCE = 1e-9


def _scored_for_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.card_months(spark, data_dir)
    require_columns(raw, [pol.PROFIT, pol.COHORT], "policy impact")
    return scored_rows(spark, data_dir)


def policy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline = pol.policy_by_name(tables.policy_settings(spark, data_dir), BASELINE)
    rows = pol.policy_rows(_scored_for_policy(spark, data_dir), baseline)
    return rows.select("record_id", "age_group", "p_hat", "profit_true", "incentive_offer", "delta",
                       "balance", "avoided_loss", "policy_cost")


def policy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = tables.policy_settings(spark, data_dir)
    return pol.policy_totals(_scored_for_policy(spark, data_dir), policies)


def policy_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = tables.policy_settings(spark, data_dir)
    return pol.policy_by_cohort(_scored_for_policy(spark, data_dir), policies)


def policy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit without and with each policy per deploy month: when a policy stops paying."""
    policies = tables.policy_settings(spark, data_dir)
    return pol.policy_by_group(_scored_for_policy(spark, data_dir), policies, ["month"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline costs at thresholds 0.00, 0.05, ..., 1.00."""
    baseline = pol.policy_by_name(tables.policy_settings(spark, data_dir), BASELINE)
    grid = pol.threshold_grid(_scored_for_policy(spark, data_dir), SWEEP_STEPS, [baseline])
    return grid.select("threshold", "n_offers", "offer_rate", "profit_with_policy",
                       (F.col("profit_with_policy") - F.col("profit_no_policy")).alias("gain"))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored policy's costs, the lowest threshold (0.001 grid) reaching the best profit."""
    policies = tables.policy_settings(spark, data_dir)
    grid = pol.threshold_grid(_scored_for_policy(spark, data_dir), SEARCH_STEPS, policies)
    w = Window.partitionBy("policy_name")
    best = F.max("profit_with_policy").over(w)
    near = (F.abs(F.col("profit_with_policy") - F.col("_best"))
            <= F.lit(BEST_TOLERANCE) * F.abs(F.col("_best")))
    return (grid.withColumn("_best", best)
            .where(near)
            .groupBy("policy_name")
            .agg(F.min_by(F.struct("threshold", "n_offers"), F.col("threshold")).alias("_b"),
                 F.max("_best").alias("best_profit"), F.max("profit_no_policy").alias("profit_no_policy"))
            .select("policy_name", F.col("_b.threshold").alias("best_threshold"), "best_profit",
                    F.col("_b.n_offers").alias("n_offers"), "profit_no_policy"))


def cohort_mix_stress(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected deploy profit per row for every stored cohort-mix scenario, written out."""
    raw = tables.card_months(spark, data_dir)
    require_columns(raw, [pol.COHORT, pol.PROFIT], "cohort mix stress")
    rows = cleaned_accounts(spark, data_dir, split=DEPLOY)
    result = pol.cohort_mix_stress(rows, tables.mix_scenarios(spark, data_dir))
    out_dir = out_dir or new_path(spark, "cohort_mix_stress")
    result.coalesce(1).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def cohort_mix_stress_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scenario table without writing it (lazy)."""
    rows = cleaned_accounts(spark, data_dir, split=DEPLOY)
    return pol.cohort_mix_stress(rows, tables.mix_scenarios(spark, data_dir))


def policy_mix_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario profit per row without and with the baseline policy."""
    baseline = pol.policy_by_name(tables.policy_settings(spark, data_dir), BASELINE)
    rows = pol.policy_rows(_scored_for_policy(spark, data_dir), baseline)
    rows = rows.withColumn("_with", F.col("profit_true") + F.col("avoided_loss") - F.col("policy_cost"))
    values = {"expected_profit_no_policy": "profit_true", "expected_profit_with_policy": "_with"}
    return pol.cohort_mix_stress(rows, tables.mix_scenarios(spark, data_dir), values)
