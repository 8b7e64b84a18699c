"""Cohort comparisons over the stored account table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cohorts
from .common import DEPLOY, cleaned_accounts


def cohort_share_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected profit per deploy row if any one cohort made up each default share."""
    return cohorts.share_stress(cleaned_accounts(spark, data_dir, split=DEPLOY))


def cohort_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix and within-cohort effects on default rate and mean profit."""
    return cohorts.change_attribution(cleaned_accounts(spark, data_dir))


def default_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default rate of accounts by the month they first appear."""
    return cohorts.vintage_curves(cleaned_accounts(spark, data_dir))
