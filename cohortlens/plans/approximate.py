"""Approximate statistics for very large tables (sketches, no exact sorts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import missing_as_null
from ..operators import cleaning
from ..sources import tables
from .common import RECORD_PARTITIONING

# Relative rank error 1/accuracy of percentile_approx.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.card_months(spark, data_dir)
    return (raw.groupBy(F.col("month").cast("bigint").alias("month"))
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("n_users"),
                 F.count(F.lit(1)).alias("n_rows")))


def approx_spend_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.card_months(spark, data_dir)
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("spend_column"), missing_as_null(F.col(c).cast("double")).alias("v"))
        for c in cleaning.SPEND_COLUMNS])).alias("_x")).select("_x.*")
    return (long.groupBy("spend_column")
            .agg(F.percentile_approx("v", cleaning.CAP_QUANTILE, QUANTILE_ACCURACY).alias("cap"),
                 F.count("v").alias("n_values")))


def approx_cohort_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.card_months(spark, data_dir)
    dedup = cleaning.drop_repeated_rows(raw, RECORD_PARTITIONING).where(F.col("age_group").isNotNull())
    return (dedup.groupBy("age_group")
            .agg(*[F.percentile_approx(missing_as_null(c), 0.5, QUANTILE_ACCURACY).alias(f"{c}_median")
                   for c in cleaning.RATE_COLUMNS],
                 F.count(F.lit(1)).alias("n_rows")))
