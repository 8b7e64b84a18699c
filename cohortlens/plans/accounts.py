"""Account and user preparation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.calendar import lag_days
from ..functions.columns import require_columns
from ..operators import cleaning, users
from ..session import new_path
from ..sources import tables
from .common import RECORD_PARTITIONING, clean_output_dir, cleaned_accounts, cleaning_stats, first_users, user_dimension

REQUIRED_ACCOUNT_COLUMNS = ("record_id", "user_id", "month", "age_group", "primary_category",
                            *cleaning.SPEND_COLUMNS, "monthly_spend", "payment_rate", "apr", "split")
# The pooled corporate account; restatement reports leave it out.
POOLED_ACCOUNT = 900000001


def dedup_account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated deliveries removed (every column compared); values unchanged."""
    return cleaning.drop_repeated_rows(tables.card_months(spark, data_dir))


def category_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.category_normalization(tables.card_months(spark, data_dir), RECORD_PARTITIONING)


def spend_quantile_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.spend_quantile_caps(tables.card_months(spark, data_dir))


def cohort_rate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.card_months(spark, data_dir)
    return cleaning.cohort_rate_medians(cleaning.drop_repeated_rows(raw, RECORD_PARTITIONING))


def account_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.load_validation(tables.card_months(spark, data_dir), RECORD_PARTITIONING)


def clean_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the account-months, write them and their statistics, return the table."""
    raw = tables.card_months(spark, data_dir)
    require_columns(raw, REQUIRED_ACCOUNT_COLUMNS, "clean_accounts")
    out_dir = out_dir or clean_output_dir(spark, data_dir)
    dedup = cleaning.drop_repeated_rows(raw, RECORD_PARTITIONING)
    stats = cleaning_stats(spark, data_dir, f"{out_dir}/stats")
    cleaning.apply_cleaning(dedup, stats).write.mode("overwrite").parquet(f"{out_dir}/accounts")
    return spark.read.parquet(f"{out_dir}/accounts")


def cleaning_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per cleaning rule, written next to the cleaned table."""
    raw = tables.card_months(spark, data_dir)
    out_dir = out_dir or clean_output_dir(spark, data_dir)
    dedup = cleaning.drop_repeated_rows(raw, RECORD_PARTITIONING)
    stats = cleaning_stats(spark, data_dir, f"{out_dir}/stats")
    report = cleaning.cleaning_report(raw, stats, dedup)
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def first_user_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_users(spark, data_dir)


def enrich_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned account-months plus user columns; user records that would repeat rows stop the job."""
    dimension = user_dimension(spark, data_dir)
    users.verify_one_row_per_key(dimension)
    return users.enrich_users(cleaned_accounts(spark, data_dir), dimension)


def prepare_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, enrich and write one table partitioned by split; rerun replaces it."""
    raw = tables.card_months(spark, data_dir)
    require_columns(raw, REQUIRED_ACCOUNT_COLUMNS, "prepare_accounts")
    require_columns(tables.card_users(spark, data_dir), ["user_id", "record_seq"], "prepare_accounts")
    out_dir = out_dir or new_path(spark, "prepare_accounts")
    dedup = cleaning.drop_repeated_rows(raw, RECORD_PARTITIONING)
    clean = cleaning.apply_cleaning(dedup, cleaning_stats(spark, data_dir))
    joined = users.enrich_users(clean, user_dimension(spark, data_dir))
    (joined.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/accounts"))
    written = spark.read.parquet(f"{out_dir}/accounts")
    counts = written.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    counts.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/row_counts")
    return written.select(*joined.columns)


def user_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_conflicts(tables.card_users(spark, data_dir))


def users_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.users_without_profile(tables.card_months(spark, data_dir),
                                       tables.card_users(spark, data_dir))


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-months delivered in two or more distinct versions.

    first_* is the earliest load, current_* the latest (ties: higher record id).
    One aggregate per (user, month) picks both versions; no window sorts.
    """
    raw = tables.card_months(spark, data_dir)
    rows = (cleaning.drop_repeated_rows(raw, RECORD_PARTITIONING)
            .where(F.col("user_id") != POOLED_ACCOUNT))
    figures = F.struct("record_id", "statement_balance", "payment_rate")
    load_order = F.struct("ingest_ts", "record_id")
    return (rows.groupBy("user_id", "month")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.min_by(figures, load_order).alias("_first"),
                 F.max_by(figures, load_order).alias("_cur"))
            .where(F.col("n_versions") >= 2)
            .select("user_id", "month", "n_versions",
                    F.col("_first.record_id").alias("first_record_id"),
                    F.col("_cur.record_id").alias("current_record_id"),
                    F.col("_first.statement_balance").alias("first_statement_balance"),
                    F.col("_cur.statement_balance").alias("current_statement_balance"),
                    F.col("_first.payment_rate").alias("first_payment_rate"),
                    F.col("_cur.payment_rate").alias("current_payment_rate")))


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: float = 30.0) -> DataFrame:
    """Records per month and channel, how many loaded over ``late_days`` after month end."""
    raw = tables.card_months(spark, data_dir)
    rows = cleaning.drop_repeated_rows(raw, RECORD_PARTITIONING)
    lag = lag_days(rows.schema, "ingest_ts", "month")
    return (rows.withColumn("_lag", lag)
            .groupBy(F.col("month").cast("bigint").alias("month"), "channel")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("_lag") > late_days, 1)).alias("n_late"),
                 F.max("_lag").alias("max_lag_days")))
