"""Incremental maintenance of the current-version account table and the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.upsert import merge_batch, read_merged
from ..session import new_path
from ..sources import tables

ACCOUNT_KEY = ["user_id", "month"]
ACCOUNT_ORDER = ["ingest_ts", "record_id"]
USER_KEY = ["user_id"]
USER_ORDER = ["record_seq"]


def merge_account_batches(spark: SparkSession, table_path: str, batches: list[DataFrame]) -> DataFrame:
    """Merge account-month batches: the latest load per (user, month) wins."""
    for batch in batches:
        merge_batch(spark, table_path, batch, ACCOUNT_KEY, ACCOUNT_ORDER, partition_col="month")
    return read_merged(spark, table_path, batches[0].columns, ACCOUNT_KEY, ACCOUNT_ORDER)


def merge_user_batches(spark: SparkSession, table_path: str, batches: list[DataFrame]) -> DataFrame:
    """Merge user-export batches: the lowest record_seq per user wins."""
    for batch in batches:
        merge_batch(spark, table_path, batch, USER_KEY, USER_ORDER, lowest=True)
    return read_merged(spark, table_path, batches[0].columns, USER_KEY, USER_ORDER, lowest=True)


def account_month_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge card_months, one load channel at a time, into the current-version table."""
    raw = tables.card_months(spark, data_dir)
    table_path = table_path or new_path(spark, "current_accounts")
    channels = sorted(r.channel for r in raw.select("channel").distinct().collect())
    batches = [raw.where(F.col("channel") == c) for c in channels]
    return merge_account_batches(spark, table_path, batches)


def user_dimension_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge card_users in three hash batches, out of order, into the user dimension."""
    users = tables.card_users(spark, data_dir)
    table_path = table_path or new_path(spark, "user_dimension")
    part = F.pmod(F.xxhash64("user_id", "record_seq"), F.lit(3))
    batches = [users.where(part == i) for i in (2, 0, 1)]
    return merge_user_batches(spark, table_path, batches)
