"""Stored tables of the account warehouse, read as Parquet.

Each reader takes the folder that holds the tables; nothing here names a
fixed location.  Scans stay lazy so Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_TABLE = "card_months"
USER_TABLE = "card_users"
SCORE_TABLE = "partner_scores"
FEED_TABLE = "feed_lines"
POLICY_TABLE = "policy_settings"
SCENARIO_TABLE = "mix_scenarios"


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def card_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNT_TABLE)


def card_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_TABLE)


def partner_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_TABLE)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_TABLE)


def policy_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POLICY_TABLE)


def mix_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCENARIO_TABLE)
