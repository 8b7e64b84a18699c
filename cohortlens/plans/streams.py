"""Streaming jobs over landing folders of Parquet files.

Each job takes the landing folder of its stream, an output folder for its
tables and (inside it) the stream checkpoint, runs until the landed files
are processed and returns its result table.  Running it again after more
files land resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..sources import tables
from ..streaming import jobs
from .common import cleaning_stats, user_dimension
from .models import forest_model


def _schema(spark: SparkSession, landing_dir: str, schema=None):
    return schema if schema is not None else spark.read.parquet(landing_dir).schema


def account_stream_ingest(spark: SparkSession, landing_dir: str, out_dir: str, schema=None) -> DataFrame:
    """Raw account table with one row per record id; repeats counted per batch."""
    schema = _schema(spark, landing_dir, schema)
    stream = jobs.file_stream(spark, landing_dir, schema)
    handler = jobs.account_ingest_handler(f"{out_dir}/accounts", f"{out_dir}/dropped_repeats")
    jobs.run_until_drained(stream, handler, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/accounts").select(*schema.fieldNames())


def streaming_cohort_profit(spark: SparkSession, landing_dir: str, out_dir: str, schema=None) -> DataFrame:
    """Running defaults and profit per month and cohort, each record counted once."""
    schema = _schema(spark, landing_dir, schema)
    stream = jobs.file_stream(spark, landing_dir, schema)
    handler = jobs.cohort_profit_handler(f"{out_dir}/counted", f"{out_dir}/sums")
    jobs.run_until_drained(stream, handler, f"{out_dir}/_checkpoint")
    return jobs.cohort_profit(spark.read.parquet(f"{out_dir}/sums"))


def late_record_quarantine(spark: SparkSession, landing_dir: str, out_dir: str, schema=None) -> DataFrame:
    schema = _schema(spark, landing_dir, schema)
    stream = jobs.file_stream(spark, landing_dir, schema)
    handler = jobs.late_split_handler(f"{out_dir}/accounts", f"{out_dir}/quarantine")
    jobs.run_until_drained(stream, handler, f"{out_dir}/_checkpoint")
    # Without a late record the quarantine holds no file that could tell its columns.
    stored = StructType(list(schema.fields)).add("lag_days", "double")
    return (spark.read.schema(stored).parquet(f"{out_dir}/quarantine")
            .select("record_id", "user_id", F.col("month").cast("bigint").alias("month"), "channel",
                    "ingest_ts", "lag_days"))


def streaming_score_monitor(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str,
                            schema=None) -> DataFrame:
    """Score quality per scorer and record month while scores (and rescores) arrive."""
    schema = _schema(spark, landing_dir, schema)
    records = tables.card_months(spark, data_dir).select("record_id", "month", "default_next")
    stream = jobs.file_stream(spark, landing_dir, schema)
    handler = jobs.score_monitor_handler(f"{out_dir}/scores", f"{out_dir}/changes", records)
    jobs.run_until_drained(stream, handler, f"{out_dir}/_checkpoint")
    return jobs.score_monitor(spark.read.parquet(f"{out_dir}/changes"))


def feed_stream_load(spark: SparkSession, landing_dir: str, out_dir: str, schema=None) -> DataFrame:
    """Typed rows of streamed upload files, which may land in several parts."""
    schema = _schema(spark, landing_dir, schema)
    stream = jobs.file_stream(spark, landing_dir, schema)
    handler = jobs.feed_handler(f"{out_dir}/typed", f"{out_dir}/quarantine", f"{out_dir}/headers")
    jobs.run_until_drained(stream, handler, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/typed").select(
        "line_id", "user_id", "month", "default_next", "statement_balance", "profit_true", "split")


def stream_score_accounts(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str,
                          stats_path: str, schema=None) -> DataFrame:
    """Streamed records, once per record id, cleaned, enriched and scored by the saved forest."""
    schema = _schema(spark, landing_dir, schema)
    stats = cleaning_stats(spark, data_dir, stats_path)
    model = forest_model(spark, data_dir)
    stream = jobs.file_stream(spark, landing_dir, schema)
    handler = jobs.scoring_handler(f"{out_dir}/scores", stats, user_dimension(spark, data_dir), model)
    jobs.run_until_drained(stream, handler, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/scores").select("record_id", "split", "p_hat")

