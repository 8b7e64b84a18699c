"""Shared first steps of the jobs: raw load, cleaning, enrichment, scores."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..models.store import input_fingerprint
from ..operators import cleaning, scores as score_ops, users
from ..session import stored_table, work_path
from ..sources import tables

DEPLOY = "deploy"
TRAIN = "train"
PRIMARY_SCORER = "bureau_a"
# The account table guarantees that rows sharing a record id are whole
# copies of one delivery, so dedup groups on the record id alone.
RECORD_PARTITIONING = ["record_id"]


def clean_output_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the cleaning job keeps its table and statistics for this table version."""
    return work_path(spark, "clean_accounts", input_fingerprint(spark, data_dir, [tables.ACCOUNT_TABLE]))


def cleaning_stats(spark: SparkSession, data_dir: str, path: str | None = None) -> cleaning.CleaningStats:
    """Cleaning statistics of the account table, fitted once per table version.

    The fit reads the whole table twice (spend quantiles over the raw rows,
    cohort medians over the deduplicated rows, which costs a shuffle of the
    table).  Its result is a few values per spend column and cohort.  It is
    stored in the shared work folder, keyed by the table's files and their
    times of change, so every job over the same table version applies the same
    statistics and only the first pays for the fit; a changed table gets a
    new key and a new fit.  ``path`` overrides where they are kept.
    """
    path = path or f"{clean_output_dir(spark, data_dir)}/stats"
    try:
        return cleaning.CleaningStats.load(spark, path)
    except AnalysisException:
        pass
    raw = tables.card_months(spark, data_dir)
    stats = cleaning.fit_cleaning_stats(raw, cleaning.drop_repeated_rows(raw, RECORD_PARTITIONING))
    try:
        stats.save(spark, path, mode="errorifexists")
    except AnalysisException:
        # Another job stored the same fit first.
        pass
    return stats


def cleaned_accounts(spark: SparkSession, data_dir: str,
                     stats: cleaning.CleaningStats | None = None,
                     split: str | None = None) -> DataFrame:
    """Account-months cleaned by the cleaning rules.

    ``split`` keeps one split; the filter runs before the dedup (copies share
    their split), so it reaches the Parquet scan.  Statistics always come
    from the whole table (see :func:`cleaning_stats`).
    """
    raw = tables.card_months(spark, data_dir)
    if stats is None:
        stats = cleaning_stats(spark, data_dir)
    rows = raw if split is None else raw.where(F.col("split") == split)
    return cleaning.apply_cleaning(cleaning.drop_repeated_rows(rows, RECORD_PARTITIONING), stats)


def first_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.first_per_key(tables.card_users(spark, data_dir))


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """First user records as a stored table, ready to join to account rows."""
    return stored_table(first_users(spark, data_dir), "first_users")


def prepared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned account-months with the first user record's extra columns."""
    return users.enrich_users(cleaned_accounts(spark, data_dir), user_dimension(spark, data_dir))


def scored_rows(spark: SparkSession, data_dir: str, model_name: str | None = PRIMARY_SCORER,
                split: str | None = DEPLOY) -> DataFrame:
    """Cleaned rows of a split joined to their current, non-NULL partner score."""
    clean = cleaned_accounts(spark, data_dir, split=split)
    return score_ops.attach_scores(clean, tables.partner_scores(spark, data_dir), model_name)
