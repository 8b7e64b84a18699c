"""Keyed merges of arriving batches into a stored table.

A table only grows: each batch appends its rows that beat the stored ones, and
readers take the winner per key.  No stored file is ever replaced, so readers
keep a whole table while a batch is written or after a job died writing it,
and a batch costs its own rows to write, however large the table is.  The
winner is decided by an ordering, so the result does not depend on how rows are
split into batches or in which order those arrive, and a batch merged twice (or
partly, then again) changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def winner_per_key(df: DataFrame, key: list[str], order: list[str], lowest: bool = False) -> DataFrame:
    """The whole row with the greatest (or lowest) ordering per key."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    by = F.struct(*[F.col(c) for c in order])
    pick = F.min_by(whole, by) if lowest else F.max_by(whole, by)
    return df.groupBy(*key).agg(pick.alias("_w")).select("_w.*")


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first row is stored."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, key: list[str],
                order: list[str], lowest: bool = False, partition_col: str | None = None) -> None:
    """Append the batch's rows that beat the stored ones (``table_path`` is created if absent).

    Of the stored table only the key and ordering columns are read, and with
    ``partition_col`` (one of the key columns) only the partitions the batch touches.
    """
    arriving = winner_per_key(batch, key, order, lowest)
    stored = read_existing(spark, table_path)
    if stored is not None:
        if partition_col is not None:
            stored = stored.join(batch.select(partition_col).distinct(), on=partition_col, how="left_semi")
        by_a, by_s = (F.struct(*[F.col(f"{side}.{c}") for c in order]) for side in "as")
        same_key = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}")) for c in key])
        as_good = by_s <= by_a if lowest else by_s >= by_a
        arriving = arriving.alias("a").join(stored.select(*dict.fromkeys(key + order)).alias("s"),
                                            same_key & as_good, "left_anti")
    writer = arriving.write.mode("append")
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(table_path)


def read_merged(spark: SparkSession, table_path: str, columns: list[str], key: list[str], order: list[str],
                lowest: bool = False) -> DataFrame:
    """The merged table: one row per key.  Write it to a new folder to drop superseded rows for good."""
    return winner_per_key(spark.read.parquet(table_path).select(*columns), key, order, lowest)
