"""Helpers shared by the corpus operators: stored intermediates, checked broadcasts, word shingles."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import work_path
from ..sources.tables import read_table

# Rows of a few numbers or short strings that one task may hold as a hash table.
BROADCAST_ROWS = 1_000_000
SHINGLE_WORDS = 5
# A word of letters and digits: no ASCII control, space or punctuation, upper case already lowered.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Later steps read the files, so a lost executor costs the steps after this
    one only, and several readers don't repeat the work above it.
    """
    path = work_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored join side for broadcast if it has at most ``max_rows`` rows; else Spark shuffles it."""
    return F.broadcast(table) if table.count() <= max_rows else table


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as make it none of the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shingle_hashes(words: Column) -> Column:
    """Distinct 64-bit hashes of the runs of five words in an array column.

    Fewer words count as one run; no words give an empty array.
    """
    size = F.size(words)
    runs = F.transform(F.sequence(F.lit(0), size - SHINGLE_WORDS),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    return (F.when(size >= SHINGLE_WORDS, F.array_distinct(runs))
            .when(size > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<bigint>")))
