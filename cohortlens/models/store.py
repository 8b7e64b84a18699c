"""Saved models, keyed by the tables they were trained on.

A model is stored under the shared work folder with a key derived from the
table location, the table files with their sizes and times of change, and
the training settings.  Jobs that need a model load the stored one and train only when
none matches, so a scheduled run trains once and every report scores with
the same model.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import work_path
from ..sources import tables


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A key that changes when a file of the tables is added, removed or rewritten."""
    parts = [data_dir]
    for name in names:
        files = tables.read_table(spark, data_dir, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        each = files.groupBy(*files.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(str(each.agg(F.sum(F.xxhash64(*each.columns).cast("decimal(38,0)"))).first()[0]))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def model_path(spark: SparkSession, data_dir: str, kind: str, settings: dict) -> str:
    key = input_fingerprint(spark, data_dir, [tables.ACCOUNT_TABLE, tables.USER_TABLE])
    digest = hashlib.sha1(json.dumps(settings, sort_keys=True, default=str).encode()).hexdigest()[:8]
    return work_path(spark, "models", f"{kind}-{key}-{digest}")


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
