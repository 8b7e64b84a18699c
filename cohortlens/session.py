"""Spark session helpers and the shared work folder.

Jobs that write tables or models put them under the session's checkpoint
folder (``spark.checkpoint.dir``), which a cluster points at shared storage.
The library never invents a machine-local folder of its own.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cohortlens",
                  extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder of this library."""
    return posixpath.join(checkpoint_root(spark), "cohortlens", *parts)


def new_path(spark: SparkSession, name: str) -> str:
    """A folder for one run's output, so that runs on other tables or at the same time don't meet."""
    return work_path(spark, name, uuid.uuid4().hex)


def stored_table(df, name: str):
    """Write ``df`` to a new shared folder and read it back.

    Unlike a checkpoint the result has no partitioning of its own and a known
    size, so Spark broadcasts it where it is small and can split skewed joins
    against it where it is not.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
