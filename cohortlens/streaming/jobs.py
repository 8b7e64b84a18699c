"""Streaming jobs.  Each reads a file stream and writes tables that survive restarts.

Progress lives in the stream's checkpoint folder.  Every micro-batch write
is idempotent: a batch replayed after a failure either finds its records
already stored (they are anti-joined away, looking only at the month
partitions the batch touches) or overwrites the one folder it owns, having
looked only at the folders of earlier batches.
So a stop at any point followed by a restart neither loses nor repeats rows,
and no state grows in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.calendar import lag_days
from ..operators import cleaning
from ..operators.upsert import read_existing
from ..operators.users import enrich_users
from ..sources import csv_feed

RECORD_KEY = "record_id"
MONTH = "month"
BATCH = "batch_id"
SCORE_KEY = [RECORD_KEY, "model_name"]
# Squared errors and scores are summed as decimals, so that a replaced score is taken back exactly.
EXACT = "decimal(28,18)"
# Days after the month end after which a record is quarantined as late.
LATE_AFTER_DAYS = 45.0
# Landed bytes that one micro-batch takes: each batch looks up earlier rows, so their number follows the data's size.
BATCH_BYTES = 1 << 30
# Folders that a batch of upload lines is stored in, by the upload's name.
FILE_GROUPS, FILE_GROUP = 16, "file_group"


def file_stream(spark: SparkSession, landing_dir: str, schema, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Parquet files of a landing folder, oldest first; a batch takes files up to a size, however many they are."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(landing_dir))


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str
                      ) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def store_batch(rows: DataFrame, path: str, batch_id: int, *partition_cols: str) -> None:
    """Write the batch's own folder of a table; a replayed batch replaces it."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(f"{path}/{BATCH}={batch_id}"))


def earlier_rows(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batches before this one stored, or None."""
    stored = read_existing(spark, path)
    return None if stored is None else stored.where(F.col(BATCH) < batch_id)


def new_records(batch: DataFrame, stored_tables: list[DataFrame | None]) -> DataFrame:
    """Batch records (one per record id) not yet in any stored table.

    Repeated deliveries share the whole row, month included, so only the
    stored month partitions the batch touches are read.
    """
    rows = batch.dropDuplicates([RECORD_KEY])
    months = rows.select(MONTH).distinct()
    for stored in stored_tables:
        if stored is None:
            continue
        seen = stored.join(months, on=MONTH, how="left_semi").select(MONTH, RECORD_KEY)
        rows = rows.join(seen, on=[MONTH, RECORD_KEY], how="left_anti")
    return rows


def account_ingest_handler(table_path: str, counts_path: str) -> Callable[[DataFrame, int], None]:
    """Append new records to the raw table; count dropped repeats per batch.

    A batch's counts are stored before its rows.  If it is replayed they stay
    as they are, as its own rows may be in the table by then.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, f"{counts_path}/batch_id={batch_id}"
        batch = batch.persist()
        fresh = new_records(batch, [read_existing(spark, table_path)]).persist()
        if read_existing(spark, counts) is None:
            n_in, n_new = batch.count(), fresh.count()
            (spark.createDataFrame([(batch_id, n_in, n_in - n_new)],
                                   "batch_id long, n_rows long, n_dropped long")
             .coalesce(1).write.mode("overwrite").parquet(counts))
        fresh.write.mode("append").partitionBy(MONTH).parquet(table_path)
        fresh.unpersist()
        batch.unpersist()
    return handle


def late_split_handler(table_path: str, quarantine_path: str,
                       late_after_days: float = LATE_AFTER_DAYS) -> Callable[[DataFrame, int], None]:
    """New records go to the account table, or to the quarantine when late."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = [read_existing(batch.sparkSession, path) for path in (table_path, quarantine_path)]
        fresh = new_records(batch, stored)
        fresh = fresh.withColumn("lag_days", lag_days(batch.schema, "ingest_ts", MONTH)).persist()
        late = F.col("lag_days") > F.lit(late_after_days)
        fresh.where(~late).drop("lag_days").write.mode("append").partitionBy(MONTH).parquet(table_path)
        fresh.where(late).write.mode("append").partitionBy(MONTH).parquet(quarantine_path)
        fresh.unpersist()
    return handle


def cohort_profit_handler(counted_path: str, sums_path: str) -> Callable[[DataFrame, int], None]:
    """Add up the batch's new records per month and cohort; keep the ids of counted records per month."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_records(batch, [earlier_rows(batch.sparkSession, counted_path, batch_id)]).persist()
        cohort = F.coalesce(F.col("age_group"), F.lit(cleaning.MISSING_COHORT))
        sums = (fresh.groupBy(F.col(MONTH).cast("bigint").alias("month"), cohort.alias("cohort"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("default_next").cast("bigint").alias("n_defaults"),
                     F.sum("profit_true").alias("total_profit")))
        store_batch(sums, sums_path, batch_id)
        store_batch(fresh.select(RECORD_KEY, MONTH), counted_path, batch_id, MONTH)
        fresh.unpersist()
    return handle


def cohort_profit(sums: DataFrame) -> DataFrame:
    """The running totals per month and cohort over the batches' sums."""
    return sums.groupBy("month", "cohort").agg(*[F.sum(c).alias(c) for c in ("n", "n_defaults", "total_profit")])


def score_monitor_handler(scores_path: str, changes_path: str, records: DataFrame
                          ) -> Callable[[DataFrame, int], None]:
    """Store what the arriving scores change in each scorer's monthly sums.

    A score that replaces an earlier one of the same record and scorer adds its
    own figures and takes back the earlier ones.  Arriving scores are kept in
    their record's month, so a batch reads and shuffles the scores of its own
    months only and writes nothing but its own rows.

    ``records`` holds record id, month and label; repeated rows do no harm.
    A score counts if its record is there when the score arrives.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        current = F.struct("scored_at", "p_hat", MONTH, "default_next")
        arriving = (batch.select(*SCORE_KEY, "scored_at", "p_hat").join(records, on=RECORD_KEY)
                    .groupBy(*SCORE_KEY).agg(F.max(current).alias("_s")).select(*SCORE_KEY, "_s.*").persist())
        versions = arriving.withColumn("_stored", F.lit(False))
        stored = earlier_rows(batch.sparkSession, scores_path, batch_id)
        if stored is not None:
            versions = versions.unionByName(
                stored.join(arriving.select(MONTH).distinct(), on=MONTH, how="left_semi")
                .join(arriving.select(*SCORE_KEY), on=SCORE_KEY, how="left_semi")
                .drop(BATCH).withColumn("_stored", F.lit(True)))
        signed = (versions.groupBy(*SCORE_KEY)
                  .agg(F.max(current).alias("_after"), F.max(F.when(F.col("_stored"), current)).alias("_before"))
                  .select("model_name", F.inline(F.array(F.struct(F.lit(1).alias("sign"), "_after.*"),
                                                         F.struct(F.lit(-1).alias("sign"), "_before.*"))))
                  .where(F.col("p_hat").isNotNull()))
        label, sign = F.col("default_next"), F.col("sign")
        changes = signed.groupBy("model_name", F.col(MONTH).cast("bigint").alias("month")).agg(
            F.sum(sign).alias("n"), F.sum(F.when(label.isNotNull(), sign)).alias("n_labels"),
            F.sum(sign * F.pow(F.col("p_hat") - label, 2).cast(EXACT)).alias("sq_error"),
            F.sum(sign * F.col("p_hat").cast(EXACT)).alias("p_hat"), F.sum(sign * label).alias("defaults"))
        store_batch(changes, changes_path, batch_id)
        store_batch(arriving, scores_path, batch_id, MONTH)
        arriving.unpersist()
    return handle


def score_monitor(changes: DataFrame) -> DataFrame:
    """Score quality per scorer and month, from the changes of all batches."""
    def mean(total: str, n: str):
        return F.try_divide(F.sum(total).cast("double"), F.sum(n))

    return (changes.groupBy("model_name", "month")
            .agg(F.sum("n").alias("n"), mean("sq_error", "n_labels").alias("brier"),
                 mean("p_hat", "n").alias("mean_p_hat"), mean("defaults", "n_labels").alias("default_rate"))
            .where(F.col("n") > 0))


def feed_handler(typed_path: str, quarantine_path: str, headers_path: str) -> Callable[[DataFrame, int], None]:
    """Parse arriving lines of upload files, each line once.

    A file's header is kept when its first part arrives, so an upload may land in
    any number of parts, in order, over any number of batches.  Lines that were
    stored before (a file delivered again) are left out.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = lines = batch.dropDuplicates(["line_id"]).persist()
        headers = csv_feed.file_headers(lines)
        known = earlier_rows(spark, headers_path, batch_id)
        if known is not None:
            headers = headers.join(known, on="file_name", how="left_anti")
        store_batch(headers, headers_path, batch_id)
        headers = spark.read.parquet(headers_path).where(F.col(BATCH) <= batch_id).drop(BATCH)

        def store(rows: DataFrame, path: str) -> None:
            store_batch(rows.withColumn(FILE_GROUP, group).repartition(FILE_GROUP), path, batch_id, FILE_GROUP)

        group = F.pmod(F.xxhash64("file_name"), F.lit(FILE_GROUPS)).cast("int")
        files = lines.select("file_name", group.alias(FILE_GROUP)).distinct()
        for path in (typed_path, quarantine_path):
            stored = earlier_rows(spark, path, batch_id)
            if stored is not None:
                seen = stored.join(files, on=[FILE_GROUP, "file_name"], how="left_semi").select("line_id")
                lines = lines.join(seen, on="line_id", how="left_anti")
        classified = csv_feed.classify_lines(lines, headers).persist()
        store(csv_feed.typed_rows(classified, "file_name"), typed_path)
        store(csv_feed.quarantine(classified), quarantine_path)
        classified.unpersist()
        arrived.unpersist()
    return handle


def scoring_handler(out_path: str, stats: cleaning.CleaningStats, users_first: DataFrame, model
                    ) -> Callable[[DataFrame, int], None]:
    """Clean new records with saved statistics, enrich them and score them with the saved model."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_records(batch, [earlier_rows(batch.sparkSession, out_path, batch_id)])
        clean = cleaning.apply_cleaning(fresh, stats)
        scored = model.score(enrich_users(clean, users_first), keep=[RECORD_KEY, "split", MONTH])
        store_batch(scored, out_path, batch_id, MONTH)
    return handle
