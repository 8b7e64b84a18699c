"""Partner scores: the current score per record and scorer, and its join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

RECORD_KEY = "record_id"
SCORER = "model_name"
SCORE = "p_hat"


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (record_id, model_name): the latest scored_at wins.

    Equal scored_at would be settled by the larger p_hat, NULL last.
    """
    w = Window.partitionBy(RECORD_KEY, SCORER).orderBy(
        F.col("scored_at").desc_nulls_last(), F.col(SCORE).desc_nulls_last())
    return (scores.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(RECORD_KEY, SCORER, SCORE, "scored_at"))


def attach_scores(accounts: DataFrame, scores: DataFrame, model_name: str | None = None) -> DataFrame:
    """Inner join of account rows to their current, non-NULL partner score.

    Scores are hash-partitioned on the record id before picking the current
    one, which also satisfies the join: with the account rows already
    partitioned on the record id by their dedup, neither side shuffles again.
    """
    picked = scores if model_name is None else scores.where(F.col(SCORER) == model_name)
    current = latest_scores(picked.repartition(RECORD_KEY))
    current = current.where(F.col(SCORE).isNotNull()).select(RECORD_KEY, SCORER, SCORE)
    return accounts.join(current, on=RECORD_KEY, how="inner")


def score_join_audit(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per scorer: rows, rescored records, NULL current scores, orphans, unscored records."""
    per_record = (scores.groupBy(SCORER, RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("_rows")))
    current = latest_scores(scores).select(SCORER, RECORD_KEY, SCORE)
    records = accounts.select(RECORD_KEY).distinct().withColumn("_known", F.lit(True))
    joined = (per_record.join(current, on=[SCORER, RECORD_KEY], how="inner")
              .join(records, on=RECORD_KEY, how="left"))
    stats = (joined.groupBy(SCORER)
             .agg(F.sum("_rows").cast("bigint").alias("n_score_rows"),
                  F.count(F.when(F.col("_rows") > 1, 1)).cast("bigint").alias("n_rescored"),
                  F.count(F.when(F.col(SCORE).isNull(), 1)).cast("bigint").alias("n_current_null"),
                  F.count(F.when(F.col("_known").isNull(), 1)).cast("bigint").alias("n_orphans"),
                  F.count(F.when(F.col("_known").isNotNull(), 1)).cast("bigint").alias("_matched")))
    n_records = records.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return stats.select(SCORER, "n_score_rows", "n_rescored", "n_current_null", "n_orphans",
                        (n_records - F.col("_matched")).cast("bigint").alias("n_unscored"))


def score_coverage(accounts: DataFrame, scores: DataFrame) -> DataFrame:
    """Per month and scorer: records, records with a usable current score, coverage."""
    records = (accounts.select(RECORD_KEY, F.col("month").cast("bigint").alias("month"))
               .distinct())
    usable = (latest_scores(scores).where(F.col(SCORE).isNotNull())
              .select(RECORD_KEY, SCORER))
    scorers = scores.select(SCORER).distinct()
    per_month = records.groupBy("month").agg(F.count(F.lit(1)).alias("n_records"))
    scored = (records.join(usable, on=RECORD_KEY, how="inner")
              .groupBy("month", SCORER).agg(F.count(F.lit(1)).alias("n_scored")))
    # Every month meets every scorer: months and scorers are both small
    # aggregates, so the grid is built by exploding the scorer list per month.
    scorer_list = scorers.agg(F.collect_set(SCORER).alias("s")).select("s").scalar()
    grid = per_month.select("month", "n_records", F.explode(scorer_list).alias(SCORER))
    return (grid.join(scored, on=["month", SCORER], how="left")
            .select("month", SCORER, "n_records",
                    F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"))
            .withColumn("coverage", F.col("n_scored") / F.col("n_records")))
