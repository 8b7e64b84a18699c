"""Quality of the partner default scores on deploy account-months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import require_columns
from ..operators import metrics, recalibration, scores as score_ops
from ..session import stored_table
from ..sources import tables
from .common import DEPLOY, TRAIN, scored_rows

SCORER = "model_name"
COHORT = "age_group"
LIFT_FRACTIONS = (0.01, 0.02, 0.05, 0.10, 0.20, 0.30, 0.50, 1.0)
TOP_FRACTION = 0.10


def partner_score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.latest_scores(tables.partner_scores(spark, data_dir))


def cohort_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the bureau_a score per cohort on deploy rows."""
    return metrics.auc_by(scored_rows(spark, data_dir), [COHORT]).drop("brier", "n")


def cohort_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.brier_by(scored_rows(spark, data_dir), [COHORT])


def cohort_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, Brier score and size per scorer and cohort on deploy rows."""
    rows = scored_rows(spark, data_dir, model_name=None)
    require_columns(rows, [COHORT, "default_next"], "cohort_score_report")
    return metrics.auc_by(rows, [SCORER, COHORT]).select(SCORER, COHORT, "auc", "brier", "n")


def top_fraction(spark: SparkSession, data_dir: str, frac: float = TOP_FRACTION) -> DataFrame:
    """The top tenth of deploy rows by bureau_a score, ranked."""
    rows = scored_rows(spark, data_dir).select("record_id", COHORT, "p_hat", "default_next")
    top = metrics.top_fraction(rows, frac)
    return top.select("record_id", F.col("rank").cast("int").alias("rank"), COHORT, "p_hat",
                      "default_next")


def top_lift(spark: SparkSession, data_dir: str, frac: float = TOP_FRACTION) -> DataFrame:
    rows = scored_rows(spark, data_dir, model_name=None)
    out = metrics.lift_at(rows, [SCORER], [frac])
    return out.select(SCORER, "n", "k", "top_default_rate", "base_rate", "lift")


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored_rows(spark, data_dir, model_name=None)
    return metrics.lift_at(rows, [SCORER], LIFT_FRACTIONS).select(SCORER, "top_frac", "k", "lift")


def cohort_top_lift(spark: SparkSession, data_dir: str, frac: float = TOP_FRACTION) -> DataFrame:
    rows = scored_rows(spark, data_dir, model_name=None)
    out = metrics.lift_at(rows, [SCORER, COHORT], [frac])
    return out.select(SCORER, COHORT, "n", "k", "top_default_rate", "base_rate", "lift")


def monthly_cohort_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored_rows(spark, data_dir, model_name=None)
    key = [SCORER, "month", COHORT]
    return metrics.auc_by(rows, key).select(*key, "n_pos", "n_neg", "auc", "brier")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored_rows(spark, data_dir, model_name=None)
    return metrics.calibration(rows, [SCORER])


def score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each scorer's scores between train and deploy rows."""
    rows = scored_rows(spark, data_dir, model_name=None, split=None)
    return metrics.psi_by(rows, [SCORER], "p_hat", "split")


def cohort_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each scorer's scores between train and deploy rows within each cohort.

    Set beside :func:`score_psi`, it separates a shift of the whole
    population from a change in the cohort mix: a score can drift overall
    while staying stable inside every cohort.  Edges come from each cohort's
    own train scores; a cohort without train rows has a NULL index.
    """
    rows = scored_rows(spark, data_dir, model_name=None, split=None)
    return metrics.psi_by(rows.where(F.col("split").isin("train", "deploy")), [SCORER, COHORT],
                          "p_hat", "split")


def score_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.score_join_audit(tables.partner_scores(spark, data_dir),
                                      tables.card_months(spark, data_dir))


def partner_score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.score_coverage(tables.card_months(spark, data_dir),
                                    tables.partner_scores(spark, data_dir))


def approx_top_lift(spark: SparkSession, data_dir: str, frac: float = TOP_FRACTION) -> DataFrame:
    """Top-tenth lift from score counts alone: the boundary score's rows are
    taken at their average default rate instead of being ranked."""
    metrics.check_fraction(frac)
    rows = scored_rows(spark, data_dir, model_name=None)
    return metrics.approx_lift(rows, [SCORER], frac)


def approx_cohort_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored_rows(spark, data_dir, model_name=None)
    return metrics.binned_auc(rows, [SCORER, COHORT])



def recalibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy scores corrected by the default rates seen at each score in training.

    A threshold on the corrected score means the same for every scorer.
    """
    rows = scored_rows(spark, data_dir, model_name=None, split=None).where(~F.isnan("p_hat"))
    rows = stored_table(rows.select("record_id", SCORER, "p_hat", "default_next", "split"), "scored_rows")
    deploy = rows.where(F.col("split") == DEPLOY).select("record_id", SCORER, "p_hat")
    return recalibration.recalibrate(rows.where(F.col("split") == TRAIN), deploy, SCORER).select("record_id", SCORER, "p_hat", "p_calibrated")


def scorer_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, how much better bureau_a ranks defaulters than bureau_b on the same rows, with the standard error."""
    rows = scored_rows(spark, data_dir, model_name=None).where(~F.isnan("p_hat"))
    score = lambda name: F.max(F.when(F.col(SCORER) == name, F.col("p_hat")))
    both = rows.groupBy("record_id").agg(F.first(COHORT).alias(COHORT), F.first("default_next").alias("default_next"),
                                         score("bureau_a").alias("p_a"), score("bureau_b").alias("p_b"))
    return recalibration.auc_difference(stored_table(both.na.drop(subset=["p_a", "p_b"]), "paired_scores"), COHORT, "p_a", "p_b")
