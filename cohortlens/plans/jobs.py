"""End-to-end scheduled jobs and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import require_columns
from ..operators import metrics, policy as pol
from ..session import reliable_checkpoint, new_path
from ..sources import tables
from .common import DEPLOY, scored_rows
from .models import forest_model
from .accounts import prepare_accounts

EXPORT_COLUMNS = ("record_id", "user_id", "age_group", "p_hat", "default_next")
EXPORT_SCHEMA = ("record_id bigint, user_id bigint, age_group string, p_hat double, "
                 "default_next int, month bigint")
_CSV = {"header": "true", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_monthly_csv(df: DataFrame, out_dir: str) -> None:
    """One CSV folder per month with a header; a rerun replaces the months it writes.

    Text keeps its edge blanks.  Missing values are empty fields, empty texts are quoted.
    """
    (df.select(*EXPORT_COLUMNS, "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**_CSV, nullValue="", emptyValue='""')
     .partitionBy("month").csv(out_dir))


def read_monthly_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """The exported rows.  Empty fields become the null marker, which no text holds, so quoted empty texts stay texts."""
    return (spark.read.schema(EXPORT_SCHEMA).options(**_CSV, nullValue="\u0000").csv(out_dir)
            .select(*EXPORT_COLUMNS[:2], "month", *EXPORT_COLUMNS[2:]))


def scored_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deploy rows with their bureau_a score, exported as CSV per month and read back."""
    out_dir = out_dir or new_path(spark, "scored_export")
    write_monthly_csv(scored_rows(spark, data_dir), out_dir)
    return read_monthly_csv(spark, out_dir)


def daily_risk_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare, train (or reuse) the forest, score deploy rows and write the reports.

    Returns one row per cohort with the model's AUC and Brier score and the
    baseline policy's profit impact; the scenario stress table is written
    next to it.
    """
    raw = tables.card_months(spark, data_dir)
    require_columns(raw, ["age_group", "default_next", "profit_true", "split"], "daily_risk_run")
    out_dir = out_dir or new_path(spark, "daily_risk_run")
    prepared = reliable_checkpoint(prepare_accounts(spark, data_dir, f"{out_dir}/prepared"))
    model = forest_model(spark, data_dir, prepared)
    deploy = prepared.where(F.col("split") == DEPLOY)
    scored = model.score(deploy)
    scored.select("record_id", "split", "p_hat").write.mode("overwrite").parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores").join(deploy, on=["record_id", "split"])
    quality = metrics.auc_by(scored, ["age_group"]).select("age_group", "brier", "n", "auc")
    baseline = pol.policy_by_name(tables.policy_settings(spark, data_dir), "baseline")
    impact = pol.policy_by_cohort(scored, [baseline]).drop("policy_name", "n")
    report = quality.join(impact, "age_group", "left")
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/cohort_report")
    stress = pol.cohort_mix_stress(deploy, tables.mix_scenarios(spark, data_dir))
    stress.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/mix_stress")
    return spark.read.parquet(f"{out_dir}/cohort_report")
