"""Each deterministic job against its reference SQL run by DuckDB."""

import pytest

from cohortlens.plans import accounts, jobs, models, partner_scores, policy, reports, upserts
from cohortlens.plans.reference_sql import reference_names, reference_sql

from .compare import assert_same_rows

JOBS = {
    "clean_accounts": accounts.clean_accounts,
    "dedup_account_records": accounts.dedup_account_records,
    "category_normalization": accounts.category_normalization,
    "spend_quantile_caps": accounts.spend_quantile_caps,
    "cohort_rate_medians": accounts.cohort_rate_medians,
    "first_user_record": accounts.first_user_record,
    "enrich_users": accounts.enrich_users,
    "user_conflict_report": accounts.user_conflict_report,
    "users_without_profile": accounts.users_without_profile,
    "restatement_report": accounts.restatement_report,
    "late_arrival_report": accounts.late_arrival_report,
    "partner_score_latest": partner_scores.partner_score_latest,
    "cohort_auc": partner_scores.cohort_auc,
    "cohort_brier": partner_scores.cohort_brier,
    "cohort_score_report": partner_scores.cohort_score_report,
    "top_fraction": partner_scores.top_fraction,
    "top_lift": partner_scores.top_lift,
    "lift_curve": partner_scores.lift_curve,
    "cohort_top_lift": partner_scores.cohort_top_lift,
    "monthly_cohort_auc": partner_scores.monthly_cohort_auc,
    "calibration_table": partner_scores.calibration_table,
    "score_psi": partner_scores.score_psi,
    "cohort_score_drift": partner_scores.cohort_score_drift,
    "score_join_audit": partner_scores.score_join_audit,
    "partner_score_coverage": partner_scores.partner_score_coverage,
    "policy_rows": policy.policy_rows,
    "policy_totals": policy.policy_totals,
    "policy_by_cohort": policy.policy_by_cohort,
    "policy_by_month": policy.policy_by_month,
    "threshold_sweep": policy.threshold_sweep,
    "best_threshold": policy.best_threshold,
    "cohort_mix_stress": policy.cohort_mix_stress_rows,
    "policy_mix_stress": policy.policy_mix_stress,
    "category_cohort_mix": reports.category_cohort_mix,
    "cohort_default_drift": reports.cohort_default_drift,
    "monthly_cohort_profit": reports.monthly_cohort_profit,
    "rolling_cohort_default": reports.rolling_cohort_default,
    "spend_mix_rollup": reports.spend_mix_rollup,
    "account_month_upsert": upserts.account_month_upsert,
    "user_dimension_upsert": upserts.user_dimension_upsert,
    "scored_export": jobs.scored_export,
    "prepare_accounts": accounts.prepare_accounts,
    "account_load_validation": accounts.account_load_validation,
    "cleaning_report": accounts.cleaning_report,
    "one_hot_levels": models.one_hot_levels,
    "impute_means": models.impute_means,
    "feature_psi": reports.feature_psi,
}

CHECKED = [n for n in reference_names() if n in JOBS]


def test_every_reference_has_a_job():
    streaming = {"account_stream_ingest", "streaming_cohort_profit", "late_record_quarantine",
                 "streaming_score_monitor"}
    assert set(reference_names()) - set(JOBS) <= streaming


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference(spark, sf_small, tmp_path, name):
    fn = JOBS[name]
    if name in {"clean_accounts", "account_month_upsert", "user_dimension_upsert", "scored_export",
                "prepare_accounts", "cleaning_report"}:
        df = fn(spark, sf_small, str(tmp_path / "out"))
    else:
        df = fn(spark, sf_small)
    assert_same_rows(df, sf_small, reference_sql(name))
