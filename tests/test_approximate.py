"""Approximate jobs stay inside the error each promises, against exact results."""

import math

from pyspark.sql import functions as F

from cohortlens.operators import cleaning
from cohortlens.plans import approximate, partner_scores
from cohortlens.sources import tables


def test_distinct_users_within_five_percent(spark, sf_mid):
    approx = {r.month: r for r in approximate.approx_distinct_users(spark, sf_mid).collect()}
    raw = tables.card_months(spark, sf_mid)
    exact = {r.m: r for r in raw.groupBy(F.col("month").cast("bigint").alias("m")).agg(
        F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for m, e in exact.items():
        assert abs(approx[m].n_users - e.u) <= 0.05 * e.u and approx[m].n_rows == e.n


def _ranks(values, lo_frac, hi_frac):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.floor(lo_frac * n), 1), n)
    hi = min(max(math.ceil(hi_frac * n), 1), n)
    return values[lo - 1], values[hi - 1]


def test_spend_caps_inside_rank_window(spark, sf_mid):
    raw = tables.card_months(spark, sf_mid)
    got = {r.spend_column: r for r in approximate.approx_spend_caps(spark, sf_mid).collect()}
    for c in cleaning.SPEND_COLUMNS:
        vals = [r[0] for r in raw.select(c).collect() if r[0] is not None and not math.isnan(r[0])]
        lo, hi = _ranks(vals, 0.994, 0.996)
        assert got[c].n_values == len(vals) and lo <= got[c].cap <= hi


def test_cohort_medians_inside_rank_window(spark, sf_mid):
    raw = tables.card_months(spark, sf_mid).dropDuplicates()
    got = {r.age_group: r for r in approximate.approx_cohort_medians(spark, sf_mid).collect()}
    rows = raw.select("age_group", "payment_rate", "apr").collect()
    for cohort in {r.age_group for r in rows if r.age_group is not None}:
        for c in ("payment_rate", "apr"):
            vals = [r[c] for r in rows if r.age_group == cohort and r[c] is not None and not math.isnan(r[c])]
            lo, hi = _ranks(vals, 0.49, 0.51)
            assert lo <= got[cohort][f"{c}_median"] <= hi


def test_top_lift_and_auc_close_to_exact(spark, sf_mid):
    exact = {r.model_name: r for r in partner_scores.top_lift(spark, sf_mid).collect()}
    approx = {r.model_name: r for r in partner_scores.approx_top_lift(spark, sf_mid).collect()}
    for m, e in exact.items():
        assert approx[m].n == e.n and math.isclose(approx[m].base_rate, e.base_rate)
        assert abs(approx[m].lift - e.lift) <= 0.02 * abs(e.lift)
    exact_auc = {(r.model_name, r.age_group): r.auc for r in partner_scores.cohort_score_report(spark, sf_mid).collect()}
    approx_auc = {(r.model_name, r.age_group): r.auc for r in partner_scores.approx_cohort_auc(spark, sf_mid).collect()}
    assert approx_auc.keys() == exact_auc.keys()
    for k, v in exact_auc.items():
        assert (v is None and approx_auc[k] is None) or abs(approx_auc[k] - v) <= 0.005
