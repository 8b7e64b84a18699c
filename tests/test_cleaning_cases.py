"""Cleaning rules on a small hand-made load (made-up rows for the test)."""

import math

from cohortlens.operators import cleaning
from cohortlens.operators.quantiles import exact_quantiles

COLUMNS = ("record_id long, user_id long, month double, age_group string, primary_category string, "
           "spend_rent double, spend_dining double, spend_groceries double, spend_travel double, "
           "spend_rideshare double, spend_other double, monthly_spend double, payment_rate double, "
           "apr double, split string")


def _row(rid, uid, age, cat, rent, monthly, rate, apr):
    return (rid, uid, 1.0, age, cat, rent, 0.0, 0.0, 0.0, 0.0, 0.0, monthly, rate, apr, "train")


def _load(spark):
    rows = [_row(1, 1, "GenZ", " Uber/Lyft ", 100.0, None, 0.2, 0.1)] * 3 + [
        _row(2, 2, "GenZ", "FLIGHTS", 1100.0, None, 1.4, 0.5),
        _row(3, 3, "GenZ", "crypto", None, 50.0, None, None),
        _row(4, 4, None, "rent", -10.0, None, None, -0.1),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_worked_cleaning_case(spark):
    raw = _load(spark)
    out = {r.user_id: r for r in cleaning.clean_accounts(raw, copies_share=["record_id"]).collect()}
    assert len(out) == 4
    assert out[1].primary_category == "rideshare" and out[1].monthly_spend == 100.0
    assert math.isclose(out[2].spend_rent, 1080.0, rel_tol=1e-12)
    assert out[2].primary_category == "travel" and out[2].monthly_spend == 1100.0
    assert out[2].payment_rate == 1.0 and out[2].apr == 0.4
    assert out[3].primary_category is None and out[3].spend_rent == 0.0 and out[3].monthly_spend == 50.0
    assert math.isclose(out[3].payment_rate, 0.8) and math.isclose(out[3].apr, 0.3)
    assert out[4].age_group == "nan" and out[4].spend_rent == -10.0 and out[4].monthly_spend == -10.0
    assert out[4].payment_rate is None and out[4].apr == 0.0
    assert all(isinstance(r.month, int) for r in out.values())


def test_full_row_and_keyed_dedup_agree(spark):
    raw = _load(spark)
    full = sorted(tuple(r) for r in cleaning.clean_accounts(raw).collect())
    keyed = sorted(tuple(r) for r in cleaning.clean_accounts(raw, copies_share=["record_id"]).collect())
    assert full == keyed


def test_missing_user_id_stops_the_job(spark):
    raw = spark.createDataFrame([_row(9, None, "GenZ", "rent", 1.0, 1.0, 0.5, 0.1)], COLUMNS)
    try:
        cleaning.clean_accounts(raw).collect()
    except Exception as err:
        assert "user_id is missing" in str(err)
    else:
        raise AssertionError("a missing user_id must fail the cleaning job")


def test_nan_is_missing_and_clamps_keep_null(spark):
    nan = float("nan")
    raw = spark.createDataFrame([_row(1, 1, "GenX", "Dining\t", nan, nan, nan, 0.2),
                                 _row(2, 1, "GenX", " other", 5.0, 5.0, 0.4, nan)], COLUMNS)
    out = {r.record_id: r for r in cleaning.clean_accounts(raw).collect()}
    assert out[1].spend_rent == 0.0 and out[1].monthly_spend == 0.0
    assert out[1].payment_rate == 0.4 and out[2].apr == 0.2
    assert out[1].primary_category == "dining" and out[2].primary_category == "other"


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(0, 100, 3000), 2).tolist() + [None] * 20 + [float("nan")] * 5
    values += [0.0, -0.0, 1e-300, -1e-300, 5e6, -5e6]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", None)], "g string, v double")
    got = {r.g: r for r in exact_quantiles(
        df, ["g"], "v", {"q50": 0.5, "q995": 0.995, "q1": 0.01}).collect()}
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    for name, q in (("q50", 0.5), ("q995", 0.995), ("q1", 0.01)):
        assert math.isclose(got["a"][name], float(np.quantile(clean, q)), rel_tol=1e-9, abs_tol=1e-9)
    assert got["a"].n_values == len(clean)
    assert got["b"].n_values == 0 and got["b"].q50 is None


def test_any_number_of_cohorts_is_filled_by_its_own_median(spark):
    cohorts = 10_500
    ids = spark.range(2 * cohorts).selectExpr("id", f"id % {cohorts} AS c")
    raw = ids.selectExpr(
        "id AS record_id", "id AS user_id", "1D AS month", "concat('c', c) AS age_group", "'rent' AS primary_category",
        *[f"1D AS {c}" for c in cleaning.SPEND_COLUMNS], "6D AS monthly_spend",
        f"CASE WHEN id < {cohorts} THEN c / {cohorts} END AS payment_rate", "0.1D AS apr", "'train' AS split")
    out = cleaning.clean_accounts(raw.withColumn("payment_rate", raw.payment_rate.cast("double")))
    wrong = out.where(f"payment_rate IS NULL OR abs(payment_rate - int(substr(age_group, 2)) / {cohorts}) > 1e-12")
    assert out.count() == 2 * cohorts and wrong.count() == 0
