"""Metrics and what-ifs on the six-row worked case (made-up rows for the test)."""

import math
import random

import pytest

from cohortlens.operators import metrics, policy

SCHEMA = ("record_id long, age_group string, p_hat double, default_next int, statement_balance double, "
          "profit_true double")
ROWS = [(1, "GenZ", 0.90, 1, 1000.0, -100.0), (2, "GenZ", 0.40, 1, 500.0, -50.0),
        (3, "GenZ", 0.40, 0, 800.0, 40.0), (4, "GenZ", 0.10, 0, 2000.0, 30.0),
        (5, "Boomer", 0.15, 0, 1000.0, 60.0), (6, "Boomer", 0.05, 0, 3000.0, 80.0)]
BASELINE = policy.Policy("baseline", 0.15, 10.0, 0.03, 0.01)


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_cohort_auc_and_brier(rows):
    auc = {r.age_group: r for r in metrics.auc_by(rows, ["age_group"]).collect()}
    brier = {r.age_group: r for r in metrics.brier_by(rows, ["age_group"]).collect()}
    assert math.isclose(auc["GenZ"].auc, 0.875) and auc["Boomer"].auc is None
    assert math.isclose(brier["GenZ"].brier, 0.135) and brier["GenZ"].n == 4
    assert math.isclose(brier["Boomer"].brier, 0.0125) and brier["Boomer"].n == 2


def test_top_lift(rows):
    lifts = {r.top_frac: r.lift for r in metrics.lift_at(rows, [], [0.1, 0.5, 1.0]).collect()}
    assert lifts == pytest.approx({0.1: 3.0, 0.5: 2.0, 1.0: 1.0})
    for bad in (0.0, 1.5):
        with pytest.raises(ValueError):
            metrics.lift_at(rows, [], [bad])


def test_policy_totals_and_cohorts(rows, spark):
    tot = policy.policy_totals(rows, [BASELINE]).first()
    assert math.isclose(tot.profit_no_policy, 60.0) and math.isclose(tot.profit_with_policy, 156.0)
    by = {r.age_group: r for r in policy.policy_by_cohort(rows, [BASELINE]).collect()}
    assert (by["GenZ"].n, by["GenZ"].profit_no_policy) == (4, -80.0)
    assert math.isclose(by["GenZ"].profit_with_policy, -72.0) and by["GenZ"].offer_rate == 0.25
    assert math.isclose(by["Boomer"].profit_with_policy, 228.0) and by["Boomer"].offer_rate == 1.0
    nulled = spark.createDataFrame([(1, "GenZ", 0.90, 1, None, -100.0)] + ROWS[1:], SCHEMA)
    tot = policy.policy_totals(nulled, [BASELINE]).first()
    assert math.isclose(tot.profit_no_policy, 60.0) and math.isclose(tot.profit_with_policy, 256.0)
    by = {r.age_group: r for r in policy.policy_by_cohort(nulled, [BASELINE]).collect()}
    assert by["GenZ"].profit_with_policy is None


def test_stored_policies_of_any_number(rows, spark):
    stored = spark.range(1500).selectExpr("concat('p', id) AS policy_name", "0.15 AS threshold", "10.0 AS offer_cost",
                                          "0.03 AS delta_old", "IF(id = 7, 0.01, 0.02) AS delta_genz")
    totals = {r.policy_name: r.profit_with_policy for r in policy.policy_totals(rows, stored).collect()}
    assert len(totals) == 1500 and math.isclose(totals["p7"], 156.0) and math.isclose(totals["p8"], 174.0)


def test_top_rows_and_lifts_match_sorting(spark):
    """Few distinct scores, so each top fraction ends among tied rows that lie in several key runs."""
    rnd = random.Random(11)
    data = [(i * 30_011, rnd.choice("ab"), rnd.randint(0, 6) / 7, rnd.randint(0, 1)) for i in range(500)]
    df = spark.createDataFrame(data, "record_id long, g string, p_hat double, default_next int")
    best = sorted(data, key=lambda r: (-r[2], r[0]))
    top = {r.rank: r.record_id for r in metrics.top_fraction(df, 0.33).collect()}
    assert top == {i + 1: r[0] for i, r in enumerate(best[:165])}
    lifts = {(r.g, r.top_frac): r for r in metrics.lift_at(df, ["g"], [0.05, 0.33, 1.0]).collect()}
    assert len(lifts) == 6
    for (g, frac), row in lifts.items():
        labels = [r[3] for r in best if r[1] == g]
        k = math.ceil(frac * len(labels))
        assert (row.n, row.k) == (len(labels), k)
        assert row.top_default_rate == pytest.approx(sum(labels[:k]) / k)
        assert row.lift == pytest.approx(sum(labels[:k]) / k / (sum(labels) / len(labels)))


def test_lift_needs_the_label(rows):
    with pytest.raises(ValueError, match="default_next"):
        metrics.lift_at(rows.drop("default_next"), [], [0.1])


def test_threshold_zero_offers_nothing(rows):
    none = policy.Policy("none", 0.0, 10.0, 0.03, 0.01)
    tot = policy.policy_totals(rows, [none]).first()
    assert tot.n_offers == 0 and tot.profit_with_policy == tot.profit_no_policy


def test_cohort_mix_stress(rows, spark):
    scen = spark.createDataFrame(
        [("d", "GenZ", i + 1, s) for i, s in enumerate([0.10, 0.20, 0.30, 0.45, 0.60])]
        + [("one", "GenZ", 1, 1.0), ("absent", "GenAlpha", 1, 0.3)],
        "scenario string, cohort string, position int, share double")
    out = {(r.scenario, r.position): r.expected_profit
           for r in policy.cohort_mix_stress(rows, scen).collect()}
    assert [out[("d", i)] for i in range(1, 6)] == pytest.approx([61, 52, 43, 29.5, 16])
    assert out[("one", 1)] == pytest.approx(-20) and out[("absent", 1)] == pytest.approx(10)
    genz_only = rows.where("age_group = 'GenZ'")
    half = spark.createDataFrame([("h", "GenZ", 1, 0.5)], "scenario string, cohort string, position int, share double")
    assert policy.cohort_mix_stress(genz_only, half).first().expected_profit == pytest.approx(-10)


def test_threshold_grid_matches_row_by_row(spark):
    rnd = random.Random(3)
    data = [(i, rnd.choice(["GenZ", "GenX"]), round(rnd.random(), 3), rnd.randint(0, 1),
             rnd.choice([None, 100.0, 2000.0]), rnd.choice([None, -5.0, 12.5]))
            for i in range(400)] + [(1000, "GenZ", 0.15, 0, 10.0, 1.0), (1001, "GenX", 0.05, 0, 10.0, 1.0)]
    df = spark.createDataFrame(data, SCHEMA)
    grid = {round(r.threshold, 3): r for r in policy.threshold_grid(df, 20, [BASELINE]).collect()}
    for j in range(21):
        t = j / 20
        with_p, offers = 0.0, 0
        for _, age, p, _, bal, prof in data:
            offer = 1 if p <= t else 0
            offers += offer
            if bal is None or prof is None:
                continue
            delta = 0.01 if age == "GenZ" else 0.03
            with_p += prof + bal * offer * 0.9 * delta - 10.0 * offer
        assert grid[round(t, 3)].n_offers == offers
        assert math.isclose(grid[round(t, 3)].profit_with_policy, with_p, rel_tol=1e-9, abs_tol=1e-9)


def test_ranks_and_auc_match_brute_force(spark):
    rnd = random.Random(11)
    # Record ids spread over several 2**16 runs, scores heavily tied.
    data = [(rnd.randrange(0, 1 << 20) * 7 + i, rnd.choice(["a", "b"]), rnd.choice([0.1, 0.2, 0.2, 0.5]),
             rnd.randint(0, 1)) for i in range(1500)]
    df = spark.createDataFrame(data, "record_id long, g string, p_hat double, default_next int")
    ranked = {r.record_id: r.rank for r in metrics.rank_by_score(df, ["g"]).collect()}
    for grp in ("a", "b"):
        rows = sorted((r for r in data if r[1] == grp), key=lambda r: (-r[2], r[0]))
        assert [ranked[r[0]] for r in rows] == list(range(1, len(rows) + 1))
    auc = {r.g: r.auc for r in metrics.auc_by(df, ["g"]).collect()}
    for grp in ("a", "b"):
        pos = [r[2] for r in data if r[1] == grp and r[3] == 1]
        neg = [r[2] for r in data if r[1] == grp and r[3] == 0]
        pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert math.isclose(auc[grp], pairs / (len(pos) * len(neg)), rel_tol=1e-12)
    approx = {r.g: r.auc for r in metrics.binned_auc(df, ["g"]).collect()}
    assert all(abs(approx[k] - auc[k]) <= 0.005 for k in auc)


def test_calibration_band_edges(spark):
    df = spark.createDataFrame([(0.1, 0), (0.0999, 0), (0.3, 1), (1.0, 1), (0.95, 0)],
                               "p_hat double, default_next int")
    bands = sorted((r.band, r.n) for r in metrics.calibration(df, []).collect())
    assert bands == [(0, 1), (1, 1), (3, 1), (9, 2)]
