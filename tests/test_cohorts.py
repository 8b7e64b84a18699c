"""Cohort comparisons on hand-worked rows, and fixes that need a written file."""

import pytest
from pyspark.sql import functions as F

from cohortlens.models.store import input_fingerprint
from cohortlens.operators import cohorts
from cohortlens.plans import jobs
from cohortlens.plans import cohorts as plans


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [(1, 1.0, "GenZ", "train", 0, 10.0), (1, 2.0, "GenZ", "train", 1, 0.0), (2, 1.0, "GenX", "train", 0, 20.0), (2, 1.0, "GenX", "train", 0, 20.0),
         (2, 4.0, "GenX", "deploy", 1, None), (3, 4.0, "nan", "deploy", 0, 8.0)],
        "user_id bigint, month double, age_group string, split string, default_next int, profit_true double")


def test_share_stress(rows):
    found = {(r.cohort, r.share): r.expected_profit for r in cohorts.share_stress(rows.where("split = 'train'")).collect()}
    assert len(found) == 10 and found["GenZ", 0.2] == pytest.approx(0.2 * 5 + 0.8 * 20)
    named = cohorts.share_stress(rows.where("split = 'train'"), "Boomer", [0.5]).collect()
    assert [tuple(r) for r in named] == [("Boomer", 0.5, 12.5)]
    assert cohorts.share_stress(rows.where("split = 'train'"), "GenX", [0.5]).first().expected_profit == pytest.approx(12.5)
    with pytest.raises(ValueError):
        cohorts.share_stress(rows.drop("profit_true"))


def test_effects_add_up_to_the_change(rows):
    found = cohorts.change_attribution(rows)
    sums = {r.measure: r.change for r in found.groupBy("measure").agg(F.sum(F.col("mix_effect") + F.col("within_effect")).alias("change")).collect()}
    assert sums == pytest.approx({"default_rate": 0.5 - 0.25, "mean_profit": 4.0 - 12.5})
    gone = cohorts.change_attribution(rows.where("split = 'train'")).first()
    assert (gone.deploy_share, gone.mix_effect, gone.within_effect) == (None, None, None)


def test_vintage_curves(rows):
    assert sorted(map(tuple, cohorts.vintage_curves(rows).collect())) == [(1, 0, 2, 0, 0.0), (1, 1, 2, 1, 0.5), (1, 3, 2, 2, 1.0), (4, 0, 1, 0, 0.0)]


def test_jobs_over_stored_accounts(spark, sf_small):
    assert plans.cohort_share_stress(spark, sf_small).count() % 5 == 0
    curves = plans.default_vintage_curves(spark, sf_small)
    assert curves.groupBy("vintage").agg(F.count_distinct("n_accounts").alias("n")).where("n > 1").count() == 0
    assert plans.cohort_change_attribution(spark, sf_small).where("mix_effect is null").count() == 0


def test_monthly_csv_keeps_edge_blanks_and_empty_texts(spark, tmp_path):
    written = spark.createDataFrame([(1, 2, " GenZ ", 0.5, 1, 3), (2, 2, None, None, 0, 3), (3, 2, "", 0.1, 0, 3)], jobs.EXPORT_SCHEMA)
    jobs.write_monthly_csv(written, str(tmp_path))
    assert {r.record_id: r.age_group for r in jobs.read_monthly_csv(spark, str(tmp_path)).collect()} == {1: " GenZ ", 2: None, 3: ""}


def test_a_rewritten_table_has_another_fingerprint(spark, sf_small, tmp_path):
    rows = spark.range(10)
    rows.write.parquet(str(tmp_path / "card_months.parquet"))
    first = input_fingerprint(spark, str(tmp_path), ["card_months"])
    assert first == input_fingerprint(spark, str(tmp_path), ["card_months"])
    rows.withColumn("id", F.col("id") * 10).write.mode("overwrite").parquet(str(tmp_path / "card_months.parquet"))
    assert first != input_fingerprint(spark, str(tmp_path), ["card_months"])
