"""User join and feature rules on small hand-made rows (made up for the test)."""

import pytest

from cohortlens.functions.leakage import column_reason
from cohortlens.models.features import fit_feature_spec
from cohortlens.operators import users
from cohortlens.session import stored_table


def test_enrich_keeps_rows_and_first_user_record(spark):
    facts = spark.createDataFrame([(1, "GenZ"), (1, "GenZ"), (2, "Boomer"), (3, "GenZ")],
                                  "user_id long, age_group string")
    people = spark.createDataFrame([(1, 0, "X", None), (1, 1, "X", 99.0), (2, 0, "X", 20.0), (9, 0, "X", 5.0)],
                                   "user_id long, record_seq long, age_group string, savings double")
    out = users.enrich_users(facts, users.first_per_key(people))
    rows = sorted((r.user_id, r.age_group, r.savings) for r in out.collect())
    assert rows == [(1, "GenZ", None), (1, "GenZ", None), (2, "Boomer", 20.0), (3, "GenZ", None)]
    assert out.columns == ["user_id", "age_group", "record_seq", "savings"]


def test_pooled_account_is_split_over_tasks(spark):
    """Half of all rows belong to one user; neither side is small enough to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        facts = spark.range(0, 200_000, 1, 8).selectExpr("IF(id % 2 = 0, 7, id) AS user_id", "hash(id) AS amount")
        people = spark.range(200_000).selectExpr("id AS user_id", "0 AS record_seq", "id * 2 AS savings")
        out = users.enrich_users(facts, stored_table(users.first_per_key(people), "people"))
        assert len(out.collect()) == 200_000
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_repeated_user_stops_the_join(spark):
    with pytest.raises(ValueError, match="user_id 1 has 2 rows"):
        users.verify_one_row_per_key(spark.createDataFrame([(1,), (1,), (2,)], "user_id long"))


def test_leak_rules():
    keep = ["user_id", "month", "balance_new", "Balance_Next", "age_group", "channel"]
    drop = ["default_next", "split", "Net_PROFIT", "upd_count", "my_label", "balance_next", "record_id"]
    assert all(column_reason(c) == "feature" for c in keep)
    assert all(column_reason(c) != "feature" for c in drop)
    assert column_reason("balance_next") == "leak_exact" and column_reason("upd_count") == "leak_substring"


def test_encoder_levels_and_means(spark):
    train = spark.createDataFrame([("a", 1), ("b", 2), (None, None)], "s string, x long")
    spec = fit_feature_spec(train)
    assert spec.levels["s"] == ["a", "b", None] and spec.means["x"] == pytest.approx(1.5)
    test = spark.createDataFrame([("z", None), (None, 4)], "s string, x long")
    got = [r.f for r in spec.add_array(test, "f").collect()]
    assert got == [[0.0, 0.0, 0.0, 1.5], [0.0, 0.0, 1.0, 4.0]]
