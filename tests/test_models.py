"""Default models: quality floors, saved-model round trip, folds and the search."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.leakage import column_reason
from cohortlens.models import features, training
from cohortlens.operators import metrics
from cohortlens.plans import models, streams
from cohortlens.plans.common import prepared_accounts
from cohortlens.session import reliable_checkpoint
from cohortlens.sources import tables


@pytest.fixture(scope="module")
def prepared(spark, sf_mid):
    return reliable_checkpoint(prepared_accounts(spark, sf_mid))


@pytest.fixture(scope="module")
def forest(spark, sf_mid, prepared):
    return models.forest_model(spark, sf_mid, prepared)


def test_forest_quality_and_importance(spark, prepared, forest):
    scored = forest.score(prepared.where(F.col("split") == "deploy"))
    auc = metrics.auc_by(scored, []).first().auc
    assert auc >= 0.70
    weights = forest.model.featureImportances.toArray()
    assert all(w >= 0 for w in weights) and math.isclose(sum(weights), 1.0, rel_tol=1e-9)
    assert all(column_reason(c) == "feature" for c in forest.spec.source_columns())


def test_forest_trees_split_rare_defaults(prepared):
    early = training.train_forest(prepared.where(F.col("month") <= 24), {**training.FOREST_PARAMS, "numTrees": 20})
    assert all(tree.numNodes > 1 for tree in early.model.trees)


def test_later_labels_do_not_change_earlier_models(prepared, monkeypatch):
    monkeypatch.setitem(training.FOREST_PARAMS, "numTrees", 20)
    later = prepared.withColumn(training.LABEL, F.when(F.col("month") > 36, 1 - F.col(training.LABEL)).otherwise(F.col(training.LABEL)))
    found = []
    for rows in (prepared, later):
        scored, sizes = models.ageing_scores(rows, cuts=(0, 36))
        found.append({(r.test_end, r.record_id): r.p_hat for r in scored.collect()})
        assert sizes == {0: 0, 36: prepared.where("month <= 36").count()}
    assert found[0] == found[1] and {end for end, _ in found[0]} == {48, 60, 72}
    months = {r.record_id: r.month for r in prepared.select("record_id", "month").collect()}
    assert all(end - 12 < months[i] <= end for end, i in found[0])


def test_twenty_thousand_levels(spark):
    rows = [(i, f"level {i // 2}", None if i % 5 == 0 else "ab"[i % 2], float(i % 7), i % 2) for i in range(40_000)]
    train = spark.createDataFrame(rows, "record_id bigint, word string, kind string, amount double, default_next int")
    spec = features.fit_feature_spec(train)
    assert len(spec.names()) == 20_000 + 3 + 1
    new = spark.createDataFrame([(1, "level 7", "b", 2.0, 0), (2, "unseen", None, None, 0)], train.schema)
    vectors = {r.record_id: r.features for r in spec.add_vector(new).collect()}
    names = {i: {spec.names()[k]: x for k, x in zip(v.indices, v.values)} for i, v in vectors.items()}
    assert names[1] == {"word=level 7": 1.0, "kind=b": 1.0, "amount": 2.0}
    assert names[2] == {"kind=None": 1.0, "amount": pytest.approx(spec.means["amount"])}
    dense = {r.record_id: r.features for r in spec.add_array(new).collect()}
    assert all(dense[i] == vectors[i].toArray().tolist() for i in (1, 2))


def test_saved_forest_scores_the_same(spark, prepared, forest, tmp_path):
    forest.save(spark, str(tmp_path / "m"))
    again = training.DefaultModel.load(spark, str(tmp_path / "m"))
    rows = prepared.limit(200)
    a = {r.record_id: r.p_hat for r in forest.score(rows, keep=["record_id"]).collect()}
    b = {r.record_id: r.p_hat for r in again.score(rows, keep=["record_id"]).collect()}
    assert a == b and all(0.0 <= v <= 1.0 for v in a.values())


def test_boosted_training_lift(prepared):
    train = prepared.where(F.col("split") == "train")
    model = training.train_boosted(train)
    lift = metrics.lift_at(model.score(train), [], [0.10]).first().lift
    assert lift >= 2.5


def test_folds_are_label_balanced(prepared):
    folded = training.stratified_folds(prepared.where(F.col("split") == "train"))
    counts = {(r.default_next, r.fold): r.n for r in folded.groupBy("default_next", "fold")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    for label in (0, 1):
        sizes = [counts.get((label, f), 0) for f in range(training.SEARCH_FOLDS)]
        assert max(sizes) - min(sizes) <= 1


def test_search_marks_one_best(prepared):
    settings = [{"rounds": 3, "depth": 2, "step": 0.1, "subsample": 1.0, "min_leaf": 10},
                {"rounds": 3, "depth": 3, "step": 0.1, "subsample": 0.8, "min_leaf": 20}]
    tried, best = training.tune_boosted(prepared.where(F.col("split") == "train"), settings)
    assert [s for s, _ in tried] == settings
    assert all(0.0 <= score <= 1.0 for _, score in tried)
    assert best.kind == "boosted"
    assert len(training.sample_settings()) == 15 == len({tuple(s.values()) for s in training.sample_settings()})


def test_streamed_scores_equal_batch_scores(spark, sf_mid, forest, tmp_path):
    raw = tables.card_months(spark, sf_mid)
    landing = str(tmp_path / "landing")
    raw.where(F.col("month") <= 36).coalesce(1).write.parquet(landing)
    raw.where(F.col("month") > 36).coalesce(1).write.mode("append").parquet(landing)
    stats_path = str(tmp_path / "stats")
    got = streams.stream_score_accounts(spark, landing, sf_mid, str(tmp_path / "out"), stats_path, raw.schema)
    batch = models.score_rows(spark, sf_mid, str(tmp_path / "scored"))
    want = {r.record_id: (r.split, r.p_hat) for r in batch.collect()}
    have = {r.record_id: (r.split, r.p_hat) for r in got.collect()}
    assert have.keys() == want.keys()
    assert all(have[k][0] == want[k][0] and math.isclose(have[k][1], want[k][1], rel_tol=1e-12)
               for k in want)
