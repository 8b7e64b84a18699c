"""Model jobs: feature preparation, training, scoring and model reports."""

from __future__ import annotations

import functools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import require_columns
from ..models import features as feat
from ..models import training
from ..models.store import model_path, try_read
from ..operators import metrics, policy as pol
from ..operators.scores import attach_scores
from ..session import new_path, reliable_checkpoint, stored_table
from ..sources import tables
from .common import DEPLOY, PRIMARY_SCORER, TRAIN, prepared_accounts

COHORT = "age_group"
# Months at which the ageing test refits the forest, and the months of one test period.
CUT_MONTHS, TEST_MONTHS = (12, 24, 36, 48, 60), 12


def prepared_columns(spark: SparkSession, data_dir: str) -> list[str]:
    accounts = tables.card_months(spark, data_dir).columns
    users = tables.card_users(spark, data_dir).columns
    return accounts + [c for c in users if c not in accounts]


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows, checkpointed once so fitting and scoring reuse them."""
    return reliable_checkpoint(prepared_accounts(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.select_features(prepared_columns(spark, data_dir))
    return spark.createDataFrame(rows, "position int, column_name string, is_feature boolean, reason string")


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    train = prepared_accounts(spark, data_dir).where(F.col("split") == TRAIN)
    strings, _ = feat.split_features(train)
    return feat.string_levels(train, strings).select(
        "column_name", "level", F.col("position").cast("int").alias("position"), "n_rows")


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    train = prepared_accounts(spark, data_dir).where(F.col("split") == TRAIN)
    _, numerics = feat.split_features(train)
    return feat.numeric_means(train, numerics)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    spec = feat.fit_feature_spec(prepared.where(F.col("split") == TRAIN), impute=True)
    return spec.add_array(prepared).select("record_id", "features")


def forest_model(spark: SparkSession, data_dir: str, prepared: DataFrame | None = None
                 ) -> training.DefaultModel:
    """The stored forest for these tables, trained and saved when absent."""
    path = model_path(spark, data_dir, "forest", training.FOREST_PARAMS)
    try:
        return training.DefaultModel.load(spark, path)
    except AnalysisException:
        pass
    prepared = _prepared(spark, data_dir) if prepared is None else prepared
    require_columns(prepared, [training.LABEL], "train_forest")
    model = training.train_forest(prepared.where(F.col("split") == TRAIN))
    model.save(spark, path)
    return model


def boosted_search(spark: SparkSession, data_dir: str, prepared: DataFrame | None = None
                   ) -> tuple[DataFrame, training.DefaultModel]:
    """The stored search result and refit best model, run and saved when absent."""
    settings = training.sample_settings()
    path = model_path(spark, data_dir, "boosted-search", {"settings": settings})
    results = try_read(spark, f"{path}/results")
    if results is not None:
        try:
            return results, training.DefaultModel.load(spark, f"{path}/best")
        except AnalysisException:
            pass
    prepared = _prepared(spark, data_dir) if prepared is None else prepared
    tried, best = training.tune_boosted(prepared.where(F.col("split") == TRAIN), settings)
    best_score = max(score for _, score in tried)
    rows = [(int(s["rounds"]), int(s["depth"]), float(s["step"]), float(s["subsample"]),
             int(s["min_leaf"]), float(score), False) for s, score in tried]
    first_best = next(i for i, (_, score) in enumerate(tried) if score == best_score)
    rows[first_best] = rows[first_best][:-1] + (True,)
    frame = spark.createDataFrame(rows, "rounds int, depth int, step double, subsample double, "
                                        "min_leaf int, cv_auc double, is_best boolean")
    best.save(spark, f"{path}/best")
    frame.coalesce(1).write.mode("overwrite").parquet(f"{path}/results")
    return spark.read.parquet(f"{path}/results"), best


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy rows scored by the forest (trained and saved if needed)."""
    prepared = _prepared(spark, data_dir)
    model = forest_model(spark, data_dir, prepared)
    return model.score(prepared.where(F.col("split") == DEPLOY), keep=["record_id"])


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows scored by the default boosted model."""
    prepared = _prepared(spark, data_dir)
    train = prepared.where(F.col("split") == TRAIN)
    model = training.train_boosted(train)
    model.save(spark, model_path(spark, data_dir, "boosted", training.BOOSTED_PARAMS))
    return model.score(train, keep=["record_id"])


def tune_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    results, _ = boosted_search(spark, data_dir)
    return results


def score_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both splits scored by the stored forest; the scored table is written."""
    prepared = _prepared(spark, data_dir)
    model = forest_model(spark, data_dir, prepared)
    scored = model.score(prepared, keep=["record_id", "split", "default_next"])
    out_dir = out_dir or new_path(spark, "scored_accounts")
    scored.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def _deploy_scored(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    require_columns(prepared, [COHORT, training.LABEL], "model report")
    model = (forest_model(spark, data_dir, prepared) if kind == "forest"
             else boosted_search(spark, data_dir, prepared)[1])
    return model.score(prepared.where(F.col("split") == DEPLOY))


def _cohort_report(scored: DataFrame) -> DataFrame:
    return metrics.auc_by(scored, [COHORT]).select(COHORT, "auc", "brier", "n")


def model_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort_report(_deploy_scored(spark, data_dir, "forest"))


def boosted_deploy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort_report(_deploy_scored(spark, data_dir, "boosted"))


def _policy_impact(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    raw = tables.card_months(spark, data_dir)
    require_columns(raw, [pol.PROFIT, pol.COHORT], "policy impact")
    baseline = pol.policy_by_name(tables.policy_settings(spark, data_dir), "baseline")
    scored = _deploy_scored(spark, data_dir, kind)
    return pol.policy_by_cohort(scored, [baseline]).drop("policy_name")


def forest_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _policy_impact(spark, data_dir, "forest")


def boosted_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _policy_impact(spark, data_dir, "boosted")


def model_lift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    parts = []
    for kind, model in (("forest", forest_model(spark, data_dir, prepared)),
                        ("boosted", boosted_search(spark, data_dir, prepared)[1])):
        scored = model.score(prepared, keep=["record_id", "split", training.LABEL])
        lifts = metrics.lift_at(scored, ["split"], [0.10, 1.0])
        parts.append(lifts.groupBy("split").agg(
            F.first("n").alias("n"), F.first("base_rate").alias("base_rate"),
            F.max(F.when(F.col("top_frac") == 0.10, F.col("lift"))).alias("lift_top10"),
            F.max(F.when(F.col("top_frac") == 1.0, F.col("lift"))).alias("lift_full"))
            .select(F.lit(kind).alias("model"), "split", "n", "base_rate", "lift_top10", "lift_full"))
    return parts[0].unionByName(parts[1])


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean decrease in impurity per feature column, indicator levels summed; 0 for one without training values."""
    model = forest_model(spark, data_dir)
    weights = model.model.featureImportances.toArray()
    totals: dict[str, float] = {}
    for column, w in zip(model.spec.source_columns(), weights):
        totals[column] = totals.get(column, 0.0) + float(w)
    rows = [(c, totals.get(c, 0.0)) for _, c, is_feature, _ in feat.select_features(prepared_columns(spark, data_dir)) if is_feature]
    return spark.createDataFrame(rows, "column_name string, importance double")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest against the bureau_a score on the same deploy rows, AUC per cohort."""
    forest = _deploy_scored(spark, data_dir, "forest").select(
        "record_id", COHORT, training.LABEL, F.col("p_hat").alias("p_forest"))
    both = attach_scores(forest, tables.partner_scores(spark, data_dir), PRIMARY_SCORER)
    a = metrics.auc_by(both, [COHORT], score="p_hat").select(COHORT, F.col("auc").alias("auc_bureau_a"),
                                                            (F.col("n_pos") + F.col("n_neg")).alias("n"))
    b = metrics.auc_by(both, [COHORT], score="p_forest").select(COHORT, F.col("auc").alias("auc_forest"))
    return a.join(b, on=COHORT, how="inner").select(COHORT, "n", "auc_bureau_a", "auc_forest")


def ageing_scores(prepared: DataFrame, cuts=CUT_MONTHS, months: int = TEST_MONTHS) -> tuple[DataFrame, dict[int, int]]:
    """Rows after each cut month, scored by a forest that saw none of them, and the training rows of each cut.

    Gives cut_month, test_end (the last month of the row's test period),
    record_id, default_next and p_hat.
    """
    require_columns(prepared, [training.LABEL], "model ageing")
    parts, sizes = [], {}
    for cut in cuts:
        train = prepared.where(F.col("month") <= cut)
        sizes[cut] = train.count()
        if sizes[cut]:
            later = prepared.where(F.col("month") > cut)
            end = (F.lit(cut) + F.ceil((F.col("month") - cut) / months) * months).cast("int")
            scored = training.train_forest(train).score(later, keep=["month", "record_id", training.LABEL])
            parts.append(scored.select(F.lit(cut).alias("cut_month"), end.alias("test_end"), "record_id", training.LABEL, "p_hat"))
    if not parts:
        raise ValueError("model ageing: no row up to the last cut month")
    return functools.reduce(DataFrame.union, parts), sizes


def model_ageing_backtest(spark: SparkSession, data_dir: str, top: float = 0.10) -> DataFrame:
    """Ranking quality of a forest on each year after the one that it was trained up to."""
    metrics.check_fraction(top)
    scored, sizes = ageing_scores(_prepared(spark, data_dir))
    scored = stored_table(scored, "ageing_scores")
    by = ["cut_month", "test_end"]
    counts = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("test_n"), F.avg(F.col(training.LABEL).cast("double")).alias("test_default_rate"))
    train_n = F.element_at(F.create_map(*[F.lit(x) for cut, n in sizes.items() for x in (cut, n)]), F.col("cut_month")).cast("bigint")
    return (counts.join(metrics.auc_by(scored, by).select(*by, "auc"), by).join(metrics.lift_at(scored, by, [top]).select(*by, "lift"), by)
            .select(*by, train_n.alias("train_n"), "test_n", "test_default_rate", "auc", "lift"))
