"""Default models: random forest, gradient-boosted trees and their search.

Training rows are encoded once (see :mod:`cohortlens.models.features`) and
stored as blocks of codes, from which :mod:`cohortlens.models.trees` grows trees.
Models are saved with their fitted encoder so they can score new rows,
including streamed ones, exactly as at fitting.
"""

from __future__ import annotations

import itertools
import random
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import require_columns
from ..operators.metrics import rank_by_score
from ..session import stored_table
from .features import FeatureSpec, fit_feature_spec
from .search import sampled, search_settings
from .trees import Layout, TreeModel, bin_edges, fit_boosted, fit_forest, row_blocks

LABEL = "default_next"
SCORE = "p_hat"
KEY = "record_id"
# Random forest of the default model.  Its trees fit the 0/1 label as a number, so that splits which tell 5 % from
# 20 % of defaults count although both sides have the same majority.
FOREST_PARAMS = {"impurity": "variance", "numTrees": 600, "maxDepth": 4, "minInstancesPerNode": 200,
                 "featureSubsetStrategy": "sqrt", "seed": 3}
# Gradient-boosted trees of the default model.
BOOSTED_PARAMS = {"rounds": 100, "depth": 3, "step": 0.1, "subsample": 0.8, "min_leaf": 20}
BOOSTED_SEED = 42
# Settings grid of the boosted-tree search.
SEARCH_GRID = {"rounds": (100, 200, 300), "depth": (3, 4, 5), "step": (0.01, 0.05, 0.1),
               "subsample": (0.6, 0.8, 1.0), "min_leaf": (10, 20, 50)}
SEARCH_TRIES = 15
SEARCH_SEED = 42
SEARCH_FOLDS = 3


@dataclass
class DefaultModel:
    """Fitted trees with the encoder their features came from."""

    kind: str
    spec: FeatureSpec
    model: TreeModel

    def score(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Rows (or ``keep`` columns) with p_hat, the probability of class 1."""
        cols = df.columns if keep is None else keep
        return self.spec.add_coded(df).select(*cols, self.model.rate(self.spec.coded_columns()).alias(SCORE))

    def save(self, spark: SparkSession, path: str) -> None:
        held = spark.createDataFrame([(self.kind, self.spec.to_json(), self.model.to_json())], "kind string, spec string, trees string")
        held.coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DefaultModel":
        held = spark.read.parquet(f"{path}/trees").first()
        return cls(kind=held.kind, spec=FeatureSpec.from_json(held.spec), model=TreeModel.from_json(held.trees))

    def feature_names(self) -> list[str]:
        return self.spec.names()


def _training_blocks(train: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, Layout]:
    columns = spec.coded_columns()
    data = spec.add_coded(train.where(F.col(LABEL).isNotNull())).select(*columns, F.col(LABEL).alias("label"))
    layout = Layout([len(spec.levels[c]) for c in spec.strings], bin_edges(data, columns[len(spec.strings):]))
    return row_blocks(data, columns, layout), layout


def train_forest(train: DataFrame, params: dict | None = None) -> DefaultModel:
    """Random forest on training rows; missing numbers take the training mean."""
    require_columns(train, [LABEL], "train_forest")
    params = params or FOREST_PARAMS
    spec = fit_feature_spec(train, impute=True)
    model = fit_forest(*_training_blocks(train, spec), params["numTrees"], params["maxDepth"], params["minInstancesPerNode"], params["seed"])
    return DefaultModel("forest", spec, model)


def train_boosted(train: DataFrame, setting: dict | None = None, spec: FeatureSpec | None = None) -> DefaultModel:
    """Gradient-boosted trees; numbers are passed without mean filling."""
    require_columns(train, [LABEL], "train_boosted")
    spec = spec or fit_feature_spec(train, impute=False)
    return DefaultModel("boosted", spec, fit_boosted(*_training_blocks(train, spec), setting or BOOSTED_PARAMS, BOOSTED_SEED))


def sample_settings(n: int = SEARCH_TRIES, seed: int = SEARCH_SEED) -> list[dict]:
    """n distinct settings of the search grid, chosen by a fixed seed."""
    names = list(SEARCH_GRID)
    grid = [dict(zip(names, values)) for values in itertools.product(*SEARCH_GRID.values())]
    return random.Random(seed).sample(grid, n)


def stratified_folds(df: DataFrame, k: int = SEARCH_FOLDS, label: str = LABEL, key: str = KEY) -> DataFrame:
    """Adds ``fold`` in 0..k-1, dealt round-robin within each label in hash order.

    Every fold gets the same share of each class (within one row).  The rank
    inside a label comes from bounded pieces, so a class with most of the
    rows never lands in one task.
    """
    shuffled = df.withColumn("_h", F.xxhash64(F.col(key), F.lit(SEARCH_SEED)))
    ranked = rank_by_score(shuffled, [label], score="_h", key=key)
    return ranked.withColumn("fold", F.pmod(F.col("rank"), F.lit(k)).cast("int")).drop("rank", "_n", "_h")


def tune_boosted(train: DataFrame, settings: list[dict] | None = None) -> tuple[list[tuple[dict, float]], DefaultModel]:
    """Mean k-fold ROC AUC of each setting; the best is refit on all training rows."""
    require_columns(train, [LABEL, KEY], "tune_boosted")
    settings = settings or sample_settings()
    spec = fit_feature_spec(train, impute=False)
    # Only the rows that the search sees are dealt into folds, so their classes are balanced exactly.
    folded = stratified_folds(stored_table(sampled(train.where(F.col(LABEL).isNotNull()), KEY, len(spec.names()), SEARCH_SEED), "search_sample"))
    scores = search_settings(spec.add_array(folded).select(F.col(KEY).alias("key"), F.col(LABEL).cast("double").alias("label"), "features", "fold"),
                             settings, SEARCH_FOLDS, SEARCH_SEED)
    best = max(range(len(settings)), key=lambda i: scores[i])
    return list(zip(settings, scores)), train_boosted(train, settings[best], spec)
