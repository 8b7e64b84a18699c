"""Feature selection and encoding for the default models.

The encoder is fitted on training rows with two small aggregates: the
levels of each string feature and the mean of each numeric feature.  Levels
are looked up by a join with a level table and give sparse vectors, so their
number has no limit but that of the model, which holds an entry for each.
The fitted spec (levels, means) can be saved as JSON next to a model.

Vector layout: for each string feature in column order, one 0/1 entry per
training level (binary string order, NULL last; unseen values give all
zeros); then each numeric feature in column order (booleans as 0/1),
missing values replaced by the training mean (or, without imputation, by a
sentinel below every real value, since MLlib vectors may not hold NaN).  Numeric features with no training value are dropped.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType, StringType

from ..functions.columns import missing_as_null
from ..functions.leakage import column_reason, feature_columns

# MLlib vectors may not hold NaN; without imputation a missing number is sent
# to this value below every real one, so trees can split it off on its own.
MISSING_SENTINEL = -1.0e30


def select_features(columns: list[str], extra_excluded=()) -> list[tuple[int, str, bool, str]]:
    """(position, column, is_feature, reason) for every column, in order."""
    out = []
    for i, c in enumerate(columns, start=1):
        reason = column_reason(c, extra_excluded)
        out.append((i, c, reason == "feature", reason))
    return out


def split_features(df: DataFrame, extra_excluded=()) -> tuple[list[str], list[str]]:
    """String features and non-string features, each in column order."""
    feats = feature_columns(df.columns, extra_excluded)
    types = {f.name: f.dataType for f in df.schema.fields}
    strings = [c for c in feats if isinstance(types[c], StringType)]
    others = [c for c in feats if c not in strings]
    return strings, others


def numeric_value(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, BooleanType):
        return F.col(c).cast("int").cast("double")
    return missing_as_null(F.col(c).cast("double"))


def string_levels(train: DataFrame, strings: list[str]) -> DataFrame:
    """(column_name, level, position, n_rows) per level seen in training rows."""
    if not strings:
        raise ValueError("no string features")
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in strings])).alias("_x")).select("_x.*")
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_rows"))
    from pyspark.sql import Window
    w = Window.partitionBy("column_name").orderBy(F.col("level").asc_nulls_last())
    return counts.withColumn("position", F.row_number().over(w)).select(
        "column_name", "level", "position", "n_rows")


def numeric_means(train: DataFrame, numerics: list[str]) -> DataFrame:
    """(column_name, mean, n_missing) for numeric features with a training value."""
    if not numerics:
        raise ValueError("no numeric features")
    aggs = []
    for c in numerics:
        v = numeric_value(train, c)
        aggs += [F.avg(v).alias(f"m_{c}"), F.count(F.when(v.isNull(), 1)).alias(f"x_{c}")]
    wide = train.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("mean"),
                 F.col(f"x_{c}").alias("n_missing")) for i, c in enumerate(numerics)])).alias("_x"))
    return (long.select("_x.*").where(F.col("mean").isNotNull())
            .select("column_name", "mean", "n_missing"))


@dataclass
class FeatureSpec:
    """A fitted encoder: levels per string feature and means per numeric feature."""

    strings: list[str]
    levels: dict[str, list[str | None]]
    numerics: list[str]
    means: dict[str, float]
    impute: bool = True
    booleans: list[str] = field(default_factory=list)

    def names(self) -> list[str]:
        out = [f"{c}={lvl}" for c in self.strings for lvl in self.levels[c]]
        return out + list(self.numerics)

    def source_columns(self) -> list[str]:
        """Input column of each vector entry (indicator entries map to their column)."""
        return [c for c in self.strings for _ in self.levels[c]] + list(self.numerics)

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        return cls(**json.loads(text))

    def _with_level_numbers(self, df: DataFrame) -> DataFrame:
        """Add ``_level_<i>`` for string feature i: its level's number from 0, or the number of levels if unseen."""
        for i, c in enumerate(self.strings):
            known = [(_level_key(level), number) for number, level in enumerate(self.levels[c])]
            # A fitted model has an entry for each level too, so every task that uses it can hold the table.
            table = df.sparkSession.createDataFrame(known, f"_key_{i} string, _known_{i} int")
            value = F.col(f"`{c}`").cast("string")
            df = (df.join(F.broadcast(table), F.coalesce(F.concat(F.lit("="), value), F.lit("")) == F.col(f"_key_{i}"), "left")
                  .withColumn(f"_level_{i}", F.coalesce(f"_known_{i}", F.lit(len(known)))).drop(f"_key_{i}", f"_known_{i}"))
        return df

    def _filled(self) -> list[Column]:
        """The numeric features as doubles, missing ones filled."""
        filled = []
        for c in self.numerics:
            v = F.col(f"`{c}`").cast("int").cast("double") if c in self.booleans else missing_as_null(F.col(f"`{c}`").cast("double"))
            filled.append(F.coalesce(v, F.lit(self.means[c] if self.impute else MISSING_SENTINEL)))
        return filled

    def _numbers(self) -> Column:
        return F.array(*self._filled()).cast("array<double>")

    def coded_columns(self) -> list[str]:
        """The columns that :meth:`add_coded` adds: a level's number for each string feature, then the numbers."""
        return [f"_level_{i}" for i in range(len(self.strings))] + [f"_number_{i}" for i in range(len(self.numerics))]

    def add_coded(self, df: DataFrame) -> DataFrame:
        """``df`` with one column for each feature column, however many levels it has."""
        return self._with_level_numbers(df).withColumns({f"_number_{i}": v for i, v in enumerate(self._filled())})

    def add_array(self, df: DataFrame, into: str = "features") -> DataFrame:
        """``df`` with all feature values as array<double>."""
        def indicators(i: int) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(len(self.levels[self.strings[i]]) - 1)), lambda n: (n == F.col(f"_level_{i}")).cast("double"))

        held = [indicators(i) for i, c in enumerate(self.strings) if self.levels[c]]
        encoded = self._with_level_numbers(df).withColumn(into, F.concat(*held, self._numbers()))
        return encoded.drop(*[f"_level_{i}" for i in range(len(self.strings))])

    def add_vector(self, df: DataFrame, into: str = "features") -> DataFrame:
        """``df`` with all feature values as an MLlib vector, sparse where that is smaller."""
        held = [i for i, c in enumerate(self.strings) if self.levels[c]]
        numbered = self._with_level_numbers(df).withColumn("_numbers", array_to_vector(self._numbers()))
        if held:
            # The last number stands for unseen levels; the encoder leaves its entry out.
            encoder = OneHotEncoder(inputCols=[f"_level_{i}" for i in held], outputCols=[f"_hot_{i}" for i in held], dropLast=True)
            most = df.sparkSession.createDataFrame([tuple(len(self.levels[self.strings[i]]) for i in held)], ", ".join(f"_level_{i} int" for i in held))
            numbered = encoder.fit(most).transform(numbered)
        # Without the hint the assembler reads a first row to learn the size, and fails where there is none.
        numbered = VectorSizeHint(inputCol="_numbers", size=len(self.numerics), handleInvalid="optimistic").transform(numbered)
        vectors = VectorAssembler(inputCols=[*[f"_hot_{i}" for i in held], "_numbers"], outputCol=into).transform(numbered)
        return vectors.drop("_numbers", *[f"{kind}_{i}" for i in range(len(self.strings)) for kind in ("_level", "_hot")])


def _level_key(level: str | None) -> str:
    """A join key that tells a null level from an empty one."""
    return "" if level is None else f"={level}"


def fit_feature_spec(train: DataFrame, impute: bool = True, extra_excluded=()) -> FeatureSpec:
    """Fit levels and means on training rows (two small aggregates)."""
    strings, others = split_features(train, extra_excluded)
    levels = {c: [] for c in strings}
    for r in sorted(string_levels(train, strings).collect(), key=lambda r: (r.column_name, r.position)):
        levels[r.column_name].append(r.level)
    means = {r.column_name: r.mean for r in numeric_means(train, others).collect()}
    numerics = [c for c in others if c in means]
    booleans = [c for c in numerics if isinstance(train.schema[c].dataType, BooleanType)]
    return FeatureSpec(strings=strings, levels=levels, numerics=numerics, means=means,
                       impute=impute, booleans=booleans)
