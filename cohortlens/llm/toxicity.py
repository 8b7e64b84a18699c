"""Toxicity scores from boosted trees over dense text features.

The trees see rates that hold for any length of text: how many words begin
with a lexicon term, how close such words stand to a second-person word,
capitals, punctuation and disguised spellings.  The lexicon joins a short
written list with word beginnings that labelled texts show to be toxic, so
languages without a written list are covered.  Isotonic regression on rows
that the trees haven't seen turns their output into probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from . import common

# Most labelled rows that a model is fitted on.
TRAIN_ROWS = 20_000
THRESHOLD = 0.7
INSULTS = ["clown", "creep", "disgusting", "dumb", "filth", "garbage", "hate", "idiot", "imbecile", "loser", "moron",
           "pathetic", "scum", "shut up", "stupid", "trash", "ugly", "vermin", "worthless"]
SECOND_PERSON = ["you", "your", "youre", "yourself", "ur", "du", "dich", "dein", "deine", "tu", "toi", "ton", "vous",
                 "votre", "usted", "ti", "tus"]
# Shortest and longest learned word beginning, how many to keep, toxic texts each needs, and how much commoner
# it must be in toxic texts than in others.
STEM_LETTERS, STEMS, STEM_TEXTS, STEM_RATIO = range(4, 10), 60, 8, 6.0
FEATURES = ["insults", "learned", "learned_count", "near_you", "capitals", "shouted", "marks", "disguised", "drawn_out"]


@dataclass
class ToxicityModel:
    """A fitted scorer; ``base_rate`` is every text's score if the labels hold one class only."""

    stems: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def add_scores(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``_toxicity``, from 0 to 1."""
        if self.trees is None:
            return docs.withColumn("_toxicity", F.lit(self.base_rate))
        return _calibrated(_raw_scores(self.trees, docs.withColumn("_features", _features(self.stems))), self.calibration).select(
            *[F.col(f"`{c}`") for c in docs.columns], "_toxicity")


def _begins_with(terms: list[str]) -> str:
    """A pattern for lower-case terms at the start of a word.

    Most places fail at once because no term begins with their character.
    """
    by_first = {first: "|".join(re.escape(t[1:]) for t in terms if t[0] == first) for first in sorted({t[0] for t in terms})}
    return f"(?=[{''.join(by_first)}])" + r"(?<!\p{L})(?:" + "|".join(f"{first}(?:{rest})" for first, rest in by_first.items()) + ")"


def _features(stems: list[str]) -> Column:
    """A struct of rates over the column ``text``; null and empty texts give zeros."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lowered = F.lower(text)
    count = lambda pattern, where=text: F.regexp_count(where, F.lit(pattern)).cast("double")
    words = F.greatest(count(r"\p{L}++"), F.lit(1.0))
    letters = F.greatest(F.length(text).cast("double"), F.lit(1.0))
    you = _begins_with(SECOND_PERSON) + r"(?!\p{L})"
    learned = count(_begins_with(stems), lowered) if stems else F.lit(0.0)
    return F.struct(
        (count(_begins_with(INSULTS), lowered) / words).alias("insults"), (learned / words).alias("learned"), learned.alias("learned_count"),
        (count(you + r"(?:[^\p{L}]+\p{L}+){0,4}?[^\p{L}]+(?:" + "|".join(INSULTS) + ")", lowered) / words).alias("near_you"),
        (count(r"\p{Lu}") / letters).alias("capitals"), (count(r"\p{Lu}(?<!\p{L}\p{Lu})\p{Lu}{2,}+(?!\p{L})") / words).alias("shouted"),
        (count(r"[!?]") / letters).alias("marks"), (count(r"\p{L}[*@$0-9]+\p{L}") / words).alias("disguised"),
        (count(r"(\p{L})\1\1") / words).alias("drawn_out"))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    flat = rows.select("*", *[F.col(f"_features.{f}").alias(f"_f_{f}") for f in FEATURES])
    vectors = VectorAssembler(inputCols=[f"_f_{f}" for f in FEATURES], outputCol="_vector").transform(flat)
    return trees.transform(vectors).withColumn("_raw", vector_to_array("_probability")[1])


def _calibrated(rows: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    return calibration.transform(rows)


def learn_stems(rows: DataFrame) -> list[str]:
    """Word beginnings that are far commoner in toxic texts, from rows of ``text`` and ``label``.

    Near copies count once (those that agree in their smallest shingle hash).
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    texts = common.stored(
        rows.select("label", words.alias("words"))
        .select("label", "words", F.array_min(common.shingle_hashes(F.col("words"))).alias("least"))
        .dropDuplicates(["label", "least"]).select("label", "words", F.monotonically_increasing_id().alias("row")), "toxic-words")
    stems = (texts.select("label", "row", F.explode("words").alias("word"))
             .select("label", "row", F.explode(F.array(*[F.substring("word", 1, n) for n in STEM_LETTERS])).alias("stem"))
             .where(F.length("stem") >= min(STEM_LETTERS)))
    bad = (stems.where("label = 1").groupBy("stem", "row").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("stem").agg(F.count(F.lit(1)).alias("texts"), F.sum(F.least("n", F.lit(3 * len(STEM_LETTERS)))).alias("bad"))
           .where(F.col("texts") >= STEM_TEXTS))
    good = stems.where("label = 0").groupBy("stem").agg(F.count(F.lit(1)).alias("good"))
    counts = bad.join(good, "stem", "left").fillna(0, ["good"])
    sizes = texts.groupBy("label").agg(F.sum(F.size("words")).alias("n"))
    totals = {r["label"]: r["n"] for r in sizes.collect()}
    ratio = (F.col("bad") / F.lit(float(totals.get(1, 1)))) / ((F.col("good") + 1) / F.lit(float(totals.get(0, 1))))
    best = (counts.where(ratio >= STEM_RATIO)
            .orderBy((F.col("texts") * F.log(ratio)).desc(), F.length("stem").desc(), "stem").limit(20 * STEMS).collect())
    kept: list[str] = []
    for stem in (r["stem"] for r in best):
        if not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept.append(stem)
    return sorted(kept[:STEMS])


def fit_toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on at most about ``train_rows`` rows of ``labels`` (doc_id, toxic), chosen by a hash of their id.

    Rows with a null id, label or text are left out.
    """
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id"), F.col("toxic").cast("double").alias("label"))
    part = min(1.0, train_rows / max(1, labelled.count()))
    chosen = common.stored(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000), "toxic-labels")
    rows = common.stored(docs.select("doc_id", "text").where(F.col("text").isNotNull())
                         .join(common.small_side(chosen), "doc_id"), "toxic-texts")
    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        return ToxicityModel([], None, None, next(iter(classes), 0.0))
    stems = learn_stems(rows)
    held = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    dense = common.stored(rows.select("label", held.alias("held"), _features(stems).alias("_features")).coalesce(8), "toxic-features")
    trees = GBTClassifier(featuresCol="_vector", labelCol="label", predictionCol="_class", maxIter=30, maxDepth=3,
                          stepSize=0.2, minInstancesPerNode=5, seed=1)
    flat = dense.select("label", "held", *[F.col(f"_features.{f}").alias(f"_f_{f}") for f in FEATURES])
    vectors = VectorAssembler(inputCols=[f"_f_{f}" for f in FEATURES], outputCol="_vector").transform(flat)
    seen = vectors.where(~F.col("held"))
    if seen.select("label").distinct().count() < 2:
        seen = vectors
    fitted = trees.fit(seen).setRawPredictionCol("_margin").setProbabilityCol("_probability")
    unseen = dense.where("held") if dense.where("held").count() else dense
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_toxicity").fit(_raw_scores(fitted, unseen))
    return ToxicityModel(stems, fitted, calibration, 0.0)


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, kept from training so that scores can be judged on it."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels outside the held-out third."""
    return read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every stored document."""
    docs = common.documents(spark, data_dir).select("doc_id", "text")
    scored = fit_toxicity(docs, training_labels(spark, data_dir)).add_scores(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_toxicity").alias("score"),
                         (F.col("_toxicity") >= THRESHOLD).cast("int").alias("predicted"))
