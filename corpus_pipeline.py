"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns token pieces with their places in
training sequences.  What a stage decides takes effect in its result: toxic
documents, near copies and documents with benchmark passages are gone, and
personal data is replaced in the text.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm import common, decontamination, ngram_join, packing, privacy, toxicity
from cohortlens.session import work_path
from cohortlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(spark, data_dir))
    return model.add_scores(docs).where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows that repeat an id and a text one stays.  Rows without an id can't
    be told apart from a group's others by id, so each of their texts stays once.
    """
    own, key = [F.col(f"`{c}`") for c in docs.columns], common.free_name(docs, "_id")
    same_id = F.coalesce("doc_id", F.lit(-1)).alias(key)
    groups = common.stored(ngram_join.group_near_copies(docs), "copy-groups")
    later = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(same_id)
    kept = docs.join(common.small_side(common.stored(later, "later-copies")), "doc_id", "left_anti").select(*own, same_id)
    repeated = common.small_side(common.stored(repeated, "repeated-ids"))
    return (kept.join(repeated, key, "left_anti").select(*own)
            .union(kept.join(repeated, key, "left_semi").dropDuplicates([key, "text"]).select(*own)))


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item, judged by their text."""
    key = common.free_name(docs, "text_hash")
    leaks = decontamination.leaking_texts(docs, read_table(spark, data_dir, "benchmark"))
    leaked = common.stored(leaks.select(F.col("text_hash").alias(key)).distinct(), "leaked-texts")
    return docs.withColumn(key, F.xxhash64("text")).join(common.small_side(leaked), key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced in the text."""
    spans = common.free_name(docs, "spans")
    found = privacy.find_personal_data(docs, into=spans)
    text = privacy.sanitised_text(F.col("text"), F.col(spans))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_leaked),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the stored documents; each result is written and read again by the next stage."""
    folder = work_path(spark, "pipeline", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
