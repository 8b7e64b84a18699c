"""Benchmark passages inside training documents, by size-partitioned MinHash containment.

A test item is a few dozen words and a document may have thousands, so their
Jaccard similarity says little; what counts is the share of the item's
shingles that the document has.  Each item keeps the smallest hashes of its
shingle set as its sketch.  The sketch's length follows from the item's size
class: if a document lacks at most a quarter of the item's shingles, it has at
least one of the sketch.  Candidates that share a sketch hash are then
verified by counting how many of the item's shingles the document has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from . import common

CONTAINMENT = 0.75


def _with_shingles(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Five-word shingles; words are runs of letters and digits, so punctuation and layout don't matter."""
    words = rows.select(*keep, F.regexp_extract_all(common.ascii_lower(F.coalesce("text", F.lit(""))),
                                                    F.lit(common.WORD), 0).alias("words"))
    return words.select(*keep, common.shingle_hashes(F.col("words")).alias("shingles"))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per item and sketch hash, from rows of ``item`` and ``shingles``.

    Size classes double: an item of n shingles falls in the class up to
    ``upto`` = 2^k >= n, and its sketch has as many hashes as a document may
    lack of ``upto`` shingles, plus one (all hashes if there are fewer).
    """
    upto = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles"))))
    length = F.floor(upto * (1 - containment)).cast("int") + 1
    return (items.where(F.size("shingles") > 0)
            .select("item", F.explode(F.slice(F.sort_array("shingles"), F.lit(1), length)).alias("hash")))


def leaking_texts(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of distinct texts of ``docs`` (text) and ``benchmark`` items (item_id, text) where the text has the item.

    Gives text_hash (xxhash64 of the text), item_id, n_shingles and n_found.
    """
    items = common.stored(_with_shingles(benchmark.select("item_id", "text").distinct()
                                         .withColumn("item", F.xxhash64("item_id", "text")), ["item", "item_id"]), "benchmark-items")
    sketches = common.stored(item_sketches(items, containment), "benchmark-sketches")
    each = common.stored(items.select("item", F.explode("shingles").alias("hash")), "benchmark-shingles")
    texts = docs.select("text").withColumn("text_hash", F.xxhash64("text"))

    def hashes(rows: DataFrame) -> DataFrame:
        # explode() would filter on the array's size first and so hash every text twice.
        return _with_shingles(rows, ["text_hash"]).select("text_hash", F.explode_outer("shingles").alias("hash"))

    candidates = common.stored(hashes(texts).join(common.small_side(sketches), "hash").select("text_hash", "item").distinct(), "leak-candidates")
    suspects = common.stored(candidates.select("text_hash").distinct(), "leak-suspects")
    suspected = common.stored(texts.join(common.small_side(suspects), "text_hash", "left_semi").groupBy("text_hash").agg(F.first("text").alias("text")), "leak-texts")
    found = (hashes(suspected).join(common.small_side(each), "hash").join(common.small_side(candidates), ["text_hash", "item"])
             .groupBy("text_hash", "item").agg(F.count(F.lit(1)).alias("n_found")))
    sizes = items.select("item", "item_id", F.size("shingles").cast("bigint").alias("n_shingles"))
    return (found.join(common.small_side(sizes), "item").where(F.col("n_found") >= containment * F.col("n_shingles"))
            .select("text_hash", "item_id", "n_shingles", "n_found"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of ``docs`` (doc_id, text) and ``benchmark`` items (item_id, text) where the document has the item.

    A pair needs ``containment`` of the item's distinct shingles.  Items of
    fewer than five words match documents that consist of just those words.
    Null and empty texts match nothing; rows that repeat an id, or have none,
    give one row per id and item with the largest containment.
    """
    leaks = common.stored(leaking_texts(docs, benchmark, containment), "leaks")
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(common.small_side(leaks), "text_hash")
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct((F.col("n_found") / F.col("n_shingles")).alias("containment"), "n_found", "n_shingles")).alias("best"))
            .select("doc_id", "item_id", "best.n_shingles", "best.n_found", "best.containment"))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents that hold a stored benchmark item."""
    return find_leaks(common.documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
