"""Ranked lexical search with the no-random-access algorithm (NRA).

Spark counts the terms of all documents, joins them to the terms of the
queries and deals the documents into shards.  In a shard every query term has
a list of documents with their gains, highest first.  A query reads its lists
in step from the top.  What a document has gained so far is its lower bound;
adding the next unread gain of each list in which it hasn't come up gives the
upper bound.  Reading goes on until no document's interval that reaches the
k-th best lower bound is still open, so members, ties and scores are exact.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read_table
from . import common

BEST = 10
# Postings that one task searches, and query terms that it takes at a time.
SHARD_POSTINGS, BLOCK_TERMS = 500_000, 500_000
# Entries read from each list in the first step; every further step reads twice as many.
FIRST_READ = 128
# Term statistics: least document length in hundredths of the mean, weight of the length, weight of saturation.
LENGTH_PERCENT, SATURATION = 75, 8
# Terms are runs of ASCII letters and digits and of all other characters; in UTF-8 those are the bytes from 128.
KEPT = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and b in KEPT else b if b in KEPT else 32 for b in range(256))
# A row with this term stands for the whole text; no real term is empty.
WHOLE_TEXT = ""
# Characters whose terms are sent to Spark at a time.
PART_BYTES = 4_000_000


def count_terms(rows: DataFrame, key: str) -> DataFrame:
    """A row for each row of ``rows`` (``key``, text) and distinct term: row, ``key``, n_terms, term, times.

    Each text with a term also has a row for ``WHOLE_TEXT``.  Null and empty
    texts give no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            terms, times, sizes, totals, held, first = [], [], [], [], 0, 0
            for i, text in enumerate(texts):
                words = (text.as_py() or b"").translate(TERM_BYTES).split()
                found = Counter(words)
                if words:
                    found[b""] = 1
                terms += found
                times += found.values()
                sizes.append(len(found))
                totals.append(len(words))
                held += len(words)
                if held > PART_BYTES // 8 or i + 1 == len(texts):
                    at = pa.array(np.repeat(np.arange(first, i + 1), sizes))
                    yield pa.record_batch([batch.column(0).take(at), batch.column(1).take(at), pa.array(np.repeat(np.array(totals, "int64"), sizes)),
                                           pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())], names=["row", key, "n_terms", "term", "times"])
                    terms, times, sizes, totals, held, first = [], [], [], [], 0, i + 1

    kind = dict(rows.dtypes)[key]
    return rows.select(F.monotonically_increasing_id().alias("row"), key, "text").mapInArrow(
        count, f"row bigint, `{key}` {kind}, n_terms bigint, term string, times bigint")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_documents: int, best: int = BEST, read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``best`` documents with a score above 0, highest first, equal ones by number.

    Each list holds document numbers below ``n_documents``, once each, and
    their gains in descending order.
    """
    lower, unseen, at = np.zeros(n_documents, "int64"), np.ones((len(lists), n_documents), bool), 0
    while True:
        for missing, (documents, gains) in zip(unseen, lists):
            part = documents[at:at + read]
            lower[part] += gains[at:at + read]
            missing[part] = False
        at, read = at + read, read * 2
        ahead = [gains[at] if at < len(gains) else 0 for _, gains in lists]
        reached = max(1, np.partition(lower, -best)[-best] if n_documents >= best else 0)
        upper = lower.copy()
        for missing, gain in zip(unseen, ahead):
            if gain:
                upper[missing] += gain
        rivals = np.flatnonzero(upper >= reached)
        if (upper[rivals] == lower[rivals]).all():
            order = rivals[np.lexsort((rivals, -lower[rivals]))][:best]
            return order, lower[order]


def _search_shard(best: int):
    names = ["query", "doc_id", "score"]

    def search(postings: pa.Table, queries: pa.Table) -> pa.Table:
        """The best documents of one shard for each query of one block."""
        rows, first, numbers = np.unique(postings.column("row").to_numpy(), return_index=True, return_inverse=True)
        ids = postings.column("doc_id").take(pa.array(first))
        in_order = pc.sort_indices(pa.table({"id": ids}), sort_keys=[("id", "ascending")], null_placement="at_start")
        place = np.empty(len(rows), "int64")
        place[in_order.to_numpy()] = np.arange(len(rows))
        ids, numbers = ids.take(in_order), place[numbers]

        codes, impacts = postings.column("code").to_numpy(), postings.column("impact").to_numpy()
        order = np.lexsort((numbers, -impacts, codes))
        numbers, impacts = numbers[order], impacts[order]
        distinct, starts = np.unique(codes[order], return_index=True)
        lists = {c: (numbers[a:b], impacts[a:b]) for c, a, b in zip(distinct.tolist(), starts, [*starts[1:], len(codes)])}

        asked: dict[int, list[tuple[int, int]]] = {}
        for query, code, weight in zip(*(queries.column(c).to_pylist() for c in ("query", "code", "weight"))):
            if code in lists:
                asked.setdefault(query, []).append((code, weight))
        found = []
        for query, terms in asked.items():
            held, scores = best_documents([(lists[c][0], lists[c][1] * w) for c, w in terms], len(rows), best)
            found.append(pa.table([pa.array(np.full(len(held), query)), ids.take(pa.array(held)), pa.array(scores)], names=names))
        return pa.concat_tables(found) if found else pa.table([pa.array([], pa.int64())] * 3, names=names)
    return search


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` rows of ``docs`` (doc_id, text) for each distinct row of ``queries`` (item_id, text).

    Gives item_id, rank, doc_id and score.  Equal scores rank by doc_id, null
    ids first.  Repeated documents are ranked as often as they occur.  Null
    and empty texts on either side match nothing, and a query without a
    match gives no row.
    """
    asked = common.stored(count_terms(queries.select("item_id", "text").distinct(), "item_id"), "query-terms")
    terms = common.stored(asked.select("term").distinct(), "terms")
    postings = common.stored(count_terms(docs.select("doc_id", "text"), "doc_id").join(common.small_side(terms), "term"), "postings")
    n, total = postings.where(F.col("term") == WHOLE_TEXT).agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    asked, postings = (t.where(F.col("term") != WHOLE_TEXT) for t in (asked, postings))
    n_postings = postings.count()
    shards, blocks = (max(1, -(-rows // most)) for rows, most in ((n_postings, SHARD_POSTINGS), (asked.count(), BLOCK_TERMS)))

    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("with_term") + 1)))
    weights = common.stored(postings.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
                            .select("term", F.monotonically_increasing_id().alias("code"), weight.alias("weight")).where("weight > 0"), "term-weights")
    asked = common.stored(asked.join(common.small_side(weights), "term").select(
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), F.col("row").alias("query"), "item_id", "code", (F.col("times") * F.col("weight")).alias("weight")), "weighted-queries")
    # A block of queries meets only the postings of its own terms.
    wanted = common.stored(weights.join(asked.select("code", "block").distinct(), "code").select("term", "code", "block"), "wanted-terms")
    length = F.lit(100 - LENGTH_PERCENT) + F.expr(f"({LENGTH_PERCENT} * n_terms * {n}L) div {total or 1}L")
    impact = F.expr(f"(1000000000 * times) div (1000 * times + {SATURATION} * length)")
    dealt = (postings.withColumn("length", length).withColumn("impact", impact).join(common.small_side(wanted), "term")
             .select(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), "block", "row", "doc_id", "code", "impact"))
    each = asked.drop("item_id").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))))
    found = dealt.groupBy("shard", "block").cogroup(each.groupBy("shard", "block")).applyInArrow(
        _search_shard(best), "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = common.small_side(common.stored(asked.select("query", "item_id").distinct(), "query-ids"))
    return top.join(names, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored documents closest to each benchmark item."""
    return search_documents(common.documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
