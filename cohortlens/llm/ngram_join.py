"""Near-duplicate documents: a Jaccard similarity join on word shingles.

Two texts that share most of their shingles also share some among the first
ones of each, whatever order all shingles are put in.  The join uses three
orders.  By ascending hash, a text must share several of its first shingles
with others at all; most texts end there.  In the rest, rare shingles come
first, and texts that share an early rare shingle become candidates.  A
candidate pair must also share a shingle at either end of the hash order
before the whole sets are compared.

Large groups of near copies would give a square number of pairs.  So each
shingle first pairs its holders with one hub, the text where it stands
earliest.  Afterwards only texts of different components are still compared,
and the result has the same components as all pairs would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import common

# Least similarity, in hundredths.
SIMILAR = 75
# Shared shingles that the first order asks for, as a part of all that a text has.
SHARED_PART = 8
# Bytes of text hashed at a time.
CHUNK_BYTES = 1 << 20

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE, _MIXER = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_POSITION = [np.uint64(pow(_MIXER, k + 1, 1 << 64)) for k in range(common.SHINGLE_WORDS)]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    """The first powers of an odd number modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        known = np.cumprod(np.full(max(length, CHUNK_BYTES), base, dtype=np.uint64))
    if len(known) <= 4 * CHUNK_BYTES:
        _powers[base] = known
    return known[:length]


def _mix(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(_MIXER)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Ascending distinct shingle hashes of each text.

    Words lie between white space; A to Z are lower-cased.  A text of fewer
    than five words is one shingle, one without words has none.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]).translate(_LOWER), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial of its bytes, taken from running sums.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 1 << 64), len(data))[starts])
    runs = np.zeros(max(0, len(words) - common.SHINGLE_WORDS + 1), dtype=np.uint64)
    for k, factor in enumerate(_POSITION):
        runs += words[k:k + len(runs)] * factor
    runs = _mix(runs).view(np.int64)
    bounds = np.concatenate([[0], np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))])
    sets = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= common.SHINGLE_WORDS:
            sets.append(np.unique(runs[first:last - common.SHINGLE_WORDS + 1]))
        else:
            whole = sum((words[i:i + 1] * factor for i, factor in zip(range(first, last), _POSITION)), np.zeros(min(1, last - first), np.uint64))
            sets.append(_mix(whole).view(np.int64))
    return sets


def _set_id(shingles: np.ndarray) -> int | None:
    """Equal sets have equal ids; an empty set has none."""
    if not len(shingles):
        return None
    place = _mix(np.arange(1, len(shingles) + 1, dtype=np.uint64))
    return int(_mix(np.sum(_mix(shingles.view(np.uint64) ^ place), keepdims=True)).view(np.int64)[0])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        texts = pc.fill_null(pc.cast(batch["text"], pa.binary()), b"")
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a), shingle_sets(texts.slice(a, b - a).to_pylist())


def _allowed_misses(n: Column) -> Column:
    """How many of its ``n`` shingles a text may lack in a similar one."""
    return F.floor(n * (100 - SIMILAR) / 100).cast("int")


def _with_first_shingles(docs: DataFrame) -> DataFrame:
    """doc_id, set_id, n_shingles and ``first``, the lowest shingles of each text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _chunks(batches):
            first = [s[:len(s) * (100 - SIMILAR) // 100 + -(-len(s) // SHARED_PART)] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, first)]).astype(np.int32), np.concatenate(first))],
                ["doc_id", "set_id", "n_shingles", "first"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        hashed, "doc_id bigint, set_id bigint, n_shingles bigint, first array<bigint>")


def _whole_sets(docs: DataFrame) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets))], ["node", "shingles"])

    return docs.select("text").mapInArrow(hashed, "node bigint, shingles array<bigint>")


def _suspects(rows: DataFrame) -> DataFrame:
    """One row (set_id, doc_id) for each distinct set that shares enough of its lowest shingles with other sets."""
    one_each = common.stored(rows.where(F.col("set_id").isNotNull()).groupBy("set_id")
                             .agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id")), "distinct-sets")
    first = (rows.join(common.small_side(one_each.select("row")), "row", "left_semi")
             .select("row", F.explode("first").alias("shingle")))
    shared = first.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    counts = first.join(shared, "shingle").groupBy("row").agg(F.count(F.lit(1)).alias("shared"))
    least = F.ceil(F.col("n_shingles") / SHARED_PART)
    enough = counts.join(rows.select("row", "set_id", "doc_id", "n_shingles"), "row").where(F.col("shared") >= least)
    return common.stored(enough.select("set_id", "doc_id"), "suspects")


def _rare_first(sets: DataFrame) -> DataFrame:
    """Shared shingles that stand early when rare ones come first: shingle, node, n and place.

    Shingles of one text only take the first places and need no row.
    """
    each = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common_ones = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ordered = (each.join(common_ones, "shingle").groupBy("node", "n")
               .agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shared")))
    alone = F.col("n") - F.size("shared")
    early = F.slice("shared", F.lit(1), F.greatest(F.lit(0), _allowed_misses(F.col("n")) + 1 - alone))
    return (ordered.select("node", "n", alone.alias("alone"), F.posexplode(early).alias("i", "entry"))
            .select("entry.shingle", "node", "n", (F.col("alone") + F.col("i")).alias("place")))


def _may_link(a: str, b: str) -> Column:
    """Whether enough shingles are left from a shared one on, in both texts, for the least similarity."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return left * (100 + SIMILAR) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * SIMILAR


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that share shingles at both ends of the hash order and are similar."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))
    size = lambda s: _allowed_misses(F.size(s)) + 1
    low = F.arrays_overlap(F.slice("sa", F.lit(1), size("sa")), F.slice("sb", F.lit(1), size("sb")))
    high = F.arrays_overlap(F.slice("sa", -size("sa"), size("sa")), F.slice("sb", -size("sb"), size("sb")))
    found = F.size(F.array_intersect("sa", "sb"))
    return both.where(low & high).where(found * (100 + SIMILAR) >= (F.size("sa") + F.size("sb")) * SIMILAR).select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of the links (a, b).

    In each round every node moves to its smallest neighbour, and the links
    between the places reached go into the next round.
    """
    links = common.stored(links.where("a <> b").select("a", "b"), "links")
    found = None
    while links.take(1):
        ends = links.union(links.select("b", "a"))
        moves = common.stored(ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("at"), F.least("a", "b").alias("to")), "moves")
        found = moves.select(F.col("at").alias("node"), F.col("to").alias("component")) if found is None else (
            found.join(moves, F.col("component") == F.col("at"), "left").select("node", F.coalesce("to", "component").alias("component")))
        found = common.stored(found, "components")
        moved = (links.join(moves.select(F.col("at").alias("a"), F.col("to").alias("x")), "a")
                 .join(moves.select(F.col("at").alias("b"), F.col("to").alias("y")), "b"))
        links = common.stored(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _similar_sets(sets: DataFrame) -> DataFrame:
    """Components of ``sets`` (node, shingles) linked by similarity."""
    early = common.stored(_rare_first(sets), "rare-shingles")
    hubs = early.groupBy("shingle").agg(F.min_by(F.struct("node", "n", "place"), F.struct("place", "node")).alias("hub")).select("shingle", "hub.*")
    pairs = (early.alias("x").join(hubs.alias("y"), "shingle").where((F.col("x.node") != F.col("y.node")) & _may_link("x", "y"))
             .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    links = common.stored(_verified(pairs, sets), "hub-links")
    known = connected_components(links)
    # Two holders of a shingle in different components: one at least is not in the hub's.
    placed = common.stored(early.join(known, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed-shingles")
    main = placed.groupBy("shingle").agg(
        F.min_by("component", F.struct("place", "node")).alias("main"), F.min("n").alias("least_n"),
        F.max(F.col("n") * 100 - F.col("place") * (100 + SIMILAR)).alias("best"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    # ``best`` and ``least_n`` tell whether any holder could be similar.
    others = (placed.join(main.where("lo <> hi"), "shingle").where(F.col("component") != F.col("main"))
              .where((F.col("best") >= F.col("n") * SIMILAR)
                     & (F.col("n") * 100 - F.col("place") * (100 + SIMILAR) >= F.col("least_n") * SIMILAR)))
    left = (others.select("shingle", "node", "n", "place", "component").alias("x").join(
        placed.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y"))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    return connected_components(links.union(_verified(left, sets)))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in groups of similar texts.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that
    links of similar texts lead to.  Null texts, empty ones and those without
    words have no shingles and stay alone.  Repeated rows stay repeated.  Null
    ids take part, but name a group only if it has no other id.  An empty
    table gives no rows.
    """
    rows = common.stored(_with_first_shingles(docs).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    suspects = _suspects(rows)
    ids = common.small_side(suspects.select(F.coalesce("doc_id", F.lit(0)).alias("id")).distinct())
    texts = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))).join(ids, F.col("_id") == F.col("id"), "left_semi")
    sets = common.stored(_whole_sets(texts).join(common.small_side(suspects.select(F.col("set_id").alias("node"))), "node", "left_semi")
                         .dropDuplicates(["node"]), "suspect-sets")
    groups = _similar_sets(sets)
    named = (rows.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(groups, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.select("set_id", "component").join(smallest, "component").select("set_id", "component_id")
    return (rows.select("doc_id", "set_id", "n_shingles").join(names, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every stored document."""
    return group_near_copies(common.documents(spark, data_dir))
