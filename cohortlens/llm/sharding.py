"""Shards whose files cover small boxes of metadata, by order along a Hilbert curve.

Language, source and size are each cut into quantile steps.  The steps give a
cell of a grid, and the Hilbert curve visits the cells so that neighbours on
the curve are neighbours in the grid.  Runs of that order become shards, so a
filter on any of the three columns can skip most shards by their min and max.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from . import common

SHARDS = 24
BITS = 4
# Bytes of a string, after what all values share, that decide its order.
KEY_BYTES = 6


def hilbert_index(cell: list[int], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve through ``2 ** bits`` steps a side.

    Going from the coarsest bit to the finest, each axis whose bit is set
    mirrors the first axis and each other axis trades places with it; a Gray
    code then turns the bits into a position (Skilling, 2004).
    """
    x = list(cell)
    for level in reversed(range(1, bits)):
        side, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            if x[axis] & side:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[axis]) & below
                x[0] ^= swap
                x[axis] ^= swap
    position, parity = 0, 0
    for level in reversed(range(bits)):
        for value in x:
            parity ^= value >> level & 1
            position = position << 1 | parity
    return position


def _order_key(column: str, low: str | None, high: str | None) -> Column:
    """A number that keeps the order of strings: their bytes after the common prefix."""
    shared = 0
    while low and high and shared < min(len(low), len(high)) and low[shared] == high[shared]:
        shared += 1
    head = F.rpad(F.hex(F.substring(F.encode(F.substring(column, shared + 1, KEY_BYTES), "UTF-8"), 1, KEY_BYTES)),
                  2 * KEY_BYTES, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("bigint"), F.lit(-1))


def _grid_cell(meta: DataFrame) -> Column:
    """Curve position of each row from quantile steps of its language, source and size."""
    ends = meta.agg(*[f(c).alias(f"{n}_{c}") for c in ("lang", "source") for n, f in (("lo", F.min), ("hi", F.max))]).first()
    keys = {c: _order_key(c, ends[f"lo_{c}"], ends[f"hi_{c}"]) for c in ("lang", "source")} | {"size": F.col("size")}
    steps = 1 << BITS
    cuts = meta.agg(*[F.percentile_approx(k, [i / steps for i in range(1, steps)], 10_000).alias(c)
                      for c, k in keys.items()]).first()
    curve = [hilbert_index([i >> 2 * BITS, i >> BITS & steps - 1, i & steps - 1], BITS) for i in range(1 << 3 * BITS)]
    cell = F.lit(0)
    for c, k in keys.items():
        # A cut that repeats counts each time, so few values still spread over the whole axis.
        step = sum((F.when(k > cut, 1).otherwise(0) for cut in cuts[c] or []), F.lit(0))
        cell = cell * steps + step
    return F.get(F.split(F.lit(",".join(map(str, curve))), ",").cast("array<int>"), cell)


def hilbert_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put each row of ``docs`` (doc_id, text, lang, source) into one of ``shards`` shards.

    The shards are equal runs of the curve's order, with ties in doc_id
    order: row counts differ by one at most.  ``slot`` counts from 0 within a
    shard.  A null text has no bytes and the CRC of an empty one; null
    metadata sorts first.  An empty table gives no rows.
    """
    meta = common.stored(docs.select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32")), "shard-meta")
    # Row numbers within each sorted range, then the rows of all earlier ranges on top.
    placed = common.stored(
        meta.withColumn("cell", _grid_cell(meta)).repartitionByRange("cell", "doc_id", "text_crc32")
        .sortWithinPartitions("cell", "doc_id", "text_crc32").withColumn("_place", F.monotonically_increasing_id())
        .select("doc_id", "size", "text_crc32", "cell", F.shiftright("_place", 33).alias("part"),
                F.col("_place").bitwiseAND((1 << 33) - 1).alias("row")), "shard-order")
    counts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
                           F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"))
    rank = F.col("before") + F.col("row")
    return (placed.join(F.broadcast(before), "part")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    F.expr(f"cast((before + row) * {shards} div total as int)").alias("shard"),
                    rank.alias("rank"), "total", "cell")
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("rank") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), F.col("cell").alias("curve_index")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every stored document."""
    return hilbert_shards(common.documents(spark, data_dir))
