"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 32 bytes decides where a chunk ends, so an
insertion moves the chunks after it without changing them.  Cuts are rarer
before the normal chunk size and likelier after it, which keeps sizes close
together.  The fingerprint is the set of chunk digests with chunk lengths;
two texts are compared by the length of the chunks they share.
"""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import common

MIN_BYTES, NORMAL_BYTES, MAX_BYTES = 16, 48, 192
# A cut needs six zero bits before the normal size and four after it; high bits depend on the most bytes.
RARE_CUT, LIKELY_CUT = np.uint32(0xFC000000), np.uint32(0xF0000000)
GEAR = np.array([random.Random(f"gear {i}").getrandbits(32) for i in range(256)], dtype=np.uint32)
LOWEST = -(1 << 63)


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the chunks of ``data``."""
    hashes = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for span in (1, 2, 4, 8, 16):
        longer = hashes.copy()
        longer[span:] += hashes[:-span] << np.uint32(span)
        hashes = longer
    rare = (np.flatnonzero(hashes & RARE_CUT == 0) + 1).tolist()
    likely = (np.flatnonzero(hashes & LIKELY_CUT == 0) + 1).tolist()
    ends, start, size = [], 0, len(data)
    while size - start > MIN_BYTES:
        normal, end = start + NORMAL_BYTES, min(start + MAX_BYTES, size)
        i = bisect_left(rare, start + MIN_BYTES)
        if i < len(rare) and rare[i] < normal:
            end = min(rare[i], size)
        else:
            i = bisect_left(likely, normal)
            if i < len(likely):
                end = min(likely[i], end)
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


def chunk_lengths(text: str) -> dict[int, int]:
    """Length in bytes of each distinct chunk of a text, by its digest."""
    data, start, chunks = text.encode(), 0, {}
    for end in chunk_ends(data):
        chunks[zlib.crc32(data[start:end])] = end - start
        start = end
    return chunks


def containment(chunks: dict[int, int], other: dict[int, int]) -> float:
    """Share of a text's chunk bytes that another text also has; 1 if both are empty."""
    if not chunks:
        return float(not other)
    return sum(n for digest, n in chunks.items() if digest in other) / sum(chunks.values())


def encoded(chunks: dict[int, int]) -> str:
    """The fingerprint as text: five bytes a chunk (digest, length) in digest order, in base 64."""
    return base64.b64encode(b"".join((d << 8 | n).to_bytes(5) for d, n in sorted(chunks.items()))).decode()


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come in order, each block with a copy of the row that follows it, marked ``extra``."""
    before = None
    for batch in batches:
        rows = []
        for doc_id, text, extra in zip(batch["doc_id"], batch["text"], batch["extra"]):
            chunks = chunk_lengths(text)
            if before is not None:
                last_id, last, last_chunks = before
                half = len(last) // 2
                edited = last[:len(last) - half] + text[:half]
                edited_chunks = chunk_lengths(edited)
                rows.append((last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(), encoded(last_chunks),
                             encoded(edited_chunks), containment(last_chunks, edited_chunks), containment(last_chunks, chunks)))
            before = None if extra else (doc_id, text, chunks)
        out = pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        yield out.astype({"doc_id": "Int64"})


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each row of ``docs`` (doc_id, text), its edited text and its likeness to the next row.

    Rows are taken in ascending doc_id order, equal ids by text; the last is
    followed by the first.  The edited text has its last half replaced by the
    start of the next row's text.  Null texts count as empty and null ids
    come first.  Order is cut into blocks, each sent to one task with a copy
    of the next block's first row.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(LOWEST)).alias("place"))
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.min("place").alias("first"), F.percentile_approx("place", [i / blocks for i in range(1, blocks)], 10 * blocks).alias("cuts")).first()
    starts = sorted({cuts["first"], *(cuts["cuts"] or [])} - {None})

    @F.pandas_udf("int")
    def block_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(starts), place, side="right") - 1)

    own = F.struct(F.col("block"), F.lit(0).alias("extra"))
    earlier = F.struct(F.pmod(F.col("block") - 1, F.lit(max(1, len(starts)))).alias("block"), F.lit(1).alias("extra"))
    return (rows.withColumn("block", block_of("place"))
            .withColumn("to", F.explode(F.when(F.col("place").isin(starts), F.array(own, earlier)).otherwise(F.array(own))))
            .select("doc_id", "text", "place", "to.block", "to.extra")
            .repartition("block").sortWithinPartitions("block", "extra", "place", "text")
            .select("doc_id", "text", "extra")
            .mapInPandas(_compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every stored document, with likeness to its edit and to the next document."""
    return compare_with_next(common.documents(spark, data_dir))
