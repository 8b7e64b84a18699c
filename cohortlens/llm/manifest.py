"""A manifest of a dataset as a Merkle tree, built by time-forward processing.

Each row is a leaf.  The leaves of a language form a binary tree, and the
roots of these trees form one more.  Nodes are handled in the order of their
labels (level, then position): each sends its digest to its parent through a
priority queue, so a parent finds all it needs when its turn comes.  The same
nodes in reverse order then hand each child its sibling and what its parent
got, which gives every leaf its proof.

The queue is external: a tree is cut into blocks of 2^12 neighbouring
nodes, Spark's shuffle brings the messages of a block together, and a heap
orders them inside it.  The tops of all blocks are the nodes of the next
round, so a round covers twelve levels and no task holds more than a block.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from . import common

BLOCK_LEVELS = 12
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# One row in so many is changed to show that its proof then fails.
TAMPERED = 7
NODE = "tree string, position bigint, n_nodes bigint, digest string"


def _digest(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def rise(digests: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The top digest after ``levels`` levels, and each inner node's children in the order of labels."""
    if not levels:
        return digests[0], []
    queue, made = [(1, i >> 1, i & 1, d) for i, d in enumerate(digests)], []
    heapify(queue)
    while True:
        label, children = queue[0][:2], []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        made.append(children)
        level, at = label
        if level == levels:
            return _digest(children), made
        heappush(queue, (level + 1, at >> 1, at & 1, _digest(children)))


def proofs(digests: list[str], levels: int, above: list[str]) -> list[list[str]]:
    """The proof of each of the nodes whose common top has the proof ``above``.

    A step is ``<`` or ``>`` with the digest of the sibling to the left or
    right, or empty for a node without one.
    """
    _, made = rise(digests, levels)
    sent = [above]
    # A node's children stand in the order of their labels, so a level's proofs line up with the nodes below it.
    for level in range(levels):
        width = len(sent)
        nodes, made = made[len(made) - width:], made[:len(made) - width]
        below = []
        for children, proof in zip(nodes, sent):
            if len(children) == 1:
                below.append(["", *proof])
            else:
                below += [[f">{children[1]}", *proof], [f"<{children[0]}", *proof]]
        sent = below
    return sent


class Blocks:
    """The work on blocks of 2^``levels`` neighbouring nodes of a tree."""

    def __init__(self, levels: int):
        self.levels = levels

    def group(self, nodes: DataFrame) -> GroupedData:
        return nodes.withColumn("block", F.shiftright("position", self.levels)).groupBy("tree", "block")

    def _sorted(self, nodes: pa.Table) -> tuple[pa.Table, list[str], int]:
        """Nodes in order, their digests, and the levels they rise: to the root in a tree of one block, else all."""
        nodes = nodes.sort_by("position")
        return nodes, nodes.column("digest").to_pylist(), min(self.levels, (nodes.column("n_nodes")[0].as_py() - 1).bit_length())

    def tops(self, nodes: DataFrame) -> DataFrame:
        """Each block's top, as a node of the next round."""
        def top(block: pa.Table) -> pa.Table:
            block, digests, levels = self._sorted(block)
            return pa.table({"tree": block.column("tree")[:1], "position": pa.array([block.column("position")[0].as_py() >> self.levels], pa.int64()),
                             "n_nodes": pa.array([-(-block.column("n_nodes")[0].as_py() >> self.levels)], pa.int64()), "digest": [rise(digests, levels)[0]]})

        return self.group(nodes.select("tree", "position", "n_nodes", "digest")).applyInArrow(top, NODE)

    def add_proofs(self, nodes: DataFrame, tops: DataFrame) -> DataFrame:
        """``nodes`` with their ``proof``, from those of their blocks' tops (tree, position, proof)."""
        def prove(block: pa.Table, above: pa.Table) -> pa.Table:
            block, digests, levels = self._sorted(block)
            steps = proofs(digests, levels, above.column("proof")[0].as_py())
            return block.drop_columns(["block"]).append_column("proof", pa.array(steps, pa.list_(pa.string())))

        sent = tops.select("tree", F.col("position").alias("block"), "proof").groupBy("tree", "block")
        schema = StructType([*nodes.schema, StructField("proof", ArrayType(StringType()))])
        return self.group(nodes).cogroup(sent).applyInArrow(prove, schema)


def number_nodes(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` from 0 and the tree's ``n_nodes``.

    Rows are sorted over all partitions, so that a tree with most of the
    rows spreads over many; only each partition's count is summed up.
    """
    keys = [F.col("tree"), *order, F.monotonically_increasing_id()]
    named = rows.withColumns({f"_order_{i}": k for i, k in enumerate(keys)})
    by = [F.col(f"_order_{i}").asc_nulls_first() for i in range(len(keys))]
    placed = common.stored(named.repartitionByRange(*by).sortWithinPartitions(*by).select(*rows.columns, F.monotonically_increasing_id().alias("_place")), "manifest-order")
    part = F.shiftright("_place", 33)
    counts = placed.groupBy("tree", part.alias("_part")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("tree")
    starts = counts.select("tree", "_part", (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("n_nodes"))
    starts = common.small_side(common.stored(starts, "manifest-starts"))
    return (placed.withColumn("_part", part).join(starts, ["tree", "_part"])
            .withColumn("position", F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift"))


def _rounds(nodes: DataFrame, blocks: Blocks) -> list[DataFrame]:
    """Nodes of every round, each round the tops of the last one's blocks, down to one node a tree."""
    rounds = [nodes]
    while rounds[-1].where("n_nodes > 1").take(1):
        rounds.append(common.stored(blocks.tops(rounds[-1]), "manifest-tops"))
    return rounds


def _add_proofs(rounds: list[DataFrame], blocks: Blocks, above: DataFrame) -> DataFrame:
    """The first round's nodes with their ``proof``, from those of the tree roots (tree, proof)."""
    if len(rounds) == 1:  # each node is a root
        return rounds[0].join(common.small_side(above), "tree")
    sent = above.withColumn("position", F.lit(0).cast("bigint"))
    for nodes in reversed(rounds[:-1]):
        sent = blocks.add_proofs(nodes, sent)
    return sent


def leaf_digest(row: dict[str, Column]) -> Column:
    """SHA-256 over the fields of a row, each led by its length in bytes so that no two rows read alike."""
    parts = [F.coalesce(F.concat(F.octet_length(row[c].cast("string")).cast("string"), F.lit(":"), row[c].cast("string")), F.lit("-")) for c in FIELDS]
    return F.sha2(F.concat(*parts), 256)


def build_manifest(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs for ``rows`` of doc_id, lang and leaf; further columns stay.

    Adds (or replaces) subroot, the root of the row's language, root and
    proof, an array of steps from the leaf to the root.  Leaves are in order
    of doc_id, null first, equal ids by digest; a null language has a tree of
    its own, ahead of all others.  An empty table gives no rows.
    """
    blocks = Blocks(block_levels)
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = number_nodes(rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col("leaf").alias("digest")), [F.col("row.doc_id"), F.col("digest")])
    rounds = _rounds(common.stored(leaves, "manifest-leaves"), blocks)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    tops = _rounds(common.stored(number_nodes(subroots, [F.col("member")]), "manifest-subroots"), blocks)
    top = tops[-1].first()
    if top is None:
        return rounds[0].select(*kept, F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast("array<string>").alias("proof"))
    start = rows.sparkSession.createDataFrame([("", [])], "tree string, proof array<string>")
    members = common.stored(_add_proofs(tops, blocks, start).select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "proof"), "manifest-languages")
    proven = _add_proofs(rounds, blocks, members.select("tree", "proof"))
    return proven.join(common.small_side(members.select("tree", "subroot")), "tree").select(*kept, "subroot", F.lit(top["digest"]).alias("root"), "proof")


def proof_text(proof: Column) -> Column:
    """The siblings' digests in order, joined."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's if the row is unchanged."""
    def fold(digest: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)
    return F.aggregate(proof, leaf, fold)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries of all stored documents, each checked against a copy in which some rows were changed."""
    row = {c: F.col(c) for c in FIELDS}
    leaf = leaf_digest(row)
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(TAMPERED)) == 0
    seen = F.when(changed & F.col("n_chars").isNotNull(), leaf_digest(row | {"n_chars": F.col("n_chars") + 1})).otherwise(F.col("leaf"))
    rows = common.documents(spark, data_dir).withColumn("leaf", leaf).select("doc_id", "lang", "leaf", seen.alias("seen_leaf"))
    found = build_manifest(rows).withColumn("folded_root", folded_root(F.col("seen_leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
