"""Random forests and boosted trees over binned columns, grown by Spark tasks.

Training rows are kept as blocks of small codes: the level of each string
feature and the bin of each number.  Tasks count their blocks' labels per node
and bin, and the sums over all tasks decide the splits.  So each pass reads a few
bytes a row, however many trees there are.

* A forest grows all its trees at once, with one job for each level.  A row's
  weights in the trees' random samples are drawn anew from the block's number,
  never stored.
* Boosted trees depend on each other, so each level of a tree is a short job
  over rows that keep their log odds so far.
"""

from __future__ import annotations

import gc
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame, functions as F

from ..session import stored_table
from .counts import column_groups, column_sums, group_sums

BINS = 32
# Rows of one block, and the fewest rows worth a boosting task of their own.
BLOCK_ROWS, BOOSTED_TASK_ROWS = 16_384, 50_000
# Rows that boosted trees count in one go.
COUNTED_ROWS = 131_072
# Most blocks that a task reads in one pass of a forest.
TASK_BLOCKS = 64
# String columns are counted together while their levels have at most this many combinations.
COMBINED_LEVELS = 256
# Boosted trees after which the rows' log odds are renewed.
RENEW_TREES = 5
LEAST_GAIN = 1e-9
BLOCKS = "block bigint, n int, codes array<binary>, positive int"


@dataclass
class Layout:
    """How features follow from coded columns: ``levels[i]`` levels of string column i, then a number for each of ``edges``."""

    levels: list[int]
    edges: list[list[float]]

    def __post_init__(self):
        numbers = len(self.levels) + np.arange(len(self.edges))
        self.column = np.concatenate([np.repeat(np.arange(len(self.levels)), self.levels), numbers]).astype("int64")
        self.level = np.concatenate([*[np.arange(n) for n in self.levels], np.full(len(self.edges), -1)]).astype("int64")
        # The last code of a string column stands for unseen levels.
        self.widths = [n + 1 for n in self.levels] + [BINS] * len(self.edges)
        self.types = ["<u1" if w <= 256 else "<i4" for w in self.widths]
        self.groups, size = [], math.inf
        for i, width in enumerate(self.widths):
            if i < len(self.levels) and size * width <= COMBINED_LEVELS:
                self.groups[-1].append(i)
                size *= width
            else:
                self.groups.append([i])
                size = width
        self.group = [number for number, held in enumerate(self.groups) for _ in held]

    def codes(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        strings = len(self.levels)
        coded = columns[:strings] + [np.searchsorted(e, c) for e, c in zip(self.edges, columns[strings:])]
        return [c.astype(t) for c, t in zip(coded, self.types)]

    def values(self, codes: list[np.ndarray], feature: int, rows=slice(None)) -> np.ndarray:
        """The feature's bins: 0 or 1 for a level."""
        held, level = codes[self.column[feature]][rows], int(self.level[feature])
        return held if level < 0 else (held == level).view("u1")

    def labelled(self, codes: list[np.ndarray], positive: int) -> list[np.ndarray]:
        """A code for each group of columns that also tells the row's label; the first ``positive`` rows have label 1."""
        out = []
        for held in self.groups:
            code = np.zeros(len(codes[0]), "i8")
            for column in held:
                code = code * self.widths[column] + codes[column]
            code *= 2
            code[:positive] += 1
            out.append(code.astype("u2" if self.size(held) <= 1 << 15 else "i8"))
        return out

    def size(self, columns: list[int]) -> int:
        return math.prod(self.widths[c] for c in columns)

    def by_bin(self, feature: int, sums: np.ndarray) -> np.ndarray:
        """All rows and those with label 1 by the feature's bin, from the sums by its group's labelled codes."""
        column, level = int(self.column[feature]), int(self.level[feature])
        held = self.groups[self.group[column]]
        cube = sums.reshape(*[self.widths[c] for c in held], 2)
        labels = cube.sum(tuple(i for i, c in enumerate(held) if c != column))
        if level >= 0:
            labels = np.vstack([labels.sum(0) - labels[level], labels[level], np.zeros((BINS - 2, 2))])
        return np.array([labels.sum(1), labels[:, 1]])


@dataclass
class Tree:
    """Splits and values by position: the children of i are 2i+1 (bins up to ``cut``) and 2i+2.  Feature -1: no split."""

    feature: list[int]
    cut: list[int]
    gain: list[float]
    value: list[float]

    @classmethod
    def rooted(cls, depth: int) -> "Tree":
        inner = (1 << depth) - 1
        return cls([-1] * inner, [0] * inner, [0.0] * inner, [0.0] * (2 * inner + 1))

    @property
    def numNodes(self) -> int:
        return 1 + 2 * sum(f >= 0 for f in self.feature)

    def split(self, at: int, feature: int, cut: int, gain: float, left: float, right: float) -> None:
        self.feature[at], self.cut[at], self.gain[at] = feature, cut, gain
        self.value[2 * at + 1], self.value[2 * at + 2] = left, right

    def keep(self, at: int, value: float) -> None:
        """No split: all rows go on to the left."""
        self.value[2 * at + 1] = value

    def nodes(self, layout: Layout, codes: list[np.ndarray], depth: int) -> np.ndarray:
        """Each row's node of level ``depth``, from 0."""
        node = np.zeros(len(codes[0]), "u1")
        for level in range(depth):
            right = np.zeros(len(node), bool)
            for number in range(1 << level):
                at = (1 << level) - 1 + number
                if self.feature[at] >= 0:
                    right |= (node == number) & (layout.values(codes, self.feature[at]) > self.cut[at])
            node = (node << 1) | right
        return node

    def steps(self, layout: Layout, codes: list[np.ndarray]) -> np.ndarray:
        """Each row's value."""
        depth = len(self.value).bit_length() - 1
        return np.array(self.value[(1 << depth) - 1:])[self.nodes(layout, codes, depth)]


@dataclass
class TreeModel:
    """Fitted trees; a forest averages its trees' rates, boosted trees add up to log odds from ``start``."""

    layout: Layout
    trees: list[Tree]
    start: float | None = None

    @property
    def featureImportances(self) -> DenseVector:
        """Decrease in impurity per feature, the total scaled to 1.

        A forest's trees count equally; boosted trees count by their gains, as late ones have little left to explain.
        """
        total = np.zeros(len(self.layout.column))
        for tree in self.trees:
            if sum(tree.gain):
                held, whole = [i for i, f in enumerate(tree.feature) if f >= 0], sum(tree.gain) if self.start is None else 1
                np.add.at(total, [tree.feature[i] for i in held], np.array([tree.gain[i] for i in held]) / whole)
        return Vectors.dense(total / (total.sum() or 1))

    def rate(self, columns: list[str]) -> Column:
        """The probability of label 1 from the coded strings and the numbers."""
        layout, trees, start = self.layout, self.trees, self.start

        @F.pandas_udf("double")
        def score(*held: pd.Series) -> pd.Series:
            codes = layout.codes([c.to_numpy() for c in held])
            total = np.zeros(len(held[0]))
            for tree in trees:
                total += tree.steps(layout, codes)
            return pd.Series(total / len(trees) if start is None else 1 / (1 + np.exp(-start - total)))

        return score(*columns)

    def to_json(self) -> str:
        return json.dumps({"levels": self.layout.levels, "edges": self.layout.edges, "start": self.start, "trees": [t.__dict__ for t in self.trees]})

    @classmethod
    def from_json(cls, text: str) -> "TreeModel":
        held = json.loads(text)
        return cls(Layout(held["levels"], held["edges"]), [Tree(**t) for t in held["trees"]], held["start"])


def bin_edges(data: DataFrame, numbers: list[str]) -> list[list[float]]:
    """Upper ends of bins that hold about equally many rows; the smallest value has a bin of its own."""
    shares = [i / (BINS - 1) for i in range(BINS - 1)]
    return [sorted(set(found)) for found in data.approxQuantile(numbers, shares, 0.002)] if numbers else []


def row_blocks(data: DataFrame, columns: list[str], layout: Layout) -> DataFrame:
    """``data`` (columns and label) as a stored table of blocks, rows with label 1 first."""
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting, n = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pd.DataFrame:
            rows = pd.concat(waiting)
            label = rows["label"].to_numpy() > 0
            order = np.argsort(~label, kind="stable")
            codes = [c[order].tobytes() for c in layout.codes([rows[c].to_numpy() for c in columns])]
            return pd.DataFrame({"block": [number], "n": [len(rows)], "codes": [codes], "positive": [int(label.sum())]})

        for batch in batches:
            waiting.append(batch)
            n += len(batch)
            if n >= BLOCK_ROWS:
                yield block()
                number, waiting, n = number + 1, [], 0
        if n:
            yield block()

    return stored_table(data.select(*columns, "label").mapInPandas(code, BLOCKS), "training_blocks")


def _dealt(blocks: DataFrame, layout: Layout, tasks: int) -> RDD:
    """Blocks as (number, rows with label 1, codes, rows), equally many for each task, kept for many passes."""
    decoded = blocks.rdd.map(lambda b: (b.block, b.positive, [np.frombuffer(c, t) for c, t in zip(b.codes, layout.types)], b.n))
    return (decoded.zipWithIndex().map(lambda held: (held[1], held[0])).partitionBy(tasks, lambda place: place).values()
            .persist(StorageLevel.MEMORY_AND_DISK))


# A row is drawn into a sample as large as the table k times (Poisson with mean 1) if its random 16-bit number reaches k of these.
_DRAWN_FROM = [math.ceil((1 << 16) * sum(math.exp(-1) / math.factorial(j) for j in range(k)) - 0.5) for k in range(1, 9)]


def _times_drawn(seed: int, tree: int, block: int, n: int) -> np.ndarray:
    """How often the tree's sample holds each of a block's rows."""
    number = np.random.PCG64([seed, tree, block]).random_raw(-(-n // 4)).astype("<u8").view("<u2")[:n]
    times = np.zeros(n, "u1")
    for least in _DRAWN_FROM:
        times += number >= least
    return times


def _tried(seed: int, tree: int, level: int, features: int) -> np.ndarray:
    """The features that each node of a level may split on: the square root of their number, at random."""
    draw = np.random.default_rng([seed, tree, level])
    return np.array([draw.choice(features, math.ceil(math.sqrt(features)), replace=False) for _ in range(1 << level)])


def _tree_sums(layout: Layout, blocks: list[tuple], tree: Tree, level: int, tried: np.ndarray, seed: int, number: int) -> np.ndarray:
    """The sampled rows, and those with label 1, by node of the level, tried feature and bin.

    Columns are counted once for each node, however many of their levels it tries.
    """
    sums = [{layout.group[layout.column[f]]: 0 for f in features} for features in tried]
    for block, codes, labelled, n in blocks:
        times = _times_drawn(seed, number, block, n)
        node = np.where(times, tree.nodes(layout, codes, level), np.uint8(255))
        for at, held in enumerate(sums):
            rows = np.flatnonzero(node == at)
            weights = times[rows].astype("f8")
            for group in held:
                held[group] = held[group] + np.bincount(labelled[group][rows], weights, 2 * layout.size(layout.groups[group]))
    return np.array([[layout.by_bin(f, held[layout.group[layout.column[f]]]) for f in features] for features, held in zip(tried, sums)])


def _best_splits(sums: np.ndarray, min_leaf: int) -> list[tuple]:
    """By node: place of the feature, cut, gain, rate on the left, on the right and in the node; place -1 without a split."""
    left_n, left = sums[:, :, 0].cumsum(2), sums[:, :, 1].cumsum(2)
    n, ones = left_n[:, :, -1:], left[:, :, -1:]
    allowed = (left_n >= min_leaf) & (n - left_n >= min_leaf)
    gain = np.where(allowed, left ** 2 / np.maximum(left_n, 1) + (ones - left) ** 2 / np.maximum(n - left_n, 1) - ones ** 2 / np.maximum(n, 1), 0)
    found = []
    for i, best in enumerate(gain.reshape(len(gain), -1).argmax(1)):
        place, cut = divmod(int(best), BINS)
        here, here_left, all_n, all_ones = left_n[i, place, cut], left[i, place, cut], n[i, place, 0], ones[i, place, 0]
        rate = float(all_ones / max(all_n, 1))
        if gain[i, place, cut] > LEAST_GAIN:
            found.append((place, cut, float(gain[i, place, cut]), float(here_left / here), float((all_ones - here_left) / (all_n - here)), rate))
        else:
            found.append((-1, 0, 0.0, rate, rate, rate))
    return found


def fit_forest(blocks: DataFrame, layout: Layout, trees: int, depth: int, min_leaf: int, seed: int) -> TreeModel:
    """Trees on random samples of all rows, each as large as the table; nodes split where the label's variance falls most."""
    features = len(layout.column)
    grown = [Tree.rooted(depth) for _ in range(trees)]
    slots = blocks.sparkSession.sparkContext.defaultParallelism
    rows = _dealt(blocks, layout, slots * math.ceil(blocks.count() / slots / TASK_BLOCKS))
    try:
        for level in range(depth):
            tried = [_tried(seed, t, level, features) for t in range(trees)]

            def count(part: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
                held = [(block, codes, layout.labelled(codes, positive), n) for block, positive, codes, n in part]
                if held:
                    for t, tree in enumerate(grown):
                        yield t, _tree_sums(layout, held, tree, level, tried[t], seed, t)

            found = rows.mapPartitions(count).reduceByKey(np.add, min(slots, trees)).mapValues(lambda sums: _best_splits(sums, min_leaf))
            for t, splits in found.collect():
                for number, (place, cut, gain, left, right, rate) in enumerate(splits):
                    at = (1 << level) - 1 + number
                    if place >= 0:
                        grown[t].split(at, int(tried[t][number][place]), cut, gain, left, right)
                    else:
                        grown[t].keep(at, rate)
    finally:
        rows.unpersist()
    return TreeModel(layout, grown)


def _right_sums(layout: Layout, sums: np.ndarray) -> np.ndarray:
    """What lies right of every split: the rows of a level, or the bins above a cut (none for unseen levels)."""
    out, start = np.zeros(sums.shape), 0
    for i, width in enumerate(layout.widths):
        part = sums[..., start:start + width]
        if i < len(layout.levels):
            out[..., start:start + width - 1] = part[..., :-1]
        else:
            out[..., start:start + width] = part.sum(-1, keepdims=True) - part.cumsum(-1)
        start += width
    return out


def _slope_sums(layout: Layout, blocks: Iterator[tuple], nodes: int) -> np.ndarray:
    """The number of rows, their slopes and the slopes' curvature by node and code, all columns side by side.

    ``blocks`` hold codes, slopes and nodes of some rows.  Several blocks are counted in one go.
    """
    groups, totals, waiting, n = column_groups(layout.widths), None, [], 0

    def count() -> list[np.ndarray]:
        codes = [np.concatenate(held) for held in zip(*[b[0] for b in waiting])]
        slopes, node = np.concatenate([b[1] for b in waiting]), np.concatenate([b[2] for b in waiting])
        p = np.abs(slopes)
        return group_sums(codes, layout.widths, groups, node, nodes, [None, slopes, p * (1 - p)])

    for block in blocks:
        waiting.append(block)
        n += len(block[1])
        if n >= COUNTED_ROWS:
            found = count()
            totals, waiting, n = found if totals is None else [t + f for t, f in zip(totals, found)], [], 0
    if waiting:
        found = count()
        totals = found if totals is None else [t + f for t, f in zip(totals, found)]
    return 0 if totals is None else column_sums(totals, layout.widths, groups)


def _smaller_sides(sides: list[tuple[float, float]]) -> np.ndarray:
    """By node of the next level: the number of its parent if it has fewer rows than its sibling, else -1."""
    counted = np.full(2 * len(sides), -1, "i2")
    for parent, (left, right) in enumerate(sides):
        counted[2 * parent + (right < left)] = parent
    return counted


def _both_sides(above: np.ndarray, found: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """A level's sums from those of the level above and of the counted nodes."""
    out = np.empty((above.shape[0], 2 * above.shape[1], above.shape[2]))
    nodes = np.flatnonzero(counted >= 0)
    out[:, nodes], out[:, nodes ^ 1] = found, above - found
    return out


def fit_boosted(blocks: DataFrame, layout: Layout, setting: dict, seed: int) -> TreeModel:
    """Boosted trees on all rows; ``setting`` holds rounds, depth, step, subsample and min_leaf.

    Each level of a tree is a job that returns sums only.  Below the first level it
    counts the smaller side of each split; the other side is what remains of the
    node above.  A tree's sample is kept with its slopes for all levels, and blocks
    keep the log odds of their rows, renewed after every ``RENEW_TREES`` trees.
    """
    depth, min_leaf, subsample = int(setting["depth"]), int(setting["min_leaf"]), setting["subsample"]
    n, ones = blocks.agg(F.sum("n"), F.sum("positive")).first()
    rate = min(max(ones / n, 1e-6), 1 - 1e-6)
    start = math.log(rate / (1 - rate))
    tasks = max(1, min(blocks.sparkSession.sparkContext.defaultParallelism, n // BOOSTED_TASK_ROWS))
    blocks_dealt = _dealt(blocks, layout, tasks)
    rows = blocks_dealt.map(lambda b: (*b[:3], np.full(b[3], start))).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    starts, trees, recent, older = np.cumsum([0, *layout.widths]), [], [], None

    def margins(block: tuple, grown: list[Tree]) -> np.ndarray:
        return sum((tree.steps(layout, block[2]) for tree in grown), block[3])

    def sample(number: int, grown: list[Tree]):
        """The codes and slopes of a tree's rows in a block."""
        def draw(block: tuple) -> tuple:
            odds = margins(block, grown)
            slopes = (np.arange(len(odds)) < block[1]) - 1 / (1 + np.exp(-odds))
            if subsample >= 1:
                return block[2], slopes
            used = np.flatnonzero(np.random.default_rng([seed, number, block[0]]).random(len(odds), "f4") < subsample)
            return [c[used] for c in block[2]], slopes[used]
        return draw

    def level_sums(tree: Tree, level: int, counted: np.ndarray):
        """Sums for the nodes of a level that ``counted`` gives a place; the others have place -1."""
        def chosen(part: Iterator[tuple]) -> Iterator[tuple]:
            for codes, slopes in part:
                place = counted[tree.nodes(layout, codes, level)]
                if level:
                    held = np.flatnonzero(place >= 0)
                    codes, slopes, place = [c[held] for c in codes], slopes[held], place[held]
                yield codes, slopes, place

        def count(part: Iterator[tuple]) -> Iterator[np.ndarray]:
            # Spark's workers collect garbage after each task; what they imported needn't be searched every time.
            gc.freeze()
            yield _slope_sums(layout, chosen(part), int(counted.max()) + 1)
        return count

    for number in range(int(setting["rounds"])):
        tree, sums = Tree.rooted(depth), None
        drawn = rows.map(sample(number, recent)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        for level in range(depth):
            counted = np.zeros(1, "i2") if level == 0 else _smaller_sides(sides)
            found = sum(drawn.mapPartitions(level_sums(tree, level, counted)).collect())
            if older is not None:
                older.unpersist()
                older = None
            sums = found if level == 0 else _both_sides(sums, found, counted)
            whole, right = sums[:, :, :starts[1]].sum(2, keepdims=True), _right_sums(layout, sums)
            left = whole - right
            allowed = (left[0] >= min_leaf) & (right[0] >= min_leaf)
            gain = np.where(allowed, left[1] ** 2 / np.maximum(left[0], 1) + right[1] ** 2 / np.maximum(right[0], 1) - whole[1] ** 2 / np.maximum(whole[0], 1), 0)
            sides = []

            def step(held: np.ndarray) -> float:
                return float(setting["step"] * held[1] / max(held[2], 1e-12))

            for i, best in enumerate(gain.argmax(1)):
                at = (1 << level) - 1 + i
                if gain[i, best] > LEAST_GAIN:
                    column = int(np.searchsorted(starts, best, "right")) - 1
                    code = int(best - starts[column])
                    is_level = column < len(layout.levels)
                    feature = int(np.flatnonzero((layout.column == column) & (layout.level == (code if is_level else -1)))[0])
                    tree.split(at, feature, 0 if is_level else code, float(gain[i, best]), step(left[:, i, best]), step(right[:, i, best]))
                    sides.append((left[0, i, best], right[0, i, best]))
                else:
                    tree.keep(at, step(whole[:, i, 0]))
                    sides.append((whole[0, i, 0], 0))
        drawn.unpersist()
        trees.append(tree)
        recent = [*recent, tree]
        if len(recent) == RENEW_TREES:
            older, rows = rows, rows.map(lambda b, grown=recent: (*b[:3], margins(b, grown))).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            recent = []
    for held in (blocks_dealt, rows, older):
        if held is not None:
            held.unpersist()
    return TreeModel(layout, trees, start)
