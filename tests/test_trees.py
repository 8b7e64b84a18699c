"""Forests and boosted trees from blocks of codes, on small rows made up for the tests."""

import numpy as np
import pytest

from cohortlens.models import trees


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(5)
    kind, x = draw.integers(0, 4, 6000), draw.normal(size=(6000, 2))
    label = draw.random(6000) < np.where((kind == 2) | (x[:, 0] > 1), 0.6, 0.1)
    rows = [(int(k), float(a), float(b), int(y)) for k, (a, b), y in zip(kind, x, label)]
    data = spark.createDataFrame(rows, "kind int, a double, b double, label int").repartition(3)
    layout = trees.Layout([3], trees.bin_edges(data, ["a", "b"]))   # kind 3 is an unseen level
    return data, layout, trees.row_blocks(data, ["kind", "a", "b"], layout)


def _rates(data, model):
    return data.select("kind", "a", "label", model.rate(["kind", "a", "b"]).alias("p")).toPandas()


def test_models_find_what_decides_the_label(table):
    data, layout, blocks = table
    setting = {"rounds": 25, "depth": 2, "step": 0.3, "subsample": 0.8, "min_leaf": 20}
    for model in (trees.fit_forest(blocks, layout, 40, 3, 50, 1), trees.fit_boosted(blocks, layout, setting, 1)):
        found = _rates(data, model)
        high = (found["kind"] == 2) | (found["a"] > 1.1)
        assert found["p"][high].mean() > 0.4 > 0.2 > found["p"][~high].mean()
        assert found["p"].mean() == pytest.approx(found["label"].mean(), abs=0.02)
        weights = model.featureImportances.toArray()
        assert weights.sum() == pytest.approx(1) and weights[4] < weights[2:4].min()
        again = trees.TreeModel.from_json(model.to_json())
        assert _rates(data, again)["p"].tolist() == found["p"].tolist()


def test_splits_and_values_of_one_boosted_tree(table):
    """Every leaf's step is that of its rows, and no leaf has too few of them."""
    data, layout, blocks = table
    model = trees.fit_boosted(blocks, layout, {"rounds": 1, "depth": 3, "step": 1.0, "subsample": 1.0, "min_leaf": 100}, 1)
    found, rate = _rates(data, model), data.toPandas()["label"].mean()
    leaves = found.groupby(found["p"].round(12))["label"].agg(["mean", "size"])
    assert len(leaves) > 3 and leaves["size"].min() >= 100
    steps = np.log(leaves.index / (1 - leaves.index)) - np.log(rate / (1 - rate))
    assert np.allclose(steps, (leaves["mean"] - rate) / (rate * (1 - rate)))


def test_forest_keeps_no_weights_per_row(table):
    """A block's draws come from its number, so rows stay a few bytes however many trees there are."""
    _, layout, blocks = table
    held = trees._dealt(blocks, layout, 2)
    assert all(sum(c.nbytes for c in codes) == 3 * n for _, _, codes, n in held.collect())
    assert trees.fit_forest(blocks, layout, 5, 2, 50, 9).to_json() == trees.fit_forest(blocks, layout, 5, 2, 50, 9).to_json()


def test_forest_counts_each_column_once_for_all_its_levels():
    """Columns with few levels share a pass, and the sums are those of counting the rows one by one."""
    draw, n, positive = np.random.default_rng(8), 3000, 700
    layout = trees.Layout([3, 4, 300], [[0.0, 1.0]])
    assert layout.groups == [[0, 1], [2], [3]]
    codes = layout.codes([draw.integers(0, 4, n), draw.integers(0, 5, n), draw.integers(0, 301, n), draw.normal(size=n)])
    tree = trees.Tree.rooted(2)
    tree.split(0, 1, 0, 1.0, 0.1, 0.2)
    tried = np.array([[0, 2, 4, 307], [5, 6, 100, 307]])
    sums = trees._tree_sums(layout, [(7, codes, layout.labelled(codes, positive), n)], tree, 1, tried, 3, 0)
    times, expected = trees._times_drawn(3, 0, 7, n), np.zeros(sums.shape)
    for row in range(n):
        node = int(codes[0][row] == 1)
        for i, feature in enumerate(tried[node]):
            held = codes[layout.column[feature]][row]
            at = held if layout.level[feature] < 0 else int(held == layout.level[feature])
            expected[node, i, :, at] += times[row], times[row] * (row < positive)
    assert times.mean() == pytest.approx(1, abs=0.1) and (sums == expected).all()


def test_boosted_trees_count_the_smaller_side_of_each_split():
    """What is left of the node above is the larger side, as if all rows had been counted."""
    draw, n = np.random.default_rng(4), 2000
    layout = trees.Layout([3, 4], [[0.0, 1.0]])
    codes = layout.codes([draw.integers(0, 4, n), draw.integers(0, 5, n), draw.normal(size=n)])
    slopes, above = draw.normal(size=n) / 10, draw.integers(0, 2, n)
    node = 2 * above + (codes[2] > 1)
    sizes = np.bincount(node, minlength=4)
    counted = trees._smaller_sides([tuple(sizes[:2]), tuple(sizes[2:])])
    held = counted[node] >= 0
    assert 0 < held.sum() < n / 2
    found = trees._slope_sums(layout, iter([([c[held] for c in codes], slopes[held], counted[node][held])]), 2)
    both = trees._both_sides(trees._slope_sums(layout, iter([(codes, slopes, above)]), 2), found, counted)
    assert np.allclose(both, trees._slope_sums(layout, iter([(codes, slopes, node)]), 4))
