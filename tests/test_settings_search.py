"""The boosted-tree settings search, against plain loops on small rows made up for the tests."""

import numpy as np
import pytest

from cohortlens.models import counts


def test_columns_are_counted_together():
    """Ten yes/no columns take one count, and every column's sums are those of counting it alone."""
    draw, widths = np.random.default_rng(2), [2] * 10 + [32, 32, 5000]
    codes, node, slopes = [draw.integers(0, w, 700) for w in widths], draw.integers(0, 5, 700), draw.normal(size=700)
    groups = counts.column_groups(widths)
    assert groups == [list(range(10)), [10, 11], [12]]
    found = counts.column_sums(counts.group_sums(codes, widths, groups, node, 4, [None, slopes]), widths, groups)
    used = node < 4
    for code, part in zip(codes, np.split(found, np.cumsum(widths)[:-1], 2)):
        want = np.zeros((2, 4, part.shape[2]))
        np.add.at(want, (0, node[used], code[used]), 1)
        np.add.at(want, (1, node[used], code[used]), slopes[used])
        assert np.allclose(part, want)
