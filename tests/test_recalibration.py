"""Recalibrated scores and the scorer comparison, against all pairs and all ranges of small rows made up for the tests."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.operators import recalibration
from cohortlens.plans import partner_scores


def isotonic(points):
    """Best non-decreasing fit: the largest, over starts, of the smallest mean over ends."""
    xs = sorted({x for x, _ in points})
    held = [[y for x, y in points if x == at] for at in xs]
    mean = lambda a, b: statistics.fmean(sum(held[a:b + 1], []))
    return xs, [max(min(mean(a, b) for b in range(i, len(xs))) for a in range(i + 1)) for i in range(len(xs))]


def test_recalibration_is_the_isotonic_fit(spark):
    draw = random.Random(11)
    train, rows = [], []
    for scorer, step in (("a", 40), ("b", 7), ("falling", 20)):
        for _ in range(300):
            p = draw.randint(0, step) / step * 0.6 + 0.1
            train.append((scorer, p, int(draw.random() < (1 - p if scorer == "falling" else p))))
        rows += [(scorer, x / 50) for x in range(51)] + [(scorer, train[-1][1])] * 3
    train += [("a", None, 1), ("a", float("nan"), 1), ("a", 0.3, None)]
    rows += [("unseen", 0.5)]
    found = recalibration.recalibrate(spark.createDataFrame(train, "model_name string, p_hat double, default_next int"),
                                      spark.createDataFrame(rows, "model_name string, p_hat double"), "model_name").collect()
    assert len(found) == len(rows)
    for scorer in ("a", "b", "falling"):
        known = [(x, y) for s, x, y in train if s == scorer and x is not None and x == x and y is not None]
        xs, fit = isotonic(known)
        values = sorted((r.p_hat, r.p_calibrated) for r in found if r.model_name == scorer)
        assert np.allclose([v for _, v in values], np.interp([p for p, _ in values], xs, fit))
        assert all(a[1] <= b[1] for a, b in zip(values, values[1:]))
    assert [r.p_calibrated for r in found if r.model_name == "unseen"] == [None]


def compare_pairs(rows):
    """Both AUCs and the standard error from every pair of a positive and a negative row."""
    positive, negative = [r for r in rows if r[2] == 1], [r for r in rows if r[2] == 0]
    beats = lambda a, b: (a > b) + 0.5 * (a == b)
    if not positive or not negative:
        return (len(positive), len(negative), None, None, None, None)
    v = [[statistics.fmean(beats(p[k], n[k]) for n in negative) for p in positive] for k in (0, 1)]
    u = [[statistics.fmean(beats(p[k], n[k]) for p in positive) for n in negative] for k in (0, 1)]
    error = None
    if len(positive) > 1 and len(negative) > 1:
        spread = lambda x: statistics.variance([a - b for a, b in zip(*x)])
        error = math.sqrt(spread(v) / len(positive) + spread(u) / len(negative))
    a, b = map(statistics.fmean, v)
    return (len(positive), len(negative), a, b, a - b, error)


def test_scorer_difference_equals_all_pairs(spark):
    draw = random.Random(5)
    rows = [(g, draw.randint(0, 9) / 10, draw.randint(0, 9) / 10, draw.randint(0, 1)) for g, n in (("x", 80), ("y", 15), ("z ", 30)) for _ in range(n)]
    rows += [("one", 0.1, 0.2, 1), ("two", 0.1, 0.2, 1), ("two", 0.1, 0.2, 0), ("x", None, 0.5, 1)]
    found = recalibration.auc_difference(spark.createDataFrame(rows, "g string, a double, b double, default_next int"), "g", "a", "b").collect()
    groups = defaultdict(list)
    for g, a, b, y in rows:
        if a is not None:
            groups[g].append((a, b, y))
    assert {r.g for r in found} == set(groups)
    for r in found:
        assert tuple(r)[1:] == pytest.approx(compare_pairs(groups[r.g]))


def test_stored_scores(spark, sf_small):
    scores = partner_scores.recalibrated_scores(spark, sf_small).collect()
    assert scores and all(0 <= r.p_calibrated <= 1 for r in scores)
    assert all(abs(r.auc_diff) <= 1 for r in partner_scores.scorer_difference_test(spark, sf_small).collect() if r.auc_diff is not None)
