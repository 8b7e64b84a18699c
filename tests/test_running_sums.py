"""Bucketed running sums and exact quantiles against a brute-force pass in Python.

The rows are made up for the test: NULL groups, NULL and NaN values, zeros,
negative values, values far apart and values closer than one bucket.
"""

import math
import random

import pytest

from cohortlens.operators.quantiles import exact_quantiles, running_sums


def _values(rng):
    spread = [0.0, -0.0, 1e-300, -1e-300, 1e300, -1e300, 0.5, 0.5 + 1e-12, 0.5 + 2e-12, 3.0, -3.0,
              float("nan"), None]
    return spread + [rng.uniform(-50, 50) for _ in range(60)] + [round(rng.random(), 3) for _ in range(60)]


def _sort_key(v, descending):
    # Spark's order: NULL first ascending (last descending), NaN above everything.
    if v is None:
        return (0, 0.0)
    if math.isnan(v):
        return (2, 0.0)
    return (1, v)


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_match_brute_force(spark, descending):
    rng = random.Random(7)
    rows = []
    for group in ("a", "b", None):
        seen = set()
        for v in _values(rng):
            key = "null" if v is None else ("nan" if math.isnan(v) else v + 0.0)
            if key in seen:
                continue
            seen.add(key)
            rows.append((group, v, rng.randint(0, 5)))
    df = spark.createDataFrame(rows, "g string, v double, c long")
    got = {(r.g, "null" if r.v is None else ("nan" if math.isnan(r.v) else r.v)): (r._cum_c, r._total_c)
           for r in running_sums(df, ["g"], "v", ["c"], descending=descending).collect()}
    assert len(got) == len(rows)
    for group in ("a", "b", None):
        mine = [r for r in rows if r[0] == group]
        mine.sort(key=lambda r: _sort_key(r[1], False), reverse=descending)
        if descending:
            # NULL stays last when descending.
            mine = [r for r in mine if r[1] is not None] + [r for r in mine if r[1] is None]
        total = sum(r[2] for r in mine)
        cum = 0
        for _, v, c in mine:
            cum += c
            key = (group, "null" if v is None else ("nan" if math.isnan(v) else v + 0.0))
            assert got[key] == (cum, total), key


def _brute_quantile(values, q):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    h = q * (len(xs) - 1)
    lo, hi = xs[math.floor(h)], xs[math.ceil(h)]
    return lo + (h - math.floor(h)) * (hi - lo)


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for group in ("a", "b", "c"):
        vals = _values(rng) + [0.5] * 40 + [rng.uniform(0.5, 0.5 + 1e-9) for _ in range(30)]
        rows += [(group, v) for v in vals]
    rows += [("empty", None), ("empty", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p995": 0.995, "p10": 0.1}).collect()}
    for group in ("a", "b", "c", "empty"):
        values = [v for g, v in rows if g == group]
        for name, q in (("p50", 0.5), ("p995", 0.995), ("p10", 0.1)):
            want = _brute_quantile(values, q)
            have = getattr(got[group], name)
            if want is None:
                assert have is None
            else:
                assert math.isclose(have, want, rel_tol=1e-12, abs_tol=1e-300), (group, name, have, want)
