"""Keyed merges into stored tables."""

import itertools

import pytest

from cohortlens.operators.upsert import merge_batch, read_merged

KEY, ORDER = ["user", "month"], ["loaded", "id"]
SCHEMA = "user long, month int, loaded int, id long, note string"
# Repeated rows, ties in load time, a null user and a null load time.
BATCHES = [
    [(1, 1, 10, 1, "a"), (1, 1, 10, 2, "b"), (None, 1, 5, 3, None), (2, 2, None, 4, "d")],
    [(1, 1, 9, 5, "e"), (None, 1, 6, 6, "f"), (2, 2, 1, 7, "g"), (2, 2, 1, 7, "g")],
    [(1, 2, 1, 8, "h"), (1, 1, 10, 1, "a")],
]


def _winners(lowest):
    def rank(row):
        return (row[2] is not None, row[2] or 0, row[3])
    best = {}
    for row in itertools.chain(*BATCHES):
        old = best.get(row[:2])
        if old is None or (rank(row) < rank(old) if lowest else rank(row) > rank(old)):
            best[row[:2]] = row
    return sorted(best.values(), key=repr)


@pytest.mark.parametrize("lowest", [False, True])
@pytest.mark.parametrize("partition_col", [None, "month"])
def test_any_order_of_batches_gives_the_winners(spark, tmp_path, lowest, partition_col):
    for n, order in enumerate([(0, 1, 2), (2, 1, 0, 1)]):
        path = str(tmp_path / f"table{n}")
        for i in order:
            merge_batch(spark, path, spark.createDataFrame(BATCHES[i], SCHEMA), KEY, ORDER, lowest, partition_col)
        merged = read_merged(spark, path, ["user", "month", "loaded", "id", "note"], KEY, ORDER, lowest)
        assert sorted(map(tuple, merged.collect()), key=repr) == _winners(lowest)


def test_a_merge_leaves_stored_files_alone(spark, tmp_path):
    """A reader that opened the table before a merge can finish; a repeated merge stores no row."""
    path = str(tmp_path / "table")
    first, second = (spark.createDataFrame(b, SCHEMA) for b in BATCHES[:2])
    merge_batch(spark, path, first, KEY, ORDER)
    before = read_merged(spark, path, first.columns, KEY, ORDER)
    files = set((tmp_path / "table").glob("*.parquet"))
    merge_batch(spark, path, second, KEY, ORDER)
    assert files <= set((tmp_path / "table").glob("*.parquet"))
    assert {r.note for r in before.collect()} == {"b", None, "d"}
    n_rows = spark.read.parquet(path).count()
    merge_batch(spark, path, second, KEY, ORDER)
    assert spark.read.parquet(path).count() == n_rows
