"""Cleaning statistics stored per table version equal a fresh fit; a rewritten table gets a new key."""

import os

from pyspark.sql import functions as F

from cohortlens.operators import cleaning
from cohortlens.plans.common import RECORD_PARTITIONING, clean_output_dir, cleaning_stats
from cohortlens.sources import tables


def _fresh(spark, data_dir):
    raw = tables.card_months(spark, data_dir)
    return cleaning.fit_cleaning_stats(raw, cleaning.drop_repeated_rows(raw, RECORD_PARTITIONING))


def _medians(stats):
    return sorted(tuple(r) for r in stats.medians.collect())


def test_stored_statistics_equal_a_fresh_fit(spark, odd_dir, tmp_path):
    path = str(tmp_path / "stats")
    first = cleaning_stats(spark, odd_dir, path)
    assert os.path.isdir(path)
    again = cleaning_stats(spark, odd_dir, path)
    fresh = _fresh(spark, odd_dir)
    assert again.caps == first.caps == fresh.caps
    assert _medians(again) == _medians(first) == _medians(fresh)


def test_rewritten_table_gets_new_statistics(spark, sf_small, tmp_path):
    folder = str(tmp_path / "tables")
    source = tables.card_months(spark, sf_small)
    source.write.parquet(f"{folder}/card_months.parquet")
    before = clean_output_dir(spark, folder)
    stats_before = cleaning_stats(spark, folder)
    # Keep only the train rows: a different table version in the same place.
    source.where(F.col("split") == "train").write.mode("overwrite").parquet(f"{folder}/card_months.parquet")
    after = clean_output_dir(spark, folder)
    assert before != after
    stats_after = cleaning_stats(spark, folder)
    fresh = _fresh(spark, folder)
    assert stats_after.caps == fresh.caps and _medians(stats_after) == _medians(fresh)
    assert (stats_after.caps, _medians(stats_after)) != (stats_before.caps, _medians(stats_before))
