"""Streaming jobs: stopped halfway and restarted, results equal one batch pass."""

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import models, streams
from cohortlens.sources import tables
from cohortlens.streaming import jobs

from .compare import assert_same_rows
from cohortlens.plans.reference_sql import reference_sql


def _land_in_slices(df, order_col, landing, n=4):
    ordered = [r[0] for r in df.select(order_col).orderBy(order_col).collect()]
    cuts = [ordered[len(ordered) * i // n] for i in range(1, n)]
    parts, lo = [], None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(order_col) < F.lit(hi))
        parts.append(df.where(cond))
        lo = hi
    return parts


def _append(parts, landing):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("job", ["account_stream_ingest", "streaming_cohort_profit", "late_record_quarantine"])
def test_account_streams_survive_restart(spark, sf_small, tmp_path, job):
    raw = tables.card_months(spark, sf_small)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = _land_in_slices(raw, "ingest_ts", landing)
    fn = getattr(streams, job)
    _append(parts[:2], landing)
    fn(spark, landing, out, raw.schema)
    _append(parts[2:] + parts[:1], landing)   # the first slice is delivered again
    result = fn(spark, landing, out, raw.schema)
    assert_same_rows(result, sf_small, reference_sql(job))


def test_ingest_counts_dropped_repeats(spark, sf_small, tmp_path):
    raw = tables.card_months(spark, sf_small)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _append([raw, raw.limit(10)], landing)
    streams.account_stream_ingest(spark, landing, out, raw.schema)
    counts = spark.read.parquet(f"{out}/dropped_repeats").agg(F.sum("n_dropped")).first()[0]
    assert counts == raw.count() + 10 - raw.select("record_id").distinct().count()


def test_score_monitor_replaces_rescored(spark, sf_small, tmp_path):
    scores = tables.partner_scores(spark, sf_small)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = _land_in_slices(scores, "scored_at", landing)
    _append(parts[:2], landing)
    streams.streaming_score_monitor(spark, landing, sf_small, out, scores.schema)
    _append(parts[2:], landing)
    result = streams.streaming_score_monitor(spark, landing, sf_small, out, scores.schema)
    assert_same_rows(result, sf_small, reference_sql("streaming_score_monitor"))


def test_replayed_batch_keeps_its_counts(spark, tmp_path):
    """A batch that is run again after its rows were stored adds none and still reports its own repeats."""
    table, counts = str(tmp_path / "accounts"), str(tmp_path / "counts")
    handle = jobs.account_ingest_handler(table, counts)
    batches = [spark.createDataFrame(rows, "record_id long, month double") for rows in ([(1, 1.0), (1, 1.0), (2, 1.0)], [(2, 1.0), (3, 2.0)])]
    for number in (0, 1, 1):
        handle(batches[number], number)
    assert sorted(r.record_id for r in spark.read.parquet(table).collect()) == [1, 2, 3]
    assert {(r.batch_id, r.n_rows, r.n_dropped) for r in spark.read.parquet(counts).collect()} == {(0, 3, 1), (1, 2, 1)}


def _monitor_rows(spark, changes):
    return {(r.model_name, r.month): (r.n, r.brier, r.mean_p_hat, r.default_rate)
            for r in jobs.score_monitor(spark.read.parquet(changes)).collect()}


def test_score_monitor_takes_replaced_scores_back(spark, tmp_path):
    """Rescored, withdrawn, late and unmatched scores, and a batch that is run twice."""
    scores, changes = str(tmp_path / "scores"), str(tmp_path / "changes")
    records = spark.createDataFrame([(1, 1.0, 1), (1, 1.0, 1), (2, 1.0, 0), (3, 2.0, 0)],
                                    "record_id long, month double, default_next int")
    handle = jobs.score_monitor_handler(scores, changes, records)

    def run(number, *rows):
        handle(spark.createDataFrame(rows, "record_id long, model_name string, p_hat double, scored_at int"), number)

    run(0, (1, "m", 0.5, 10), (2, "m", 0.3, 10), (3, "m", 0.1, 10), (9, "m", 0.9, 10))
    assert _monitor_rows(spark, changes)["m", 1] == pytest.approx((2, (0.25 + 0.09) / 2, 0.4, 0.5))
    for _ in range(2):   # the second run replays the batch
        run(1, (1, "m", 1.0, 20), (3, "m", None, 20), (2, "m", 0.8, 5))
        assert _monitor_rows(spark, changes) == {("m", 1): pytest.approx((2, 0.045, 0.65, 0.5))}
    run(2, (1, "m", 0.0, 15), (3, "m", 0.2, 30))
    assert _monitor_rows(spark, changes) == {("m", 1): pytest.approx((2, 0.045, 0.65, 0.5)),
                                             ("m", 2): pytest.approx((1, 0.04, 0.2, 0.0))}


def test_stream_scores_each_record_once(spark, sf_small, tmp_path):
    """Records delivered again, in the same or a later run, keep one score: that of the saved model."""
    raw = tables.card_months(spark, sf_small)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    stats = str(tmp_path / "stats")
    parts = _land_in_slices(raw, "ingest_ts", landing, n=2)
    _append(parts[:1], landing)
    streams.stream_score_accounts(spark, landing, sf_small, out, stats, raw.schema)
    _append(parts, landing)
    got = {r.record_id: r.p_hat for r in
           streams.stream_score_accounts(spark, landing, sf_small, out, stats, raw.schema).collect()}
    want = {r.record_id: r.p_hat for r in models.score_rows(spark, sf_small).collect()}
    assert len(got) == raw.select("record_id").distinct().count()
    assert all(got[record] == pytest.approx(p_hat) for record, p_hat in want.items())


def test_many_landed_files_make_one_batch(spark, sf_small, tmp_path):
    """Batches follow the landed size, so many small uploads don't each pay for a batch and a folder."""
    first = tables.feed_lines(spark, sf_small).where(F.col("line_no") <= 5)
    # Made-up uploads: the first lines of the stored ones under other names, and a line with too few fields each.
    uploads = first.crossJoin(spark.range(10).withColumnRenamed("id", "copy"))
    lines = uploads.select((F.col("line_id") * 10 + F.col("copy")).alias("line_id"), F.concat("file_name", F.col("copy").cast("string")).alias("file_name"),
                           "line_no", F.when(F.col("line_no") == 5, "7;3").otherwise(F.col("text")).alias("text"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lines.repartition(20, "file_name").write.parquet(landing)
    streams.feed_stream_load(spark, landing, out, lines.schema)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() >= 10 and bad.select("batch_id").distinct().count() == 1
    assert bad.select("file_group").distinct().count() <= jobs.FILE_GROUPS
