"""Exact quantiles with linear interpolation, computed without one big buffer.

For sorted values x_0..x_{n-1} of a group and a probability q, the position is
h = q * (n - 1) and the quantile x_floor(h) + (h - floor(h)) * (x_ceil(h) - x_floor(h)).

Two passes over the rows find them.  The first counts rows per
order-preserving bucket (sign, binary exponent and ten mantissa bits), a
small table after the map-side combine; running counts locate the few buckets
that hold the wanted ranks.  The second pass shuffles only the distinct values
inside those buckets, with their counts, and ranks them, each bucket in its
own task.

:func:`running_sums` uses the same buckets for running totals in value
order: a window over the bucket table (bounded by the number of buckets, not
by the data) gives each bucket its offset, and a window inside each bucket
adds the rest.  No task ever holds all distinct values of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import as_column
from ..session import stored_table

# Buckets per binary exponent: a group's bucket table has at most this many
# rows per power of two its values span.
_MANTISSA_STEPS = 1024
# Bucket of NaN, which Spark orders above every other value.
_NAN_BUCKET = 1 << 40


def order_bucket(value: str | Column) -> Column:
    """A bigint that never decreases as the double value grows (NULL stays NULL)."""
    v = as_column(value).cast("double")
    a = F.abs(v)
    exp = F.floor(F.log2(a))
    frac = F.floor((a / F.pow(F.lit(2.0), exp) - 1.0) * _MANTISSA_STEPS)
    frac = F.least(F.greatest(frac, F.lit(0)), F.lit(_MANTISSA_STEPS - 1))
    mag = (exp + 1100) * _MANTISSA_STEPS + frac + 1
    return (F.when(v.isNull(), F.lit(None))
            .when(F.isnan(v), F.lit(_NAN_BUCKET))
            .when(v == 0, F.lit(0))
            .when(v > 0, mag)
            .otherwise(-mag)).cast("bigint")


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                 descending: bool = False) -> DataFrame:
    """Running totals of ``sum_cols`` in ``order_col`` order within each group.

    ``df`` holds one row per (group, distinct ``order_col`` value).  Adds
    ``_cum_<c>`` (the sum over rows up to and including this one) and
    ``_total_<c>`` (the group's sum) for each ``c``.  NULL order values sort
    first ascending and last descending, as in Spark's default ordering.
    """
    g = list(group_cols)
    bucket = order_bucket(order_col)
    if descending:
        bucket = F.coalesce(-bucket, F.lit(_NAN_BUCKET + 1))
        order = F.col(order_col).desc_nulls_last()
    else:
        bucket = F.coalesce(bucket, F.lit(-_NAN_BUCKET - 1))
        order = F.col(order_col).asc_nulls_first()
    keyed = df.withColumn("_ob", bucket)
    per_bucket = keyed.groupBy(*g, "_ob").agg(*[F.sum(c).alias(f"_bs_{c}") for c in sum_cols])
    wb = Window.partitionBy(*g).orderBy("_ob").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = Window.partitionBy(*g)
    per_bucket = per_bucket.select(
        *[F.col(c).alias(f"_pg{i}") for i, c in enumerate(g)], F.col("_ob").alias("_pob"),
        *[(F.sum(f"_bs_{c}").over(wb) - F.col(f"_bs_{c}")).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_bs_{c}").over(wt).alias(f"_total_{c}") for c in sum_cols])
    # NULL is a group of its own, as in groupBy.
    same = F.col("_ob") == F.col("_pob")
    for i, c in enumerate(g):
        same = same & F.col(c).eqNullSafe(F.col(f"_pg{i}"))
    wv = Window.partitionBy(*g, "_ob").orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    return (keyed.join(per_bucket, on=same, how="inner")
            .select(*df.columns,
                    *[(F.col(f"_off_{c}") + F.sum(c).over(wv)).alias(f"_cum_{c}") for c in sum_cols],
                    *[F.col(f"_total_{c}") for c in sum_cols]))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: dict[str, float], count_name: str = "n_values",
                    rows_name: str | None = None) -> DataFrame:
    """One row per group: ``count_name`` and one column per named probability.

    NULL and NaN values are skipped.  A group whose values are all missing
    still appears with count 0 and NULL quantiles; rows with a NULL group
    key form no group.  ``rows_name``, if given,
    adds the group's row count with missing values included.
    """
    g = list(group_cols)
    if not g:
        raise ValueError("exact_quantiles needs at least one group column")
    rows = df.select(*g, F.col(value_col).cast("double").alias("_v")).na.drop(subset=g)
    rows = rows.withColumn("_bucket", order_bucket("_v"))
    present = F.col("_bucket") != _NAN_BUCKET
    per_bucket = stored_table(rows.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_cnt")), "bucket_counts")
    sizes = per_bucket.groupBy(*g).agg(
        F.coalesce(F.sum(F.when(present, F.col("_cnt"))), F.lit(0)).alias(count_name), F.sum("_cnt").alias("_rows"))

    wg = Window.partitionBy(*g)
    wb = wg.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (per_bucket.where(present)
              .withColumn("_n", F.sum("_cnt").over(wg))
              .withColumn("_bend", F.sum("_cnt").over(wb))
              .withColumn("_bstart", F.col("_bend") - F.col("_cnt")))
    # Wanted 0-based ranks per group and probability: floor(h) and ceil(h).
    targets = []
    for name, q in probs.items():
        h = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        for side, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            targets.append(F.struct(F.lit(name).alias("q"), h.alias("h"), rank.cast("bigint").alias("r"), F.lit(side).alias("side")))
    inside = F.filter(F.array(*targets), lambda t: (F.col("_bstart") <= t.r) & (t.r < F.col("_bend")))
    wanted = stored_table(placed.select(*g, "_bucket", "_bstart", inside.alias("_targets")).where(F.size("_targets") > 0),
                          "wanted_buckets")

    counts = (rows.join(wanted.select(*g, "_bucket"), on=[*g, "_bucket"], how="left_semi")
              .groupBy(*g, "_bucket", "_v").agg(F.count(F.lit(1)).alias("_cnt")))
    wv = Window.partitionBy(*g, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("_upto", F.sum("_cnt").over(wv))
              .join(wanted, on=[*g, "_bucket"])
              .select(*g, "_v", "_cnt", (F.col("_bstart") + F.col("_upto")).alias("_end"), F.explode("_targets").alias("_t"))
              .where((F.col("_end") - F.col("_cnt") <= F.col("_t.r")) & (F.col("_t.r") < F.col("_end"))))

    def found(name: str, side: str, value: str) -> Column:
        return F.max(F.when((F.col("_t.q") == name) & (F.col("_t.side") == side), F.col(value)))

    quantiles = []
    for name in probs:
        low, high, h = found(name, "lo", "_v"), found(name, "hi", "_v"), found(name, "lo", "_t.h")
        quantiles.append((low + (h - F.floor(h)) * (high - low)).alias(name))
    out = sizes.join(ranked.groupBy(*g).agg(*quantiles), on=g, how="left")
    extra = [F.col("_rows").cast("bigint").alias(rows_name)] if rows_name else []
    return out.select(*g, F.col(count_name).cast("bigint").alias(count_name), *extra, *probs)
