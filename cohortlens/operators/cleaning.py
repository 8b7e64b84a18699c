"""Cleaning of raw account-month records.

The order of the steps matters and follows the account team's rules:

1. exact repeated rows are dropped (NULL equals NULL, NaN equals NaN);
2. NaN becomes NULL, the spend category is normalised;
3. missing spend becomes 0 and a missing ``monthly_spend`` the sum of the
   six filled, uncapped parts;
4. missing ``payment_rate`` / ``apr`` take the median of their cohort over
   the deduplicated, unclamped rows;
5. spend is capped at its 0.995 quantile over the *raw* input;
6. rates are clamped, ``month`` becomes an integer, a NULL cohort ``'nan'``.

Statistics (caps and medians) are fitted once by :func:`fit_cleaning_stats`.
:func:`apply_cleaning` applies the caps as plain column expressions and joins
the stored table of cohort medians.  The statistics can be saved and
re-applied to streamed records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.categories import normalize_category
from ..functions.columns import fail_if_null, float_columns, is_missing, missing_as_null, nan_to_null
from ..session import stored_table
from .quantiles import exact_quantiles

SPEND_COLUMNS = ("spend_rent", "spend_dining", "spend_groceries", "spend_travel",
                 "spend_rideshare", "spend_other")
RATE_COLUMNS = ("payment_rate", "apr")
# Allowed range of each rate column.
RATE_BOUNDS = {"payment_rate": (0.0, 1.0), "apr": (0.0, 0.40)}
COHORT = "age_group"
CAP_QUANTILE = 0.995
MISSING_COHORT = "nan"


def drop_repeated_rows(df: DataFrame, copies_share: list[str] | None = None) -> DataFrame:
    """One row per distinct row.

    Without ``copies_share`` every column is compared.  When the table
    guarantees that rows equal in ``copies_share`` (a delivery's record id)
    are whole copies, the dedup groups on those columns only: the result is
    the same, Catalyst can prune the columns a job does not use from the scan
    and the shuffle, and the rows come out hash-partitioned on the key, ready
    for joins on it.
    """
    if copies_share:
        return df.dropDuplicates(list(copies_share))
    return df.dropDuplicates()


def spend_quantile_caps(raw: DataFrame, columns=SPEND_COLUMNS, q: float = CAP_QUANTILE) -> DataFrame:
    """Cap per spend column: its q quantile over the raw rows (repeats count)."""
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("spend_column"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("_x")).select("_x.*")
    caps = exact_quantiles(long, ["spend_column"], "value", {"cap": q}, count_name="n_values")
    return caps.select("spend_column", "cap", "n_values")


def cohort_rate_medians(dedup: DataFrame, by: str = COHORT, columns=RATE_COLUMNS) -> DataFrame:
    """Median of each rate per cohort over the given (deduplicated) rows."""
    long = dedup.select(by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_rate"), F.col(c).cast("double").alias("_value"))
        for c in columns])).alias("_x")).select(by, "_x.*")
    med = exact_quantiles(long, [by, "_rate"], "_value", {"_median": 0.5},
                          count_name="_m", rows_name="_rows")
    return (med.groupBy(by)
            .agg(*[F.max(F.when(F.col("_rate") == c, F.col("_median"))).alias(f"{c}_median")
                   for c in columns],
                 F.max("_rows").alias("n_rows")))


@dataclass
class CleaningStats:
    """Spend caps per column and a stored table of rate medians, one row per cohort."""

    caps: dict[str, float | None]
    medians: DataFrame

    def save(self, spark: SparkSession, path: str, mode: str = "overwrite") -> None:
        """Write caps and medians as one table, so that a reader finds both or none."""
        caps = spark.createDataFrame(list(self.caps.items()), "spend_column string, cap double")
        (caps.unionByName(self.medians, allowMissingColumns=True).coalesce(1)
         .write.mode(mode).parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CleaningStats":
        frame = spark.read.parquet(path)
        is_cap = F.col("spend_column").isNotNull()
        caps = {r.spend_column: r.cap for r in frame.where(is_cap).collect()}
        return cls(caps, frame.where(~is_cap).drop("spend_column", "cap"))


def fit_cleaning_stats(raw: DataFrame, dedup: DataFrame | None = None) -> CleaningStats:
    """Fit caps on the raw rows and cohort medians on the deduplicated rows."""
    dedup = drop_repeated_rows(raw) if dedup is None else dedup
    caps = {r.spend_column: r.cap for r in spend_quantile_caps(raw).collect()}
    medians = cohort_rate_medians(dedup).select(COHORT, *[f"{c}_median" for c in RATE_COLUMNS])
    return CleaningStats(caps, stored_table(medians, "cohort_medians"))


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)


def cap_above(c: str | Column, cap: float | None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if cap is None:
        return col
    return F.when(col > F.lit(float(cap)), F.lit(float(cap))).otherwise(col)


def apply_cleaning(dedup: DataFrame, stats: CleaningStats) -> DataFrame:
    """Apply the cleaning rules to deduplicated rows; all columns are kept."""
    df = nan_to_null(dedup).join(stats.medians, on=COHORT, how="left")
    rate_fill = {c: F.coalesce(F.col(c), F.col(f"{c}_median")) for c in RATE_COLUMNS}
    filled = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in SPEND_COLUMNS}
    parts_sum = filled[SPEND_COLUMNS[0]]
    for c in SPEND_COLUMNS[1:]:
        parts_sum = parts_sum + filled[c]
    out = {
        "primary_category": normalize_category("primary_category"),
        "monthly_spend": F.coalesce(F.col("monthly_spend"), parts_sum),
        "user_id": fail_if_null("user_id", "clean_accounts: user_id is missing").cast("bigint"),
        "month": fail_if_null("month", "clean_accounts: month is missing").cast("bigint"),
        COHORT: F.coalesce(F.col(COHORT).cast("string"), F.lit(MISSING_COHORT)),
    }
    for c in SPEND_COLUMNS:
        out[c] = cap_above(filled[c], stats.caps.get(c))
    for c in RATE_COLUMNS:
        lo, hi = RATE_BOUNDS[c]
        out[c] = clamp(rate_fill[c], lo, hi)
    cols = [c for c in dedup.columns]
    return df.select(*[out[c].alias(c) if c in out else F.col(c) for c in cols])


def clean_accounts(raw: DataFrame, stats: CleaningStats | None = None,
                   copies_share: list[str] | None = None) -> DataFrame:
    """Deduplicate and clean raw account-months (see the module docstring)."""
    dedup = drop_repeated_rows(raw, copies_share)
    stats = fit_cleaning_stats(raw, dedup) if stats is None else stats
    return apply_cleaning(dedup, stats)


def category_normalization(raw: DataFrame, copies_share: list[str] | None = None) -> DataFrame:
    """Each distinct raw spelling, its canonical category and its row count."""
    dedup = drop_repeated_rows(raw, copies_share)
    return (dedup.groupBy(F.col("primary_category").alias("raw_category"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("raw_category", normalize_category("raw_category").alias("category"), "n_rows"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def _stack(frame: DataFrame, rows: list[tuple], names: tuple[str, ...]) -> DataFrame:
    """Turn one wide row into one row per (labels..., value) entry."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(labels, names[:-1])],
                        value.alias(names[-1]))
               for *labels, value in rows]
    return frame.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def cleaning_report(raw: DataFrame, stats: CleaningStats, dedup: DataFrame | None = None) -> DataFrame:
    """How many values each cleaning rule removed, filled, mapped, capped or clamped."""
    dedup = drop_repeated_rows(raw) if dedup is None else dedup
    d = nan_to_null(dedup).join(stats.medians, on=COHORT, how="left")
    med = {c: F.col(f"{c}_median") for c in RATE_COLUMNS}
    rules: list[tuple[str, str, Column]] = []
    for c in SPEND_COLUMNS:
        filled = F.coalesce(F.col(c), F.lit(0.0))
        cap = stats.caps.get(c)
        capped = (filled > F.lit(float(cap))) if cap is not None else F.lit(False)
        rules += [(c, "filled", F.col(c).isNull()), (c, "capped", capped)]
    rules.append(("monthly_spend", "filled", F.col("monthly_spend").isNull()))
    for c in RATE_COLUMNS:
        lo, hi = RATE_BOUNDS[c]
        after = F.coalesce(F.col(c), med[c])
        rules += [(c, "filled", F.col(c).isNull() & med[c].isNotNull()),
                  (c, "unfilled", after.isNull()),
                  (c, "clamped", after.isNotNull() & ((after < lo) | (after > hi)))]
    rules += [("primary_category", "missing", F.col("primary_category").isNull()),
              ("primary_category", "unmapped", F.col("primary_category").isNotNull()
               & normalize_category("primary_category").isNull()),
              (COHORT, "filled", F.col(COHORT).isNull())]
    counts = d.agg(*[_count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(rules)])
    raw_rows = raw.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    dedup_rows = dedup.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    entries = [("*", "duplicate", (raw_rows - dedup_rows).cast("bigint"))]
    entries += [(c, r, F.col(f"_c{i}")) for i, (c, r, _) in enumerate(rules)]
    return _stack(counts, entries, ("column_name", "rule", "n_rows"))


def load_validation(raw: DataFrame, copies_share: list[str] | None = None) -> DataFrame:
    """Count raw rows failing each check the cleaning job relies on.

    The job stops (a runtime error) when ``user_id`` or ``month`` is missing.
    """
    def any_of(preds):
        out = preds[0]
        for p in preds[1:]:
            out = out | p
        return out

    r = nan_to_null(raw, [c for c in float_columns(raw)])
    m = F.col("month")
    checks = [
        ("missing_user_id", F.col("user_id").isNull()),
        ("missing_month", m.isNull()),
        ("fractional_month", m.isNotNull() & (m != F.floor(m))),
        ("missing_age_group", F.col(COHORT).isNull()),
        ("unknown_category", normalize_category("primary_category").isNull()),
        ("missing_spend", any_of([F.col(c).isNull() for c in SPEND_COLUMNS])),
        ("negative_spend", any_of([F.col(c) < 0 for c in SPEND_COLUMNS])),
        ("missing_monthly_spend", F.col("monthly_spend").isNull()),
        ("rate_missing", F.col("payment_rate").isNull()),
        ("rate_out_of_range", (F.col("payment_rate") < 0) | (F.col("payment_rate") > 1)),
        ("apr_missing", F.col("apr").isNull()),
        ("apr_out_of_range", (F.col("apr") < 0) | (F.col("apr") > 0.40)),
    ]
    counts = r.agg(*[_count_if(cond).alias(name) for name, cond in checks])
    distinct = drop_repeated_rows(raw, copies_share).agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    total = raw.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    stop = (F.col("missing_user_id") > 0) | (F.col("missing_month") > 0)

    def guard(c: Column) -> Column:
        message = F.lit("account load: user_id or month is missing")
        return F.when(stop, F.raise_error(message).cast("bigint")).otherwise(c)

    entries = [(name, guard(F.col(name))) for name, _ in checks]
    entries.append(("repeated_row", guard((total - distinct).cast("bigint"))))
    return _stack(counts, entries, ("check", "n_rows"))
