"""User dimension: first record per user, enrichment join and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

USER_KEY = "user_id"
USER_ORDER = "record_seq"


def first_per_key(df: DataFrame, key: str = USER_KEY, order: str = USER_ORDER) -> DataFrame:
    """The whole row with the lowest ``order`` value per key, NULLs kept.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most one row per key.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def enrich_users(accounts: DataFrame, users_first: DataFrame, key: str = USER_KEY) -> DataFrame:
    """Left join that adds the user columns the account rows lack.

    The right side holds one row per key, so the left row count is kept.
    The account side wins name clashes.  Pass a stored table (see
    ``stored_table``): Spark then broadcasts it where it is small and
    otherwise splits the rows of a key that holds a large share of all rows
    (a pooled account) over several tasks.  It can't do so when the right
    side comes straight from :func:`first_per_key`.
    """
    extra = [c for c in users_first.columns if c not in accounts.columns]
    right = users_first.select(key, *extra)
    return accounts.join(right, on=key, how="left").select(*accounts.columns, *extra)


def verify_one_row_per_key(users_first: DataFrame, key: str = USER_KEY) -> None:
    """Fail if a key repeats; without repeats a left join keeps the row count."""
    repeated = users_first.groupBy(key).count().where("count > 1").first()
    if repeated is not None:
        raise ValueError(f"user dimension: {key} {repeated[key]} has {repeated['count']} rows")


def user_conflicts(users: DataFrame, columns=("age_group", "savings", "income_band"),
                   key: str = USER_KEY, order: str = USER_ORDER) -> DataFrame:
    """Users exported more than once and the attributes their rows disagree on.

    NULL counts as a value of its own.
    """
    def conflict(c: str):
        kinds = F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))
        return (kinds > 1).alias(f"{c}_conflict")

    return (users.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"),
                 *[conflict(c) for c in columns])
            .where(F.col("n_records") >= 2))


def users_without_profile(accounts: DataFrame, users: DataFrame, key: str = USER_KEY) -> DataFrame:
    """Account holders with account-months but no user record.

    The account side is aggregated per user first (map-side combined), so
    only one row per user reaches the anti join.
    """
    per_user = (accounts.groupBy(key)
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.min("month").alias("first_month"), F.max("month").alias("last_month")))
    known = users.select(key).where(F.col(key).isNotNull()).distinct()
    return per_user.join(known, on=key, how="left_anti")
