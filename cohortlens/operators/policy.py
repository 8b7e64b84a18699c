"""Incentive-offer policies and cohort-mix what-ifs.

A policy offers an incentive to rows whose default score is at most its
threshold.  Per row: incentive_offer = 1 if p_hat <= threshold;
delta = delta_genz for the cohort exactly 'GenZ', else delta_old;
avoided_loss = balance * incentive_offer * 0.9 * delta; policy_cost =
offer_cost * incentive_offer.  With-policy profit adds avoided_loss and
subtracts policy_cost from profit_true.

Totals over many policies or thresholds never pair every row with every
policy: rows are first aggregated per (cohort, score), a table whose size
is set by the distinct scores, and only that table meets the policies.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import ratio, require_columns

SCORE = "p_hat"
COHORT = "age_group"
PROFIT = "profit_true"
SPECIAL_COHORT = "GenZ"
# Share of the balance a default would have cost that an accepted offer saves.
LOSS_SHARE = 0.9


@dataclass(frozen=True)
class Policy:
    name: str
    threshold: float
    offer_cost: float
    delta_old: float
    delta_genz: float


def policy_by_name(policies: DataFrame, name: str) -> Policy:
    found = policies.where(F.col("policy_name") == name).limit(2).collect()
    if len(found) != 1:
        raise ValueError(f"policy {name!r} not found exactly once")
    r = found[0]
    return Policy(r.policy_name, float(r.threshold), float(r.offer_cost), float(r.delta_old), float(r.delta_genz))


def balance_column(df: DataFrame) -> str:
    """``balance_new`` replaces the statement balance when the table carries it."""
    return "balance_new" if "balance_new" in df.columns else "statement_balance"


def validate_policy_input(df: DataFrame) -> None:
    require_columns(df, [PROFIT, COHORT], "policy impact")
    require_columns(df, [SCORE, balance_column(df)], "policy impact")


def policy_rows(scored: DataFrame, policy: Policy) -> DataFrame:
    """Per-row offer, cohort delta, balance, avoided loss and cost."""
    validate_policy_input(scored)
    offer = F.when(F.col(SCORE) <= F.lit(policy.threshold), F.lit(1)).otherwise(F.lit(0))
    delta = F.when(F.col(COHORT) == F.lit(SPECIAL_COHORT), F.lit(policy.delta_genz)) \
        .otherwise(F.lit(policy.delta_old))
    return (scored.withColumn("incentive_offer", offer.cast("int"))
            .withColumn("delta", delta)
            .withColumn("balance", F.col(balance_column(scored)).cast("double"))
            .withColumn("avoided_loss", F.col("balance") * F.col("incentive_offer") * F.lit(LOSS_SHARE)
                        * F.col("delta"))
            .withColumn("policy_cost", F.lit(policy.offer_cost) * F.col("incentive_offer")))


def _score_table(scored: DataFrame, by: list[str]) -> DataFrame:
    """Rows aggregated per (by..., score) with the sums every policy needs.

    A row is *valid* when profit and balance are present; only valid rows
    add to a with-policy total.
    """
    bal = F.col(balance_column(scored)).cast("double")
    profit = F.col(PROFIT).cast("double")
    valid = profit.isNotNull() & bal.isNotNull()
    genz = (F.col(COHORT) == F.lit(SPECIAL_COHORT))
    genz = F.coalesce(genz, F.lit(False))
    return (scored.groupBy(*by, SCORE, genz.alias("_genz"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.count(profit).alias("_n_profit"),
                 F.count(F.when(valid, 1)).alias("_n_valid"),
                 F.sum(profit).alias("_profit"),
                 F.sum(F.when(valid, profit)).alias("_profit_valid"),
                 F.sum(F.when(valid, bal)).alias("_bal_valid")))


def _per_policy(table: DataFrame, policies: DataFrame | list[Policy]) -> DataFrame:
    """Each row of an aggregated table once per policy, with the policy's parameters.

    A stored policy table enters the plan as a scalar subquery that holds its rows as one array.
    """
    names = {"policy_name": "policy_name", "threshold": "_thr", "offer_cost": "_cost", "delta_old": "_d_old",
             "delta_genz": "_d_genz"}
    if isinstance(policies, DataFrame):
        fields = [F.col(c) if c == "policy_name" else F.col(c).cast("double").alias(new) for c, new in names.items()]
        listed = policies.agg(F.collect_list(F.struct(*fields)).alias("p")).select("p").scalar()
    elif policies:
        listed = F.array(*[F.struct(*[F.lit(v).alias(new) for v, new in zip(astuple(p), names.values())]) for p in policies])
    else:
        raise ValueError("no policies given")
    return table.withColumn("_p", F.explode(listed)).select("*", "_p.*").drop("_p")


def _with_policies(table: DataFrame, policies: DataFrame | list[Policy]) -> DataFrame:
    """The aggregated score table, once per policy, with the offer flag."""
    expanded = _per_policy(table, policies)
    offered = F.col(SCORE) <= F.col("_thr")
    delta = F.when(F.col("_genz"), F.col("_d_genz")).otherwise(F.col("_d_old"))
    gain = F.when(offered, F.lit(LOSS_SHARE) * delta * F.col("_bal_valid")
                  - F.col("_cost") * F.col("_n_valid")).otherwise(F.lit(0.0))
    return (expanded.withColumn("_offers", F.when(offered, F.col("_n")).otherwise(F.lit(0)))
            .withColumn("_gain", gain))


def policy_totals(scored: DataFrame, policies: DataFrame | list[Policy]) -> DataFrame:
    """Per policy: rows, offers, profit without and with the policy.

    Totals skip NULL terms (a NULL balance drops the row's whole with-policy
    profit) and are 0 when nothing is summed.
    """
    validate_policy_input(scored)
    table = _with_policies(_score_table(scored, []), policies)
    return (table.groupBy("policy_name")
            .agg(F.sum("_n").cast("bigint").alias("n"),
                 F.sum("_offers").cast("bigint").alias("n_offers"),
                 F.coalesce(F.sum("_profit"), F.lit(0.0)).alias("profit_no_policy"),
                 F.coalesce(F.sum(F.col("_profit_valid") + F.col("_gain")), F.lit(0.0))
                 .alias("profit_with_policy")))


def policy_by_cohort(scored: DataFrame, policies: DataFrame | list[Policy]) -> DataFrame:
    """Per policy and cohort: rows, profit without and with the policy, offer rate.

    A sum is NULL as soon as one of its terms is NULL.
    """
    return policy_by_group(scored, policies, [COHORT])


def policy_by_group(scored: DataFrame, policies: DataFrame | list[Policy], by: list[str]) -> DataFrame:
    """Per policy and group: rows, profit without and with the policy, offer rate.

    Rows are first aggregated per (group, score), so only that table is
    expanded per policy.  A sum is NULL as soon as one of its terms is NULL.
    """
    validate_policy_input(scored)
    require_columns(scored, by, "policy impact")
    table = _with_policies(_score_table(scored, list(by)), policies)
    n = F.sum("_n")
    return (table.groupBy("policy_name", *by)
            .agg(n.cast("bigint").alias("n"),
                 F.when(F.sum("_n_profit") == n, F.sum("_profit")).alias("profit_no_policy"),
                 F.when(F.sum("_n_valid") == n, F.sum(F.col("_profit_valid") + F.col("_gain")))
                 .alias("profit_with_policy"),
                 (F.sum("_offers") / n).alias("offer_rate")))


def threshold_index(score: Column, steps: int) -> Column:
    """Smallest j with score <= j / steps (the double nearest), clipped to [0, steps].

    Scores above 1 get steps + 1 (never offered on the grid).
    """
    guess = F.ceil(score * F.lit(float(steps))).cast("bigint")
    prev = (guess - 1).cast("double") / F.lit(float(steps))
    cur = guess.cast("double") / F.lit(float(steps))
    j = F.when(score <= prev, guess - 1).when(score <= cur, guess).otherwise(guess + 1)
    return F.least(F.greatest(j, F.lit(0)), F.lit(steps + 1))


def threshold_grid(scored: DataFrame, steps: int, policies: DataFrame | list[Policy]) -> DataFrame:
    """With-policy profit at every threshold j / steps (j = 0..steps) per policy's costs.

    Rows are bucketed by the first grid threshold that offers them; running
    sums over the (steps + 2)-row bucket table give every threshold at once.
    """
    validate_policy_input(scored)
    table = _score_table(scored, [])
    per_j = (table.withColumn("_j", threshold_index(F.col(SCORE), steps))
             .groupBy("_j", "_genz")
             .agg(F.sum("_n").alias("_n"), F.sum("_n_valid").alias("_n_valid"),
                  F.sum("_bal_valid").alias("_bal_valid")))
    base = table.agg(F.count(F.lit(1)).alias("_x"),
                     F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
                     F.coalesce(F.sum("_profit"), F.lit(0.0)).alias("profit_no_policy"),
                     F.coalesce(F.sum("_profit_valid"), F.lit(0.0)).alias("profit_valid"))
    n_rows = base.select("n").scalar()
    profit_no = base.select("profit_no_policy").scalar()
    profit_valid = base.select("profit_valid").scalar()
    grid = scored.sparkSession.range(0, steps + 1).select(F.col("id").alias("_j"))
    wide = (per_j.groupBy("_j")
            .agg(F.sum("_n").alias("_n"),
                 F.sum(F.when(F.col("_genz"), F.col("_n_valid"))).alias("_nv_genz"),
                 F.sum(F.when(~F.col("_genz"), F.col("_n_valid"))).alias("_nv_old"),
                 F.sum(F.when(F.col("_genz"), F.col("_bal_valid"))).alias("_bal_genz"),
                 F.sum(F.when(~F.col("_genz"), F.col("_bal_valid"))).alias("_bal_old")))
    w = Window.orderBy("_j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (grid.join(wide, on="_j", how="left").na.fill(0, ["_n"])
           .select("_j", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(c)
                           for c in ("_n", "_nv_genz", "_nv_old", "_bal_genz", "_bal_old")]))
    expanded = _per_policy(cum, policies)
    gain = (F.lit(LOSS_SHARE) * (F.col("_d_genz") * F.col("_bal_genz") + F.col("_d_old") * F.col("_bal_old"))
            - F.col("_cost") * (F.col("_nv_genz") + F.col("_nv_old")))
    return expanded.select(
        "policy_name",
        (F.col("_j").cast("double") / F.lit(float(steps))).alias("threshold"),
        F.col("_n").cast("bigint").alias("n_offers"),
        ratio(F.col("_n"), n_rows).alias("offer_rate"),
        (profit_valid + gain).alias("profit_with_policy"),
        profit_no.alias("profit_no_policy"))


def mix_expected(share: Column, s_t: Column, n_t: Column, s_o: Column, n_o: Column) -> Column:
    """share * S_t / n_t + (1 - share) * S_o / n_o with the documented edge cases."""
    return (F.when(n_t + n_o == 0, F.lit(None).cast("double"))
            .when(n_t == 0, (s_t + s_o) / (n_t + n_o))
            .when(n_o == 0, share * s_t / n_t)
            .otherwise(share * s_t / n_t + (F.lit(1.0) - share) * s_o / n_o))


def cohort_mix_stress(rows: DataFrame, scenarios: DataFrame, values: dict[str, str] | None = None) -> DataFrame:
    """Expected value per row if one cohort made up each scenario's share.

    ``values`` maps output column to the row column averaged (NULL adds 0
    but the row counts); default ``{'expected_profit': 'profit_true'}``.
    """
    values = values or {"expected_profit": PROFIT}
    require_columns(rows, [COHORT, *values.values()], "cohort mix stress")
    per_cohort = rows.groupBy(COHORT).agg(
        F.count(F.lit(1)).alias("_c"),
        *[F.coalesce(F.sum(src), F.lit(0.0)).alias(f"_s_{out}") for out, src in values.items()])
    totals = per_cohort.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_c"),
                            *[F.coalesce(F.sum(f"_s_{out}"), F.lit(0.0)).alias(f"_s_{out}")
                              for out in values])
    n_all = totals.select("_c").scalar()
    joined = scenarios.join(per_cohort, scenarios["cohort"] == per_cohort[COHORT], "left")
    n_t = F.coalesce(F.col("_c"), F.lit(0)).cast("double")
    out_cols = []
    for out in values:
        s_all = totals.select(f"_s_{out}").scalar()
        s_t = F.coalesce(F.col(f"_s_{out}"), F.lit(0.0))
        out_cols.append(mix_expected(F.col("share"), s_t, n_t, s_all - s_t,
                                     n_all.cast("double") - n_t).alias(out))
    return joined.select("scenario", "position", "cohort", "share", *out_cols)
