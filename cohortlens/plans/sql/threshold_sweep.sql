WITH {{clean_accounts_cte}}, {{current_scores_cte}},
p AS (SELECT * FROM policy_settings WHERE policy_name = 'baseline'),
th AS (SELECT CAST(j AS DOUBLE) / 20 AS threshold FROM range(0, 21) t(j)),
r AS (SELECT th.threshold, s.profit_true,
             CASE WHEN s.p_hat <= th.threshold THEN 1 ELSE 0 END AS offer,
             CASE WHEN s.age_group = 'GenZ' THEN p.delta_genz ELSE p.delta_old END AS delta,
             s.statement_balance AS balance, p.offer_cost
      FROM scored_a s CROSS JOIN p CROSS JOIN th)
SELECT threshold, CAST(sum(offer) AS BIGINT) AS n_offers, sum(offer) / count(*) AS offer_rate,
       coalesce(sum(profit_true + balance * offer * 9e-1 * delta - offer_cost * offer), 0) AS profit_with_policy,
       coalesce(sum(profit_true + balance * offer * 9e-1 * delta - offer_cost * offer), 0)
         - coalesce(sum(profit_true), 0) AS gain
FROM r GROUP BY threshold
