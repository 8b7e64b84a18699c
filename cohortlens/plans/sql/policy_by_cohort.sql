WITH {{clean_accounts_cte}}, {{current_scores_cte}},
r AS (SELECT p.policy_name, s.age_group, s.profit_true,
             CASE WHEN s.p_hat <= p.threshold THEN 1 ELSE 0 END AS offer,
             CASE WHEN s.age_group = 'GenZ' THEN p.delta_genz ELSE p.delta_old END AS delta,
             s.statement_balance AS balance, p.offer_cost
      FROM scored_a s CROSS JOIN policy_settings p),
t AS (SELECT *, profit_true + balance * offer * 9e-1 * delta - offer_cost * offer AS w FROM r)
SELECT policy_name, age_group, count(*) AS n,
       CASE WHEN count(profit_true) = count(*) THEN sum(profit_true) END AS profit_no_policy,
       CASE WHEN count(w) = count(*) THEN sum(w) END AS profit_with_policy,
       avg(CAST(offer AS DOUBLE)) AS offer_rate
FROM t GROUP BY policy_name, age_group
