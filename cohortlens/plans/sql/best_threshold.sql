WITH {{clean_accounts_cte}}, {{current_scores_cte}},
th AS (SELECT CAST(j AS DOUBLE) / 1000 AS threshold FROM range(0, 1001) t(j)),
r AS (SELECT p.policy_name, th.threshold, s.profit_true,
             CASE WHEN s.p_hat <= th.threshold THEN 1 ELSE 0 END AS offer,
             CASE WHEN s.age_group = 'GenZ' THEN p.delta_genz ELSE p.delta_old END AS delta,
             s.statement_balance AS balance, p.offer_cost
      FROM scored_a s CROSS JOIN policy_settings p CROSS JOIN th),
g AS (SELECT policy_name, threshold, CAST(sum(offer) AS BIGINT) AS n_offers,
             coalesce(sum(profit_true + balance * offer * 9e-1 * delta - offer_cost * offer), 0) AS profit,
             coalesce(sum(profit_true), 0) AS profit_no_policy
      FROM r GROUP BY policy_name, threshold),
b AS (SELECT *, max(profit) OVER (PARTITION BY policy_name) AS best FROM g),
c AS (SELECT *, row_number() OVER (PARTITION BY policy_name ORDER BY threshold) AS rn
      FROM b WHERE abs(profit - best) <= 1e-9 * abs(best))
SELECT policy_name, threshold AS best_threshold, best AS best_profit, n_offers, profit_no_policy
FROM c WHERE rn = 1
