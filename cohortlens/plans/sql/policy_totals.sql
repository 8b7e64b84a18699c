WITH {{clean_accounts_cte}}, {{current_scores_cte}},
r AS (SELECT p.policy_name, s.profit_true,
             CASE WHEN s.p_hat <= p.threshold THEN 1 ELSE 0 END AS offer,
             CASE WHEN s.age_group = 'GenZ' THEN p.delta_genz ELSE p.delta_old END AS delta,
             s.statement_balance AS balance, p.offer_cost
      FROM scored_a s CROSS JOIN policy_settings p)
SELECT policy_name, count(*) AS n, CAST(sum(offer) AS BIGINT) AS n_offers,
       coalesce(sum(profit_true), 0) AS profit_no_policy,
       coalesce(sum(profit_true + balance * offer * 9e-1 * delta - offer_cost * offer), 0) AS profit_with_policy
FROM r GROUP BY policy_name
