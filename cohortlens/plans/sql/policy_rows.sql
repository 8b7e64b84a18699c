WITH {{clean_accounts_cte}}, {{current_scores_cte}},
p AS (SELECT * FROM policy_settings WHERE policy_name = 'baseline'),
r AS (SELECT s.record_id, s.age_group, s.p_hat, s.profit_true,
             CAST(CASE WHEN s.p_hat <= p.threshold THEN 1 ELSE 0 END AS INTEGER) AS incentive_offer,
             CASE WHEN s.age_group = 'GenZ' THEN p.delta_genz ELSE p.delta_old END AS delta,
             s.statement_balance AS balance, p.offer_cost
      FROM scored_a s CROSS JOIN p)
SELECT record_id, age_group, p_hat, profit_true, incentive_offer, delta, balance,
       balance * incentive_offer * 9e-1 * delta AS avoided_loss, offer_cost * incentive_offer AS policy_cost
FROM r
