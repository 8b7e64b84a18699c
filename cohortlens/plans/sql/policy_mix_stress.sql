WITH {{clean_accounts_cte}}, {{current_scores_cte}},
p AS (SELECT * FROM policy_settings WHERE policy_name = 'baseline'),
rows_ AS (SELECT s.age_group, s.profit_true AS a,
                 s.profit_true + s.statement_balance * (CASE WHEN s.p_hat <= p.threshold THEN 1 ELSE 0 END) * 9e-1
                   * (CASE WHEN s.age_group = 'GenZ' THEN p.delta_genz ELSE p.delta_old END)
                   - p.offer_cost * (CASE WHEN s.p_hat <= p.threshold THEN 1 ELSE 0 END) AS b
          FROM scored_a s CROSS JOIN p),
tot AS (SELECT count(*) AS n, coalesce(sum(a), 0) AS sa, coalesce(sum(b), 0) AS sb FROM rows_),
x AS (SELECT m.scenario, m.position, m.cohort, m.share,
             (SELECT count(*) FROM rows_ WHERE age_group = m.cohort) AS nt,
             (SELECT coalesce(sum(a), 0) FROM rows_ WHERE age_group = m.cohort) AS sat,
             (SELECT coalesce(sum(b), 0) FROM rows_ WHERE age_group = m.cohort) AS sbt
      FROM mix_scenarios m)
SELECT scenario, position, cohort, share,
       CASE WHEN tot.n = 0 THEN NULL WHEN nt = 0 THEN tot.sa / tot.n
            WHEN tot.n - nt = 0 THEN share * sat / nt
            ELSE share * sat / nt + (1 - share) * (tot.sa - sat) / (tot.n - nt) END AS expected_profit_no_policy,
       CASE WHEN tot.n = 0 THEN NULL WHEN nt = 0 THEN tot.sb / tot.n
            WHEN tot.n - nt = 0 THEN share * sbt / nt
            ELSE share * sbt / nt + (1 - share) * (tot.sb - sbt) / (tot.n - nt) END AS expected_profit_with_policy
FROM x CROSS JOIN tot
