WITH {{clean_accounts_cte}},
rows_ AS (SELECT age_group, profit_true FROM clean WHERE split = 'deploy'),
tot AS (SELECT count(*) AS n, coalesce(sum(profit_true), 0) AS s FROM rows_),
x AS (SELECT m.scenario, m.position, m.cohort, m.share,
             (SELECT count(*) FROM rows_ WHERE age_group = m.cohort) AS nt,
             (SELECT coalesce(sum(profit_true), 0) FROM rows_ WHERE age_group = m.cohort) AS st
      FROM mix_scenarios m)
SELECT scenario, position, cohort, share,
       CASE WHEN tot.n = 0 THEN NULL
            WHEN nt = 0 THEN tot.s / tot.n
            WHEN tot.n - nt = 0 THEN share * st / nt
            ELSE share * st / nt + (1 - share) * (tot.s - st) / (tot.n - nt) END AS expected_profit
FROM x CROSS JOIN tot
