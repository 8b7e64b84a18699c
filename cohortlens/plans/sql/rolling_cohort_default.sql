WITH {{clean_accounts_cte}},
m AS (SELECT age_group, month, count(*) AS n, sum(default_next) AS d FROM clean GROUP BY age_group, month),
w AS (SELECT age_group, month,
             sum(n) OVER (PARTITION BY age_group ORDER BY month RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS win_rows,
             sum(d) OVER (PARTITION BY age_group ORDER BY month RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS win_defaults
      FROM m)
SELECT age_group, month, CAST(win_rows AS BIGINT) AS win_rows, CAST(win_defaults AS BIGINT) AS win_defaults,
       win_defaults / win_rows AS win_default_rate
FROM w
