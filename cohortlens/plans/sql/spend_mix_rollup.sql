WITH {{clean_accounts_cte}},
t AS (SELECT *, spend_rent + spend_dining + spend_groceries + spend_travel + spend_rideshare + spend_other AS tot
      FROM clean),
g AS (SELECT grouping(split, age_group) AS gid, split, age_group, count(*) AS n_rows, sum(tot) AS total_spend,
             sum(spend_travel) AS tr, sum(spend_dining) AS di, avg(monthly_spend) AS mean_monthly_spend
      FROM t GROUP BY ROLLUP (split, age_group))
SELECT CASE gid WHEN 0 THEN 'cohort' WHEN 1 THEN 'split' ELSE 'all' END AS level, split, age_group, n_rows,
       total_spend, tr / nullif(total_spend, 0) AS travel_share, di / nullif(total_spend, 0) AS dining_share,
       mean_monthly_spend
FROM g
