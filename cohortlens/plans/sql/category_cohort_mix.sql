WITH {{clean_accounts_cte}},
c AS (SELECT split, age_group, primary_category, count(*) AS n FROM clean
      GROUP BY split, age_group, primary_category)
SELECT split, age_group, primary_category, n, n / sum(n) OVER (PARTITION BY split, age_group) AS share
FROM c
