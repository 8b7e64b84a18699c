SELECT CAST(trunc(month) AS BIGINT) AS month, coalesce(age_group, 'nan') AS cohort, count(*) AS n,
       CAST(sum(default_next) AS BIGINT) AS n_defaults, sum(profit_true) AS total_profit
FROM (SELECT DISTINCT * FROM card_months) GROUP BY 1, 2
