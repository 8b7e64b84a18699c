WITH {{clean_accounts_cte}}
SELECT month, age_group, count(*) AS n, CAST(sum(default_next) AS BIGINT) AS n_defaults,
       sum(default_next) / count(*) AS default_rate, sum(profit_true) AS total_profit,
       sum(profit_true) / count(*) AS mean_profit
FROM clean GROUP BY month, age_group
