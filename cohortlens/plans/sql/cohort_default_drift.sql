WITH {{clean_accounts_cte}}
SELECT age_group,
       count(*) FILTER (WHERE split = 'train') AS train_n,
       avg(CAST(default_next AS DOUBLE)) FILTER (WHERE split = 'train') AS train_default_rate,
       count(*) FILTER (WHERE split = 'deploy') AS deploy_n,
       avg(CAST(default_next AS DOUBLE)) FILTER (WHERE split = 'deploy') AS deploy_default_rate,
       avg(CAST(default_next AS DOUBLE)) FILTER (WHERE split = 'deploy')
         - avg(CAST(default_next AS DOUBLE)) FILTER (WHERE split = 'train') AS rate_change
FROM clean GROUP BY age_group
