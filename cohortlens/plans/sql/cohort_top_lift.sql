WITH {{clean_accounts_cte}}, {{current_scores_cte}},
r AS (SELECT model_name, age_group, default_next,
             row_number() OVER (PARTITION BY model_name, age_group ORDER BY p_hat DESC, record_id) AS rk,
             count(*) OVER (PARTITION BY model_name, age_group) AS n FROM scored),
a AS (SELECT model_name, age_group, max(n) AS n, CAST(ceil(1e-1 * CAST(max(n) AS DOUBLE)) AS BIGINT) AS k,
             avg(CASE WHEN rk <= ceil(1e-1 * CAST(n AS DOUBLE)) THEN CAST(default_next AS DOUBLE) END) AS top_default_rate,
             avg(CAST(default_next AS DOUBLE)) AS base_rate
      FROM r GROUP BY model_name, age_group)
SELECT model_name, age_group, n, k, top_default_rate, base_rate,
       CASE WHEN n = 0 OR base_rate = 0 THEN 0.0 ELSE top_default_rate / base_rate END AS lift
FROM a
