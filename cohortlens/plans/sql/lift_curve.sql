WITH {{clean_accounts_cte}}, {{current_scores_cte}},
r AS (SELECT model_name, default_next,
             row_number() OVER (PARTITION BY model_name ORDER BY p_hat DESC, record_id) AS rk,
             count(*) OVER (PARTITION BY model_name) AS n FROM scored),
fr AS (SELECT unnest([1e-2, 2e-2, 5e-2, 1e-1, 2e-1, 3e-1, 5e-1, 1e0]) AS top_frac),
a AS (SELECT model_name, top_frac, CAST(ceil(top_frac * CAST(max(n) AS DOUBLE)) AS BIGINT) AS k,
             avg(CASE WHEN rk <= ceil(top_frac * CAST(n AS DOUBLE)) THEN CAST(default_next AS DOUBLE) END) AS t,
             avg(CAST(default_next AS DOUBLE)) AS b, max(n) AS n
      FROM r CROSS JOIN fr GROUP BY model_name, top_frac)
SELECT model_name, CAST(top_frac AS DOUBLE) AS top_frac, k,
       CASE WHEN n = 0 OR b = 0 THEN 0.0 ELSE t / b END AS lift
FROM a
