WITH {{clean_accounts_cte}}, {{current_scores_cte}},
g AS (SELECT *, CAST(floor(p_hat * 10) AS INTEGER) AS gs FROM scored),
b AS (SELECT *, least(greatest(CASE WHEN p_hat < CAST(gs AS DOUBLE) / 1e1 THEN gs - 1
                                     WHEN p_hat >= CAST(gs + 1 AS DOUBLE) / 1e1 THEN gs + 1 ELSE gs END, 0), 9) AS band
      FROM g)
SELECT model_name, CAST(band AS INTEGER) AS band, count(*) AS n, avg(p_hat) AS mean_p_hat,
       avg(CAST(default_next AS DOUBLE)) AS default_rate
FROM b GROUP BY model_name, band
