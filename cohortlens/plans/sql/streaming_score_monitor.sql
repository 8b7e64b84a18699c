WITH cur AS (SELECT record_id, model_name, p_hat FROM (
               SELECT *, row_number() OVER (PARTITION BY record_id, model_name
                                            ORDER BY scored_at DESC, p_hat DESC NULLS LAST) AS rn
               FROM partner_scores) WHERE rn = 1 AND p_hat IS NOT NULL),
rec AS (SELECT DISTINCT record_id, month, default_next FROM card_months)
SELECT model_name, CAST(trunc(month) AS BIGINT) AS month, count(*) AS n,
       avg((p_hat - default_next) * (p_hat - default_next)) AS brier, avg(p_hat) AS mean_p_hat,
       avg(CAST(default_next AS DOUBLE)) AS default_rate
FROM cur JOIN rec USING (record_id) GROUP BY 1, 2
