WITH rec AS (SELECT DISTINCT record_id, CAST(trunc(month) AS BIGINT) AS month FROM card_months),
cur AS (SELECT record_id, model_name FROM (
          SELECT *, row_number() OVER (PARTITION BY record_id, model_name
                                       ORDER BY scored_at DESC, p_hat DESC NULLS LAST) AS rn
          FROM partner_scores) WHERE rn = 1 AND p_hat IS NOT NULL),
m AS (SELECT month, count(*) AS n_records FROM rec GROUP BY month),
s AS (SELECT DISTINCT model_name FROM partner_scores),
sc AS (SELECT month, model_name, count(*) AS n_scored FROM rec JOIN cur USING (record_id) GROUP BY month, model_name)
SELECT m.month, s.model_name, m.n_records, coalesce(sc.n_scored, 0) AS n_scored,
       coalesce(sc.n_scored, 0) / m.n_records AS coverage
FROM m CROSS JOIN s LEFT JOIN sc ON sc.month = m.month AND sc.model_name = s.model_name
