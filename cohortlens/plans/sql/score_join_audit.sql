WITH per AS (SELECT model_name, record_id, count(*) AS c FROM partner_scores GROUP BY model_name, record_id),
cur AS (SELECT record_id, model_name, p_hat FROM (
          SELECT *, row_number() OVER (PARTITION BY record_id, model_name
                                       ORDER BY scored_at DESC, p_hat DESC NULLS LAST) AS rn
          FROM partner_scores) WHERE rn = 1),
rec AS (SELECT DISTINCT record_id FROM card_months),
j AS (SELECT per.model_name, per.record_id, per.c, cur.p_hat, rec.record_id IS NOT NULL AS known
      FROM per JOIN cur USING (model_name, record_id) LEFT JOIN rec USING (record_id))
SELECT model_name, CAST(sum(c) AS BIGINT) AS n_score_rows, count(*) FILTER (WHERE c > 1) AS n_rescored,
       count(*) FILTER (WHERE p_hat IS NULL) AS n_current_null,
       count(*) FILTER (WHERE NOT known) AS n_orphans,
       (SELECT count(*) FROM rec) - count(*) FILTER (WHERE known) AS n_unscored
FROM j GROUP BY model_name
