-- Shared CTEs: the current, non-NULL partner score per record and scorer,
-- joined to cleaned deploy rows (needs the cleaning CTEs first).
cur AS (
  SELECT record_id, model_name, p_hat FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id, model_name
                                 ORDER BY scored_at DESC, p_hat DESC NULLS LAST) AS rn
    FROM partner_scores) WHERE rn = 1 AND p_hat IS NOT NULL),
scored_all AS (SELECT c.*, s.model_name, s.p_hat FROM clean c JOIN cur s USING (record_id)),
scored AS (SELECT * FROM scored_all WHERE split = 'deploy'),
scored_a AS (SELECT * FROM scored WHERE model_name = 'bureau_a')
