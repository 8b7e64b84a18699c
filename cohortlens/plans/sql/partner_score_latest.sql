SELECT record_id, model_name, p_hat, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id, model_name
                               ORDER BY scored_at DESC, p_hat DESC NULLS LAST) AS rn
  FROM partner_scores) WHERE rn = 1
