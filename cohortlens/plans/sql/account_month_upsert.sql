SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, month ORDER BY ingest_ts DESC, record_id DESC) AS rn
  FROM card_months) WHERE rn = 1
