WITH r AS (SELECT DISTINCT * FROM card_months WHERE user_id <> 900000001),
o AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, month) AS n_versions,
         row_number() OVER (PARTITION BY user_id, month ORDER BY ingest_ts, record_id) AS rf,
         row_number() OVER (PARTITION BY user_id, month ORDER BY ingest_ts DESC, record_id DESC) AS rl
  FROM r)
SELECT user_id, month, max(n_versions) AS n_versions,
       max(CASE WHEN rf = 1 THEN record_id END) AS first_record_id,
       max(CASE WHEN rl = 1 THEN record_id END) AS current_record_id,
       max(CASE WHEN rf = 1 THEN statement_balance END) AS first_statement_balance,
       max(CASE WHEN rl = 1 THEN statement_balance END) AS current_statement_balance,
       max(CASE WHEN rf = 1 THEN payment_rate END) AS first_payment_rate,
       max(CASE WHEN rl = 1 THEN payment_rate END) AS current_payment_rate
FROM o WHERE n_versions >= 2 GROUP BY user_id, month
