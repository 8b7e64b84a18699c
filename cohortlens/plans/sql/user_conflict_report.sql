SELECT user_id, count(*) AS n_records, min(record_seq) AS first_record_seq,
       max(record_seq) AS last_record_seq,
       count(DISTINCT age_group) + max(CASE WHEN age_group IS NULL THEN 1 ELSE 0 END) > 1 AS age_group_conflict,
       count(DISTINCT savings) + max(CASE WHEN savings IS NULL THEN 1 ELSE 0 END) > 1 AS savings_conflict,
       count(DISTINCT income_band) + max(CASE WHEN income_band IS NULL THEN 1 ELSE 0 END) > 1 AS income_band_conflict
FROM card_users GROUP BY user_id HAVING count(*) >= 2
