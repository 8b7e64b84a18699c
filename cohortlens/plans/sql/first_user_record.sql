SELECT user_id, record_seq, age_group, savings, income_band, home_region, signup_month, autopay,
       service_notes, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY record_seq) AS rn FROM card_users)
WHERE rn = 1
