SELECT user_id, count(*) AS n_rows, min(month) AS first_month, max(month) AS last_month
FROM card_months
WHERE user_id NOT IN (SELECT user_id FROM card_users WHERE user_id IS NOT NULL)
GROUP BY user_id
