WITH {{clean_accounts_cte}},
fu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY record_seq) AS rn
                      FROM card_users) WHERE rn = 1),
t AS (SELECT clean.*, fu.savings, fu.signup_month, CAST(fu.autopay AS INTEGER) AS autopay
      FROM clean LEFT JOIN fu USING (user_id) WHERE clean.split = 'train'),
v AS (SELECT 'user_id' AS c, CAST(user_id AS DOUBLE) AS x FROM t UNION ALL
      SELECT 'month', CAST(month AS DOUBLE) FROM t UNION ALL
      SELECT 'spend_rent', spend_rent FROM t UNION ALL SELECT 'spend_dining', spend_dining FROM t UNION ALL
      SELECT 'spend_groceries', spend_groceries FROM t UNION ALL SELECT 'spend_travel', spend_travel FROM t UNION ALL
      SELECT 'spend_rideshare', spend_rideshare FROM t UNION ALL SELECT 'spend_other', spend_other FROM t UNION ALL
      SELECT 'monthly_spend', monthly_spend FROM t UNION ALL SELECT 'payment_rate', payment_rate FROM t UNION ALL
      SELECT 'apr', apr FROM t UNION ALL SELECT 'credit_limit', credit_limit FROM t UNION ALL
      SELECT 'statement_balance', statement_balance FROM t UNION ALL SELECT 'savings', savings FROM t UNION ALL
      SELECT 'signup_month', CAST(signup_month AS DOUBLE) FROM t UNION ALL
      SELECT 'autopay', CAST(autopay AS DOUBLE) FROM t)
SELECT c AS column_name, avg(x) AS mean, count(*) FILTER (WHERE x IS NULL) AS n_missing
FROM v GROUP BY c HAVING count(x) > 0
