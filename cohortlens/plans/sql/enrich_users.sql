WITH {{clean_accounts_cte}},
fu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY record_seq) AS rn
                      FROM card_users) WHERE rn = 1)
SELECT clean.*, fu.record_seq, fu.savings, fu.income_band, fu.home_region, fu.signup_month,
       fu.autopay, fu.service_notes, fu.updated_at
FROM clean LEFT JOIN fu ON clean.user_id = fu.user_id
