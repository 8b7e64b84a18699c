WITH {{clean_accounts_cte}}
SELECT * FROM clean
