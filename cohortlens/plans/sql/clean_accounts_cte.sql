-- Shared CTEs: account-months cleaned by the cleaning rules (DuckDB).
raw AS (SELECT * FROM card_months),
dedup AS (SELECT DISTINCT * FROM raw),
d AS (
  SELECT record_id, user_id, month, age_group, primary_category,
         CASE WHEN isnan(spend_rent) THEN NULL ELSE spend_rent END AS spend_rent,
         CASE WHEN isnan(spend_dining) THEN NULL ELSE spend_dining END AS spend_dining,
         CASE WHEN isnan(spend_groceries) THEN NULL ELSE spend_groceries END AS spend_groceries,
         CASE WHEN isnan(spend_travel) THEN NULL ELSE spend_travel END AS spend_travel,
         CASE WHEN isnan(spend_rideshare) THEN NULL ELSE spend_rideshare END AS spend_rideshare,
         CASE WHEN isnan(spend_other) THEN NULL ELSE spend_other END AS spend_other,
         CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END AS monthly_spend,
         CASE WHEN isnan(payment_rate) THEN NULL ELSE payment_rate END AS payment_rate,
         CASE WHEN isnan(apr) THEN NULL ELSE apr END AS apr,
         CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit,
         CASE WHEN isnan(statement_balance) THEN NULL ELSE statement_balance END AS statement_balance,
         split, default_next,
         CASE WHEN isnan(balance_next) THEN NULL ELSE balance_next END AS balance_next,
         CASE WHEN isnan(interest_income) THEN NULL ELSE interest_income END AS interest_income,
         CASE WHEN isnan(interchange_rev) THEN NULL ELSE interchange_rev END AS interchange_rev,
         CASE WHEN isnan(reward_cost) THEN NULL ELSE reward_cost END AS reward_cost,
         CASE WHEN isnan(funding_cost) THEN NULL ELSE funding_cost END AS funding_cost,
         CASE WHEN isnan(chargeoff_loss) THEN NULL ELSE chargeoff_loss END AS chargeoff_loss,
         CASE WHEN isnan(profit_true) THEN NULL ELSE profit_true END AS profit_true,
         channel, source_file, ingest_ts
  FROM dedup),
caps AS (
  SELECT quantile_cont(spend_rent, 995e-3) FILTER (WHERE NOT isnan(spend_rent)) AS c_rent,
         quantile_cont(spend_dining, 995e-3) FILTER (WHERE NOT isnan(spend_dining)) AS c_dining,
         quantile_cont(spend_groceries, 995e-3) FILTER (WHERE NOT isnan(spend_groceries)) AS c_groceries,
         quantile_cont(spend_travel, 995e-3) FILTER (WHERE NOT isnan(spend_travel)) AS c_travel,
         quantile_cont(spend_rideshare, 995e-3) FILTER (WHERE NOT isnan(spend_rideshare)) AS c_rideshare,
         quantile_cont(spend_other, 995e-3) FILTER (WHERE NOT isnan(spend_other)) AS c_other
  FROM raw),
meds AS (
  SELECT age_group, median(payment_rate) AS m_rate, median(apr) AS m_apr
  FROM d WHERE age_group IS NOT NULL GROUP BY age_group),
f AS (
  SELECT d.*, coalesce(d.payment_rate, meds.m_rate) AS rate_f, coalesce(d.apr, meds.m_apr) AS apr_f,
         coalesce(d.spend_rent, 0) AS r0, coalesce(d.spend_dining, 0) AS r1,
         coalesce(d.spend_groceries, 0) AS r2, coalesce(d.spend_travel, 0) AS r3,
         coalesce(d.spend_rideshare, 0) AS r4, coalesce(d.spend_other, 0) AS r5,
         caps.*
  FROM d LEFT JOIN meds ON d.age_group = meds.age_group CROSS JOIN caps),
clean AS (
  SELECT record_id, CAST(user_id AS BIGINT) AS user_id, CAST(trunc(month) AS BIGINT) AS month,
         coalesce(age_group, 'nan') AS age_group,
         CASE lower(trim(primary_category, '{{WS}}'))
              WHEN 'rent' THEN 'rent' WHEN 'dining' THEN 'dining' WHEN 'groceries' THEN 'groceries'
              WHEN 'travel' THEN 'travel' WHEN 'rideshare' THEN 'rideshare' WHEN 'other' THEN 'other'
              WHEN 'restaurants' THEN 'dining' WHEN 'flights' THEN 'travel'
              WHEN 'ride_share' THEN 'rideshare' WHEN 'uber/lyft' THEN 'rideshare' END AS primary_category,
         CASE WHEN r0 > c_rent THEN c_rent ELSE r0 END AS spend_rent,
         CASE WHEN r1 > c_dining THEN c_dining ELSE r1 END AS spend_dining,
         CASE WHEN r2 > c_groceries THEN c_groceries ELSE r2 END AS spend_groceries,
         CASE WHEN r3 > c_travel THEN c_travel ELSE r3 END AS spend_travel,
         CASE WHEN r4 > c_rideshare THEN c_rideshare ELSE r4 END AS spend_rideshare,
         CASE WHEN r5 > c_other THEN c_other ELSE r5 END AS spend_other,
         coalesce(monthly_spend, r0 + r1 + r2 + r3 + r4 + r5) AS monthly_spend,
         CASE WHEN rate_f < 0 THEN 0e0 WHEN rate_f > 1 THEN 1e0 ELSE rate_f END AS payment_rate,
         CASE WHEN apr_f < 0 THEN 0e0 WHEN apr_f > 4e-1 THEN 4e-1 ELSE apr_f END AS apr,
         credit_limit, statement_balance, split, default_next, balance_next, interest_income,
         interchange_rev, reward_cost, funding_cost, chargeoff_loss, profit_true, channel,
         source_file, ingest_ts
  FROM f)
