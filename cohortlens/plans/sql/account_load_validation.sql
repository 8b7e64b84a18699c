WITH r AS (
  SELECT *,
         CASE WHEN isnan(payment_rate) THEN NULL ELSE payment_rate END AS pr,
         CASE WHEN isnan(apr) THEN NULL ELSE apr END AS ap,
         CASE lower(trim(primary_category, '{{WS}}'))
              WHEN 'rent' THEN 'rent' WHEN 'dining' THEN 'dining' WHEN 'groceries' THEN 'groceries'
              WHEN 'travel' THEN 'travel' WHEN 'rideshare' THEN 'rideshare' WHEN 'other' THEN 'other'
              WHEN 'restaurants' THEN 'dining' WHEN 'flights' THEN 'travel'
              WHEN 'ride_share' THEN 'rideshare' WHEN 'uber/lyft' THEN 'rideshare' END AS cat
  FROM card_months),
c AS (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS missing_user_id,
         count(*) FILTER (WHERE month IS NULL OR isnan(month)) AS missing_month,
         count(*) FILTER (WHERE NOT isnan(month) AND month <> floor(month)) AS fractional_month,
         count(*) FILTER (WHERE age_group IS NULL) AS missing_age_group,
         count(*) FILTER (WHERE cat IS NULL) AS unknown_category,
         count(*) FILTER (WHERE spend_rent IS NULL OR isnan(spend_rent) OR spend_dining IS NULL OR isnan(spend_dining)
                          OR spend_groceries IS NULL OR isnan(spend_groceries) OR spend_travel IS NULL
                          OR isnan(spend_travel) OR spend_rideshare IS NULL OR isnan(spend_rideshare)
                          OR spend_other IS NULL OR isnan(spend_other)) AS missing_spend,
         count(*) FILTER (WHERE spend_rent < 0 OR spend_dining < 0 OR spend_groceries < 0 OR spend_travel < 0
                          OR spend_rideshare < 0 OR spend_other < 0) AS negative_spend,
         count(*) FILTER (WHERE monthly_spend IS NULL OR isnan(monthly_spend)) AS missing_monthly_spend,
         count(*) FILTER (WHERE pr IS NULL) AS rate_missing,
         count(*) FILTER (WHERE pr < 0 OR pr > 1) AS rate_out_of_range,
         count(*) FILTER (WHERE ap IS NULL) AS apr_missing,
         count(*) FILTER (WHERE ap < 0 OR ap > 4e-1) AS apr_out_of_range,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_months)) AS repeated_row
  FROM r)
SELECT check_name AS "check", CAST(n AS BIGINT) AS n_rows FROM c
UNPIVOT (n FOR check_name IN (missing_user_id, missing_month, fractional_month, missing_age_group,
                              unknown_category, missing_spend, negative_spend, missing_monthly_spend,
                              rate_missing, rate_out_of_range, apr_missing, apr_out_of_range, repeated_row))
