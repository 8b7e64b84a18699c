WITH {{clean_accounts_cte}},
c AS (
  SELECT count(*) FILTER (WHERE spend_rent IS NULL) AS "spend_rent|filled",
         count(*) FILTER (WHERE r0 > c_rent) AS "spend_rent|capped",
         count(*) FILTER (WHERE spend_dining IS NULL) AS "spend_dining|filled",
         count(*) FILTER (WHERE r1 > c_dining) AS "spend_dining|capped",
         count(*) FILTER (WHERE spend_groceries IS NULL) AS "spend_groceries|filled",
         count(*) FILTER (WHERE r2 > c_groceries) AS "spend_groceries|capped",
         count(*) FILTER (WHERE spend_travel IS NULL) AS "spend_travel|filled",
         count(*) FILTER (WHERE r3 > c_travel) AS "spend_travel|capped",
         count(*) FILTER (WHERE spend_rideshare IS NULL) AS "spend_rideshare|filled",
         count(*) FILTER (WHERE r4 > c_rideshare) AS "spend_rideshare|capped",
         count(*) FILTER (WHERE spend_other IS NULL) AS "spend_other|filled",
         count(*) FILTER (WHERE r5 > c_other) AS "spend_other|capped",
         count(*) FILTER (WHERE monthly_spend IS NULL) AS "monthly_spend|filled",
         count(*) FILTER (WHERE payment_rate IS NULL AND rate_f IS NOT NULL) AS "payment_rate|filled",
         count(*) FILTER (WHERE rate_f IS NULL) AS "payment_rate|unfilled",
         count(*) FILTER (WHERE rate_f < 0 OR rate_f > 1) AS "payment_rate|clamped",
         count(*) FILTER (WHERE apr IS NULL AND apr_f IS NOT NULL) AS "apr|filled",
         count(*) FILTER (WHERE apr_f IS NULL) AS "apr|unfilled",
         count(*) FILTER (WHERE apr_f < 0 OR apr_f > 4e-1) AS "apr|clamped",
         count(*) FILTER (WHERE primary_category IS NULL) AS "primary_category|missing",
         count(*) FILTER (WHERE primary_category IS NOT NULL AND
                          CASE lower(trim(primary_category, '{{WS}}'))
                               WHEN 'rent' THEN 1 WHEN 'dining' THEN 1 WHEN 'groceries' THEN 1 WHEN 'travel' THEN 1
                               WHEN 'rideshare' THEN 1 WHEN 'other' THEN 1 WHEN 'restaurants' THEN 1
                               WHEN 'flights' THEN 1 WHEN 'ride_share' THEN 1 WHEN 'uber/lyft' THEN 1 END IS NULL)
           AS "primary_category|unmapped",
         count(*) FILTER (WHERE age_group IS NULL) AS "age_group|filled",
         (SELECT count(*) FROM raw) - count(*) AS "*|duplicate"
  FROM f),
u AS (SELECT k, n FROM c UNPIVOT (n FOR k IN (COLUMNS(*))))
SELECT split_part(k, '|', 1) AS column_name, split_part(k, '|', 2) AS rule, CAST(n AS BIGINT) AS n_rows FROM u
