SELECT age_group,
       median(payment_rate) FILTER (WHERE NOT isnan(payment_rate)) AS payment_rate_median,
       median(apr) FILTER (WHERE NOT isnan(apr)) AS apr_median,
       count(*) AS n_rows
FROM (SELECT DISTINCT * FROM card_months) WHERE age_group IS NOT NULL GROUP BY age_group
