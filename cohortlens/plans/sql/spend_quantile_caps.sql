WITH v AS (
  SELECT 'spend_rent' AS c, spend_rent AS x FROM card_months UNION ALL
  SELECT 'spend_dining', spend_dining FROM card_months UNION ALL
  SELECT 'spend_groceries', spend_groceries FROM card_months UNION ALL
  SELECT 'spend_travel', spend_travel FROM card_months UNION ALL
  SELECT 'spend_rideshare', spend_rideshare FROM card_months UNION ALL
  SELECT 'spend_other', spend_other FROM card_months)
SELECT c AS spend_column, quantile_cont(x, 995e-3) FILTER (WHERE x IS NOT NULL AND NOT isnan(x)) AS cap,
       count(x) FILTER (WHERE NOT isnan(x)) AS n_values
FROM v GROUP BY c
