WITH {{clean_accounts_cte}},
v AS (SELECT 'spend_rent' AS c, split, spend_rent AS x FROM clean UNION ALL
      SELECT 'spend_dining', split, spend_dining FROM clean UNION ALL
      SELECT 'spend_groceries', split, spend_groceries FROM clean UNION ALL
      SELECT 'spend_travel', split, spend_travel FROM clean UNION ALL
      SELECT 'spend_rideshare', split, spend_rideshare FROM clean UNION ALL
      SELECT 'spend_other', split, spend_other FROM clean UNION ALL
      SELECT 'monthly_spend', split, monthly_spend FROM clean UNION ALL
      SELECT 'payment_rate', split, payment_rate FROM clean UNION ALL
      SELECT 'apr', split, apr FROM clean UNION ALL
      SELECT 'statement_balance', split, statement_balance FROM clean UNION ALL
      SELECT 'credit_limit', split, credit_limit FROM clean),
e AS (SELECT c, quantile_cont(x, [1e-1, 2e-1, 3e-1, 4e-1, 5e-1, 6e-1, 7e-1, 8e-1, 9e-1]) AS q
      FROM v WHERE split = 'train' AND x IS NOT NULL GROUP BY c),
b AS (SELECT v.c, v.split,
             CASE WHEN x IS NULL THEN 10 WHEN x <= q[1] THEN 0 WHEN x <= q[2] THEN 1 WHEN x <= q[3] THEN 2
                  WHEN x <= q[4] THEN 3 WHEN x <= q[5] THEN 4 WHEN x <= q[6] THEN 5
                  WHEN x <= q[7] THEN 6 WHEN x <= q[8] THEN 7 WHEN x <= q[9] THEN 8 ELSE 9 END AS bin
      FROM v JOIN e USING (c) WHERE v.split IN ('train', 'deploy')),
n AS (SELECT c, count(*) FILTER (WHERE split = 'train') AS tn, count(*) FILTER (WHERE split = 'deploy') AS dn
      FROM b GROUP BY c),
bins AS (SELECT c, unnest(range(0, 11)) AS bin FROM n),
s AS (SELECT bins.c, bins.bin,
             greatest(count(*) FILTER (WHERE b.split = 'train') / max(n.tn), 1e-4) AS t,
             greatest(count(*) FILTER (WHERE b.split = 'deploy') / max(n.dn), 1e-4) AS d
      FROM bins JOIN n USING (c) LEFT JOIN b ON b.c = bins.c AND b.bin = bins.bin
      GROUP BY bins.c, bins.bin)
SELECT s.c AS column_name, CASE WHEN max(n.tn) > 0 AND max(n.dn) > 0 THEN sum((d - t) * ln(d / t)) END AS psi, max(n.tn) AS train_n, max(n.dn) AS deploy_n
FROM s JOIN n USING (c) GROUP BY s.c
