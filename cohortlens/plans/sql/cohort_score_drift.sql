WITH {{clean_accounts_cte}}, {{current_scores_cte}},
e AS (SELECT model_name, age_group, quantile_cont(p_hat, [1e-1, 2e-1, 3e-1, 4e-1, 5e-1, 6e-1, 7e-1, 8e-1, 9e-1]) AS q
      FROM scored_all WHERE split = 'train' GROUP BY model_name, age_group),
b AS (SELECT s.model_name, s.age_group, s.split,
             CASE WHEN p_hat <= q[1] THEN 0 WHEN p_hat <= q[2] THEN 1 WHEN p_hat <= q[3] THEN 2
                  WHEN p_hat <= q[4] THEN 3 WHEN p_hat <= q[5] THEN 4 WHEN p_hat <= q[6] THEN 5
                  WHEN p_hat <= q[7] THEN 6 WHEN p_hat <= q[8] THEN 7 WHEN p_hat <= q[9] THEN 8 ELSE 9 END AS bin
      FROM scored_all s LEFT JOIN e USING (model_name, age_group) WHERE s.split IN ('train', 'deploy')),
n AS (SELECT model_name, age_group, count(*) FILTER (WHERE split = 'train') AS tn,
             count(*) FILTER (WHERE split = 'deploy') AS dn FROM b GROUP BY model_name, age_group),
bins AS (SELECT model_name, age_group, unnest(range(0, 10)) AS bin FROM n),
c AS (SELECT bins.model_name, bins.age_group, bins.bin,
             greatest(count(*) FILTER (WHERE b.split = 'train') / max(n.tn), 1e-4) AS t,
             greatest(count(*) FILTER (WHERE b.split = 'deploy') / max(n.dn), 1e-4) AS d
      FROM bins JOIN n USING (model_name, age_group)
      LEFT JOIN b ON b.model_name = bins.model_name AND b.age_group = bins.age_group AND b.bin = bins.bin
      GROUP BY bins.model_name, bins.age_group, bins.bin)
SELECT c.model_name, c.age_group, CASE WHEN max(n.tn) > 0 AND max(n.dn) > 0 THEN sum((d - t) * ln(d / t)) END AS psi, max(n.tn) AS train_n, max(n.dn) AS deploy_n
FROM c JOIN n USING (model_name, age_group) GROUP BY c.model_name, c.age_group
