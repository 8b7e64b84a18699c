WITH {{clean_accounts_cte}}, {{current_scores_cte}},
c AS (SELECT model_name, age_group, p_hat, count(*) FILTER (WHERE default_next = 1) AS pos,
             count(*) FILTER (WHERE default_next = 0) AS neg,
             sum((p_hat - default_next) * (p_hat - default_next)) AS sq, count(*) AS n
      FROM scored GROUP BY model_name, age_group, p_hat),
w AS (SELECT *, sum(neg) OVER (PARTITION BY model_name, age_group ORDER BY p_hat
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM c)
SELECT model_name, age_group,
       sum(pos * (cum_neg - neg / 2e0)) / nullif(CAST(sum(pos) AS DOUBLE) * sum(neg), 0) AS auc,
       sum(sq) / sum(n) AS brier, CAST(sum(n) AS BIGINT) AS n
FROM w GROUP BY model_name, age_group
