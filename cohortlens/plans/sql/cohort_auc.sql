WITH {{clean_accounts_cte}}, {{current_scores_cte}},
c AS (SELECT age_group, p_hat, count(*) FILTER (WHERE default_next = 1) AS pos,
             count(*) FILTER (WHERE default_next = 0) AS neg
      FROM scored_a GROUP BY age_group, p_hat),
w AS (SELECT *, sum(neg) OVER (PARTITION BY age_group ORDER BY p_hat
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM c)
SELECT age_group,
       sum(pos * (cum_neg - neg / 2e0)) / nullif(CAST(sum(pos) AS DOUBLE) * sum(neg), 0) AS auc,
       CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
FROM w GROUP BY age_group
