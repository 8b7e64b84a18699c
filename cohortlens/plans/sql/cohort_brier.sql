WITH {{clean_accounts_cte}}, {{current_scores_cte}}
SELECT age_group, avg((p_hat - default_next) * (p_hat - default_next)) AS brier, count(*) AS n
FROM scored_a GROUP BY age_group
