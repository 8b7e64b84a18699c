WITH {{clean_accounts_cte}}, {{current_scores_cte}},
r AS (SELECT record_id, age_group, p_hat, default_next,
             row_number() OVER (ORDER BY p_hat DESC, record_id) AS rank,
             count(*) OVER () AS n FROM scored_a)
SELECT record_id, CAST(rank AS INTEGER) AS rank, age_group, p_hat, default_next
FROM r WHERE rank <= ceil(1e-1 * CAST(n AS DOUBLE))
