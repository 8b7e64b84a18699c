WITH {{clean_accounts_cte}}, {{current_scores_cte}}
SELECT record_id, user_id, month, age_group, p_hat, default_next FROM scored_a
