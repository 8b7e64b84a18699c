WITH {{clean_accounts_cte}},
fu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY record_seq) AS rn
                      FROM card_users) WHERE rn = 1),
t AS (SELECT clean.age_group, clean.primary_category, clean.channel, fu.income_band, fu.home_region
      FROM clean LEFT JOIN fu USING (user_id) WHERE clean.split = 'train'),
l AS (SELECT 'age_group' AS column_name, age_group AS level FROM t UNION ALL
      SELECT 'primary_category', primary_category FROM t UNION ALL
      SELECT 'channel', channel FROM t UNION ALL
      SELECT 'income_band', income_band FROM t UNION ALL
      SELECT 'home_region', home_region FROM t),
c AS (SELECT column_name, level, count(*) AS n_rows FROM l GROUP BY column_name, level)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "binary" ASC NULLS LAST) AS INTEGER) AS position,
       n_rows
FROM c
