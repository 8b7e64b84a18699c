SELECT primary_category AS raw_category,
       CASE lower(trim(primary_category, '{{WS}}'))
            WHEN 'rent' THEN 'rent' WHEN 'dining' THEN 'dining' WHEN 'groceries' THEN 'groceries'
            WHEN 'travel' THEN 'travel' WHEN 'rideshare' THEN 'rideshare' WHEN 'other' THEN 'other'
            WHEN 'restaurants' THEN 'dining' WHEN 'flights' THEN 'travel'
            WHEN 'ride_share' THEN 'rideshare' WHEN 'uber/lyft' THEN 'rideshare' END AS category,
       count(*) AS n_rows
FROM (SELECT DISTINCT * FROM card_months) GROUP BY primary_category
