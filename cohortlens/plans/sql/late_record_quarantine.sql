WITH r AS (SELECT record_id, user_id, CAST(trunc(month) AS BIGINT) AS m, channel, ingest_ts
           FROM (SELECT DISTINCT * FROM card_months)),
l AS (SELECT *, (epoch_us(ingest_ts) - epoch_us(make_timestamp(CAST(2021 + floor(m / 12) AS BIGINT),
                                                               CAST(m % 12 + 1 AS BIGINT), 1, 0, 0, 0))) / 86400e6 AS lag_days
      FROM r)
SELECT record_id, user_id, m AS month, channel, ingest_ts, lag_days FROM l WHERE lag_days > 45
