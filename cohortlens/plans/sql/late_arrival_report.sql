WITH r AS (
  SELECT CAST(trunc(month) AS BIGINT) AS m, channel, ingest_ts FROM (SELECT DISTINCT * FROM card_months)),
l AS (
  SELECT m, channel,
         (epoch_us(ingest_ts) - epoch_us(make_timestamp(CAST(2021 + floor(m / 12) AS BIGINT),
                                                        CAST(m % 12 + 1 AS BIGINT), 1, 0, 0, 0))) / 86400e6 AS lag
  FROM r)
SELECT m AS month, channel, count(*) AS n_rows, count(*) FILTER (WHERE lag > 30) AS n_late,
       max(lag) AS max_lag_days
FROM l GROUP BY m, channel
