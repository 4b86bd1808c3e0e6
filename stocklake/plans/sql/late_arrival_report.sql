-- Bars whose first landing came more than a day after the bar ended.
WITH parsed AS (
    SELECT ticker, interval, fetched_at, Datetime,
           CASE WHEN regexp_full_match(Datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?')
                THEN try_strptime(replace(substr(Datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM bar_feed
),
ends AS (
    SELECT ticker, interval, ts, fetched_at,
           ts - to_minutes(CASE WHEN length(Datetime) = 25
                                THEN (CASE WHEN substr(Datetime, 20, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(Datetime, 21, 2) AS BIGINT) * 60 + CAST(substr(Datetime, 24, 2) AS BIGINT))
                                ELSE 0 END)
              + to_minutes(CASE interval WHEN '15m' THEN 15 WHEN '1h' THEN 60 END) AS bar_end
    FROM parsed WHERE ts IS NOT NULL
),
bars AS (
    SELECT ticker, interval, ts, min(fetched_at) AS first_fetched_at, min(bar_end) AS bar_end
    FROM ends GROUP BY ticker, interval, ts
)
SELECT ticker, interval, ts, first_fetched_at,
       (epoch_us(first_fetched_at) - epoch_us(bar_end)) / 3600000000.0 AS delay_hours
FROM bars
WHERE (epoch_us(first_fetched_at) - epoch_us(bar_end)) / 3600000000.0 > 24
