-- Bars landed with at least two distinct versions of (Open, High, Low, Close, Volume).
WITH parsed AS (
    SELECT ticker, interval, fetched_at, Open, High, Low, Close, Volume,
           CASE WHEN regexp_full_match(Datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?')
                THEN try_strptime(replace(substr(Datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM bar_feed
),
versions AS (
    SELECT ticker, interval, ts, count(*) AS n, min(fetched_at) AS lo, max(fetched_at) AS hi
    FROM parsed WHERE ts IS NOT NULL
    GROUP BY ticker, interval, ts, Open, High, Low, Close, Volume
)
SELECT ticker, interval, ts, count(*)::BIGINT AS versions, sum(n)::BIGINT AS landings,
       min(lo) AS first_fetched_at, max(hi) AS last_fetched_at
FROM versions
GROUP BY ticker, interval, ts
HAVING count(*) >= 2
