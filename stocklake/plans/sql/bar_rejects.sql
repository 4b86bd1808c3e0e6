-- Landed 15-minute rows of universe tickers whose time is missing or unreadable.
WITH universe AS (SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL),
parsed AS (
    SELECT b.*,
           CASE WHEN regexp_full_match(Datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?')
                THEN try_strptime(replace(substr(Datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM bar_feed b
    WHERE b.interval = '15m' AND b.ticker IN (SELECT ticker FROM universe)
)
SELECT ticker, interval, Datetime, Open, High, Low, Close, Volume, fetched_at, date,
       CASE WHEN Datetime IS NULL THEN 'missing time' ELSE 'unreadable time' END AS reason
FROM parsed
WHERE ts IS NULL
