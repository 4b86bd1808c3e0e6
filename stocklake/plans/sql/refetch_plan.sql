-- Runs of trading days on which a universe ticker lacks finished session bars, per interval.
WITH parsed AS (
    SELECT b.*,
           CASE WHEN regexp_full_match(Datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?')
                THEN try_strptime(replace(substr(Datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN length(Datetime) = 25 THEN (CASE substr(Datetime, 20, 1) WHEN '-' THEN -1 ELSE 1 END)
                * (try_cast(substr(Datetime, 21, 2) AS INTEGER) * 60 + try_cast(substr(Datetime, 24, 2) AS INTEGER)) ELSE 0 END AS offset_minutes
    FROM bar_feed b
),
calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS number
    FROM (SELECT DISTINCT CAST(ts AS DATE) AS date FROM parsed WHERE ts IS NOT NULL)
),
slots AS (
    SELECT '15m' AS interval, 570 + 15 * i AS minute, 15 AS length FROM range(26) t(i)
    UNION ALL SELECT '1h', 570 + 60 * i, CASE WHEN i = 6 THEN 30 ELSE 60 END FROM range(7) t(i)
),
present AS (
    SELECT DISTINCT p.ticker, p.interval, CAST(p.ts AS DATE) AS date, s.minute
    FROM parsed p JOIN slots s ON s.interval = p.interval AND p.ts = CAST(p.ts AS DATE) + to_minutes(s.minute)
    WHERE p.Close IS NOT NULL AND CAST(p.Close AS VARCHAR) NOT IN ('nan', '-nan')
      AND p.fetched_at >= p.ts + to_minutes(s.length - p.offset_minutes)
),
expected AS (
    SELECT t.ticker, s.interval, c.date, c.number, s.minute
    FROM (SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL) t, calendar c, slots s
),
incomplete AS (
    SELECT ticker, interval, date, number, count(*) AS missing
    FROM expected ANTI JOIN present USING (ticker, interval, date, minute)
    GROUP BY ALL
),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY ticker, interval ORDER BY number) AS run FROM incomplete
)
SELECT ticker, interval, min(date) AS start_date, max(date) AS end_date, count(*)::BIGINT AS days, sum(missing)::BIGINT AS missing_bars
FROM runs GROUP BY ticker, interval, run
