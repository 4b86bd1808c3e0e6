-- Per ticker-day with 15-minute bars: session bars present and the missing session times.
-- NaN is recognised by its text form: DuckDB can fold isnan() away using parquet column statistics.
WITH parsed AS (
    SELECT b.*,
           CASE WHEN regexp_full_match(Datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?')
                THEN try_strptime(replace(substr(Datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM bar_feed b
),
bars AS (
    SELECT ticker, interval, ts,
           CASE WHEN (CAST(Open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Open END AS open,
           CASE WHEN (CAST(High AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE High END AS high,
           CASE WHEN (CAST(Low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Low END AS low,
           CASE WHEN (CAST(Close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Close END AS close,
           (CASE WHEN (CAST(Volume AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE trunc(Volume) END)::BIGINT AS volume,
           fetched_at
    FROM parsed WHERE ts IS NOT NULL
),
compact AS (
    SELECT ticker, interval, ts, open, high, low, close, volume, fetched_at,
           (count(*) OVER (PARTITION BY ticker, interval, ts))::BIGINT AS landings
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY ticker, interval, ts ORDER BY fetched_at DESC, close DESC NULLS LAST,
        high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) = 1
), slots AS (
    SELECT strftime(TIMESTAMP '2000-01-01 09:30:00' + to_minutes(15 * i), '%H:%M') AS hhmm, i
    FROM range(26) t(i)
),
days AS (
    SELECT ticker, CAST(ts AS DATE) AS date,
           list(DISTINCT strftime(ts, '%H:%M')) FILTER (WHERE second(ts) = 0) AS present
    FROM compact WHERE interval = '15m'
    GROUP BY ticker, CAST(ts AS DATE)
)
SELECT ticker, date,
       (SELECT count(*) FROM slots WHERE list_contains(present, hhmm))::INTEGER AS bars_present,
       (26 - (SELECT count(*) FROM slots WHERE list_contains(present, hhmm)))::INTEGER AS bars_missing,
       COALESCE((SELECT list(hhmm ORDER BY i) FROM slots WHERE NOT list_contains(present, hhmm)), []) AS missing_times
FROM days
