-- Close-to-close daily return of each ticker against its previous daily candle.
-- NaN is recognised by its text form: DuckDB can fold isnan() away using parquet column statistics.
WITH universe AS (SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL),
parsed AS (
    SELECT b.*,
           CASE WHEN regexp_full_match(Datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?')
                THEN try_strptime(replace(substr(Datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM bar_feed b
    WHERE b.interval = '15m' AND b.ticker IN (SELECT ticker FROM universe)
),
stored AS (
    SELECT ticker, ts,
           CASE WHEN (CAST(Open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Open END AS open,
           CASE WHEN (CAST(High AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE High END AS high,
           CASE WHEN (CAST(Low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Low END AS low,
           CASE WHEN (CAST(Close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Close END AS close,
           COALESCE(CASE WHEN (CAST(Volume AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE trunc(Volume) END, 0)::BIGINT AS volume,
           fetched_at
    FROM parsed WHERE ts IS NOT NULL
),
newest AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC, close DESC NULLS LAST,
        high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
daily AS (
    SELECT ticker, CAST(ts AS DATE) AS date, arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
           arg_max_null(close, ts) AS close, sum(volume)::BIGINT AS volume
    FROM newest
    GROUP BY ticker, CAST(ts AS DATE)
)
SELECT ticker, date, close, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close,
       CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
FROM daily
WINDOW w AS (PARTITION BY ticker ORDER BY date)
