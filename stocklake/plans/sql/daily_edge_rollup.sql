-- The historic daily rollup: only each ticker-day's first and last rows, grouped by open, close and volume.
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
    SELECT ticker, ts, CAST(ts AS DATE) AS date,
           CASE WHEN (CAST(Open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Open END AS open,
           CASE WHEN (CAST(High AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE High END AS high,
           CASE WHEN (CAST(Low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Low END AS low,
           CASE WHEN (CAST(Close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Close END AS close,
           COALESCE(CASE WHEN (CAST(Volume AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE trunc(Volume) END, 0)::BIGINT AS volume,
           fetched_at
    FROM parsed WHERE ts IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker, date ORDER BY ts ASC, fetched_at DESC, close DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) AS rn_open,
           row_number() OVER (PARTITION BY ticker, date ORDER BY ts DESC, fetched_at DESC, close DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) AS rn_close
    FROM stored
)
SELECT ticker, date, open, max(high) AS high, min(low) AS low, close, sum(volume)::BIGINT AS volume
FROM ranked
WHERE rn_open = 1 OR rn_close = 1
GROUP BY ticker, date, open, close, volume
