-- Each ticker-day's first and last stored rows with their positions from the open and from the close.
-- Rows at equal times are ordered latest fetched_at first, then greatest (close, high, low, open, volume),
-- NULLs last, in both directions; so the first row is the best row at the earliest time and its position
-- from the close is (rows of the day) - (rows at that time) + 1, and symmetrically for the last row.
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
           count(*) OVER (PARTITION BY ticker, date) AS n,
           count(*) OVER (PARTITION BY ticker, date, ts) AS k,
           min(ts) OVER (PARTITION BY ticker, date) AS first_ts,
           max(ts) OVER (PARTITION BY ticker, date) AS last_ts,
           row_number() OVER (PARTITION BY ticker, date, ts ORDER BY fetched_at DESC, close DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) AS pos
    FROM stored
)
SELECT ticker, date, ts, fetched_at, open, high, low, close, volume,
       (CASE WHEN ts = first_ts THEN 1 ELSE n - k + 1 END)::INTEGER AS rn_open,
       (CASE WHEN ts = last_ts THEN 1 ELSE n - k + 1 END)::INTEGER AS rn_close
FROM ranked
WHERE pos = 1 AND (ts = first_ts OR ts = last_ts)
