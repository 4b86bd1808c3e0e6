-- Share of each ticker's session volume traded in each 15-minute slot, from the newest 15-minute bars.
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
),
slots AS (
    SELECT ticker, strftime(ts, '%H:%M') AS slot, count(*)::BIGINT AS bars, sum(volume)::BIGINT AS volume
    FROM compact
    WHERE interval = '15m' AND volume IS NOT NULL AND second(ts) = 0
      AND hour(ts) * 60 + minute(ts) BETWEEN 570 AND 945 AND minute(ts) % 15 = 0
    GROUP BY ticker, strftime(ts, '%H:%M')
)
SELECT ticker, slot, bars, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY ticker) > 0
            THEN volume / sum(volume) OVER (PARTITION BY ticker) END AS share
FROM slots
