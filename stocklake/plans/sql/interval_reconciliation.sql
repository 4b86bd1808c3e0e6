-- Hourly bars whose fields disagree with hourly candles built from the newest 15-minute bars.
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
bucketed AS (
    SELECT *, hour(ts) * 60 + minute(ts) AS m FROM compact WHERE interval = '15m'
),
resampled AS (
    SELECT ticker, date_trunc('day', ts) + to_minutes(CAST(570 + floor((m - 570) / 60) * 60 AS BIGINT)) AS ts,
           arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, ts) AS close,
           sum(volume)::BIGINT AS volume, count(*)::INTEGER AS bars
    FROM bucketed
    WHERE m >= 570 AND m < 960
    GROUP BY ticker, date_trunc('day', ts) + to_minutes(CAST(570 + floor((m - 570) / 60) * 60 AS BIGINT))
),
pairs AS (
    SELECT h.ticker, h.ts, f.field, f.a AS hourly_value, f.b AS resampled_value
    FROM compact h JOIN resampled r ON h.interval = '1h' AND h.ticker = r.ticker AND h.ts = r.ts,
         LATERAL (VALUES ('open', h.open, r.open), ('high', h.high, r.high), ('low', h.low, r.low),
                         ('close', h.close, r.close), ('volume', CAST(h.volume AS DOUBLE), CAST(r.volume AS DOUBLE))) f(field, a, b)
)
SELECT * FROM pairs
WHERE (hourly_value IS NULL) <> (resampled_value IS NULL)
   OR abs(hourly_value - resampled_value) > 1e-9 * greatest(abs(hourly_value), abs(resampled_value))
