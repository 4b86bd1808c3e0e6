-- Each daily candle with the ticker's latest loaded fundamentals snapshot dated on or before its day.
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
),
usable AS (
    SELECT * FROM fundamental_feed
    WHERE ticker IN (SELECT ticker FROM universe) AND error IS NULL AND payload IS NOT NULL
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
),
snap AS (
    SELECT ticker AS symbol, CAST(fetched_at AS DATE) AS date,
           CASE WHEN json_type(json_extract(payload, '$.totalRevenue')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN json_extract(payload, '$.totalRevenue')::DOUBLE END AS revenue,
           CASE WHEN json_type(json_extract(payload, '$.trailingEps')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN json_extract(payload, '$.trailingEps')::DOUBLE END AS eps,
           CASE WHEN json_type(json_extract(payload, '$.trailingPE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN json_extract(payload, '$.trailingPE')::DOUBLE END AS pe_ratio,
           CASE WHEN json_type(json_extract(payload, '$.marketCap')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN json_extract(payload, '$.marketCap')::DOUBLE END AS market_cap,
           CASE WHEN json_type(json_extract(payload, '$.debtToEquity')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN json_extract(payload, '$.debtToEquity')::DOUBLE END AS debt_to_equity
    FROM usable
),
snap_daily AS (
    SELECT * FROM snap
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY revenue DESC NULLS LAST, eps DESC NULLS LAST,
        pe_ratio DESC NULLS LAST, market_cap DESC NULLS LAST, debt_to_equity DESC NULLS LAST) = 1
)
SELECT d.ticker, d.date, d.close, d.volume, s.date AS snapshot_date, s.eps, s.pe_ratio, s.market_cap
FROM daily d ASOF LEFT JOIN snap_daily s ON d.ticker = s.symbol AND d.date >= s.date
