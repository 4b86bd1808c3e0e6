-- One snapshot row per usable fundamentals response of a universe ticker.
WITH universe AS (SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL),
usable AS (
    SELECT * FROM fundamental_feed
    WHERE ticker IN (SELECT ticker FROM universe) AND error IS NULL AND payload IS NOT NULL
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
)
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
