-- The five largest companies of each sector by market cap, from their latest loaded snapshot.
-- NaN is recognised by its text form: DuckDB can fold isnan() away using parquet column statistics.
WITH universe AS (SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL),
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
    FROM fundamental_feed
    WHERE ticker IN (SELECT ticker FROM universe) AND error IS NULL AND payload IS NOT NULL
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
),
latest AS (
    SELECT * FROM snap
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, revenue DESC NULLS LAST, eps DESC NULLS LAST,
        pe_ratio DESC NULLS LAST, market_cap DESC NULLS LAST, debt_to_equity DESC NULLS LAST) = 1
),
sectors AS (SELECT ticker, min(sector COLLATE "binary") AS sector FROM ticker_master WHERE ticker IS NOT NULL GROUP BY ticker),
ranked AS (
    SELECT s.sector, row_number() OVER (PARTITION BY s.sector ORDER BY l.market_cap DESC, l.symbol COLLATE "binary")
               AS rank, l.symbol, l.market_cap, l.date
    FROM latest l LEFT JOIN sectors s ON s.ticker = l.symbol
    WHERE l.market_cap IS NOT NULL AND NOT (CAST(l.market_cap AS VARCHAR) IN ('nan', '-nan'))
)
SELECT sector, rank::INTEGER AS rank, symbol, market_cap, date FROM ranked WHERE rank <= 5
