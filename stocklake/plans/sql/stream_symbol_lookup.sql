-- Streamed answers equal: each lookup with its symbol's newest snapshot, or the error 'Stock not found'.
WITH latest AS (
    SELECT * FROM fundamentals_history
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, revenue DESC NULLS LAST, eps DESC NULLS LAST,
        pe_ratio DESC NULLS LAST, market_cap DESC NULLS LAST, debt_to_equity DESC NULLS LAST) = 1
)
SELECT r.request_id, r.symbol, l.date, l.revenue, l.eps, l.pe_ratio, l.market_cap, l.debt_to_equity,
       CASE WHEN l.symbol IS NULL THEN 'Stock not found' END AS error
FROM lookup_requests r LEFT JOIN latest l ON r.symbol = l.symbol
