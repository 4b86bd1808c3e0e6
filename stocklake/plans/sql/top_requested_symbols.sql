-- The ten most requested symbols, exactly as sent; ties by symbol in code-point order.
WITH counts AS (
    SELECT symbol, count(*)::BIGINT AS requests FROM lookup_requests WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT (row_number() OVER (ORDER BY requests DESC, symbol COLLATE "binary" ASC))::INTEGER AS rank, symbol, requests
FROM counts
QUALIFY rank <= 10
