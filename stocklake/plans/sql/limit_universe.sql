-- The first ten distinct universe tickers in code-point order.
SELECT (row_number() OVER (ORDER BY ticker COLLATE "binary"))::INTEGER AS position, ticker
FROM (SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL)
QUALIFY position <= 10
