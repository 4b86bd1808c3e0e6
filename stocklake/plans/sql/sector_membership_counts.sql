-- Distinct non-NULL tickers per stored sector, NULL sector being its own group.
SELECT sector, count(DISTINCT ticker)::BIGINT AS members FROM ticker_master GROUP BY sector
