-- The newest stored snapshot of the symbol 'ZXQ'.
SELECT symbol, date, revenue, eps, pe_ratio, market_cap, debt_to_equity
FROM fundamentals_history
WHERE symbol = 'ZXQ'
ORDER BY date DESC, revenue DESC NULLS LAST, eps DESC NULLS LAST, pe_ratio DESC NULLS LAST,
         market_cap DESC NULLS LAST, debt_to_equity DESC NULLS LAST
LIMIT 1
