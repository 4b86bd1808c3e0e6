-- One stored snapshot per symbol and day; reruns resolved by the greatest measures in order.
SELECT symbol, date, revenue, eps, pe_ratio, market_cap, debt_to_equity
FROM fundamentals_history
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY revenue DESC NULLS LAST, eps DESC NULLS LAST,
    pe_ratio DESC NULLS LAST, market_cap DESC NULLS LAST, debt_to_equity DESC NULLS LAST) = 1
