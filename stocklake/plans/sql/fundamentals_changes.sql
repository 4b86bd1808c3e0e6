-- Days on which any stored measure changed from the symbol's previous stored day.
WITH daily AS (
    SELECT * FROM fundamentals_history
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY revenue DESC NULLS LAST, eps DESC NULLS LAST,
        pe_ratio DESC NULLS LAST, market_cap DESC NULLS LAST, debt_to_equity DESC NULLS LAST) = 1
),
paired AS (
    SELECT symbol, date, revenue, eps, pe_ratio, market_cap, debt_to_equity,
           lag(date) OVER w AS prev_date, lag(revenue) OVER w AS p_revenue, lag(eps) OVER w AS p_eps,
           lag(pe_ratio) OVER w AS p_pe_ratio, lag(market_cap) OVER w AS p_market_cap,
           lag(debt_to_equity) OVER w AS p_debt_to_equity
    FROM daily
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
diffs AS (
    SELECT symbol, date, prev_date,
           list_filter([CASE WHEN revenue IS DISTINCT FROM p_revenue THEN 'revenue' END,
                        CASE WHEN eps IS DISTINCT FROM p_eps THEN 'eps' END,
                        CASE WHEN pe_ratio IS DISTINCT FROM p_pe_ratio THEN 'pe_ratio' END,
                        CASE WHEN market_cap IS DISTINCT FROM p_market_cap THEN 'market_cap' END,
                        CASE WHEN debt_to_equity IS DISTINCT FROM p_debt_to_equity THEN 'debt_to_equity' END],
                       lambda x: x IS NOT NULL) AS changed
    FROM paired
    WHERE prev_date IS NOT NULL
)
SELECT symbol, date, prev_date, changed FROM diffs WHERE len(changed) > 0
