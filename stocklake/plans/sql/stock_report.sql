-- Each lookup answered with a formatted card of the symbol's newest snapshot, or 'Stock not found'.
-- Money: '$' then the value grouped by thousands with at most three decimals; P/E: two decimals.
-- Rounding follows the exact binary value; exact ties (odd multiples of 1/16 or 1/8) round away from zero.
-- NaN is recognised by its text form: DuckDB can fold isnan() away using parquet column statistics.
WITH latest AS (
    SELECT * FROM fundamentals_history
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, revenue DESC NULLS LAST, eps DESC NULLS LAST,
        pe_ratio DESC NULLS LAST, market_cap DESC NULLS LAST, debt_to_equity DESC NULLS LAST) = 1
),
answers AS (
    SELECT r.request_id, r.symbol, l.date, l.revenue, l.eps, l.pe_ratio, l.market_cap, l.debt_to_equity,
           l.symbol IS NOT NULL AS found
    FROM lookup_requests r LEFT JOIN latest l ON r.symbol = l.symbol
),
money AS (
    SELECT *,
           CASE WHEN revenue IS NULL THEN '$' WHEN (CAST(revenue AS VARCHAR) IN ('nan', '-nan')) THEN '$NaN'
                WHEN revenue = trunc(revenue) THEN '$' || format('{:,}', CAST(revenue AS HUGEINT))
                WHEN revenue * 16 = floor(revenue * 16) AND (revenue * 16) % 2 <> 0
                     THEN '$' || rtrim(rtrim(format('{:,.3f}', CAST(round(CAST(revenue AS DECIMAL(38, 4)), 3) AS DOUBLE)), '0'), '.')
                ELSE '$' || rtrim(rtrim(format('{:,.3f}', revenue), '0'), '.') END AS revenue_text,
           CASE WHEN market_cap IS NULL THEN '$' WHEN (CAST(market_cap AS VARCHAR) IN ('nan', '-nan')) THEN '$NaN'
                WHEN market_cap = trunc(market_cap) THEN '$' || format('{:,}', CAST(market_cap AS HUGEINT))
                WHEN market_cap * 16 = floor(market_cap * 16) AND (market_cap * 16) % 2 <> 0
                     THEN '$' || rtrim(rtrim(format('{:,.3f}', CAST(round(CAST(market_cap AS DECIMAL(38, 4)), 3) AS DOUBLE)), '0'), '.')
                ELSE '$' || rtrim(rtrim(format('{:,.3f}', market_cap), '0'), '.') END AS market_cap_text,
           CASE WHEN pe_ratio IS NULL THEN NULL WHEN (CAST(pe_ratio AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'
                WHEN pe_ratio * 8 = floor(pe_ratio * 8) AND (pe_ratio * 8) % 2 <> 0
                     THEN printf('%.2f', CAST(round(CAST(pe_ratio AS DECIMAL(38, 3)), 2) AS DOUBLE))
                ELSE printf('%.2f', pe_ratio) END AS pe_text
    FROM answers
)
SELECT request_id, symbol,
       CASE WHEN found THEN date END AS date,
       CASE WHEN found THEN revenue_text END AS revenue_text,
       CASE WHEN found THEN eps END AS eps,
       CASE WHEN found THEN pe_text END AS pe_text,
       CASE WHEN found THEN market_cap_text END AS market_cap_text,
       CASE WHEN found THEN debt_to_equity END AS debt_to_equity,
       CASE WHEN NOT found THEN 'Stock not found' END AS error
FROM money
