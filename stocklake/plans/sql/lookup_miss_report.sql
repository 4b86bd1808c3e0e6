-- Lookups that found no stored fundamentals, counted by the first cause that explains the miss.
WITH known AS (SELECT DISTINCT symbol FROM fundamentals_history),
misses AS (
    SELECT r.symbol FROM lookup_requests r
    WHERE r.symbol IS NULL OR r.symbol NOT IN (SELECT symbol FROM known)
),
causes AS (
    SELECT CASE WHEN symbol IS NULL THEN 'null'
                WHEN trim(symbol, E' \t\n\r\x0b\x0c') IN (SELECT symbol FROM known) THEN 'whitespace'
                WHEN upper(trim(symbol, E' \t\n\r\x0b\x0c')) IN (SELECT symbol FROM known) THEN 'case'
                WHEN replace(upper(trim(symbol, E' \t\n\r\x0b\x0c')), '.', '-') IN (SELECT symbol FROM known) THEN 'dot'
                ELSE 'unknown' END AS cause
    FROM misses
)
SELECT cause, count(*)::BIGINT AS requests FROM causes GROUP BY cause
