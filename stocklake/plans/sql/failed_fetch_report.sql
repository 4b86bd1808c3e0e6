-- Fundamentals responses of universe tickers that yield no snapshot, with the reason.
WITH universe AS (SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL),
tagged AS (
    SELECT ticker, fetched_at, error,
           CASE WHEN error IS NOT NULL THEN 'fetch error'
                WHEN payload IS NULL THEN 'no payload'
                WHEN NOT COALESCE((CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT', false)
                    THEN 'malformed payload' END AS reason
    FROM fundamental_feed
    WHERE ticker IN (SELECT ticker FROM universe)
)
SELECT ticker, fetched_at, reason, error FROM tagged WHERE reason IS NOT NULL
