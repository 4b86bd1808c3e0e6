-- Per ticker seen anywhere: universe membership, bar rows, usable fundamentals rows, last bar landing.
WITH tickers AS (
    SELECT ticker FROM ticker_master UNION SELECT ticker FROM bar_feed UNION SELECT ticker FROM fundamental_feed
),
bars AS (SELECT ticker, count(*) AS n, max(fetched_at) AS last_at FROM bar_feed GROUP BY ticker),
funds AS (
    SELECT ticker, count(*) AS n FROM fundamental_feed WHERE error IS NULL AND payload IS NOT NULL GROUP BY ticker
)
SELECT t.ticker, t.ticker IN (SELECT ticker FROM ticker_master WHERE ticker IS NOT NULL) AS in_master,
       COALESCE(b.n, 0)::BIGINT AS bar_rows, COALESCE(f.n, 0)::BIGINT AS fundamental_rows,
       b.last_at AS last_bar_fetched_at
FROM tickers t LEFT JOIN bars b ON b.ticker = t.ticker LEFT JOIN funds f ON f.ticker = t.ticker
WHERE t.ticker IS NOT NULL
