-- When prices and usable fundamentals last landed for every universe ticker.
WITH universe AS (SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL)
SELECT u.ticker,
       (SELECT max(fetched_at) FROM bar_feed b WHERE b.ticker = u.ticker) AS last_bar_fetched_at,
       (SELECT max(fetched_at) FROM fundamental_feed f
        WHERE f.ticker = u.ticker AND f.error IS NULL AND f.payload IS NOT NULL) AS last_fundamentals_fetched_at
FROM universe u
