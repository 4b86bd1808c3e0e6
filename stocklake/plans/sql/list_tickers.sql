-- Every distinct non-NULL ticker of the universe.
SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL
