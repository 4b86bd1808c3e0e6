-- Rows of the stored ticker table breaking each rule.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS same_ticker,
           row_number() OVER (PARTITION BY ticker, company, sector, sub_industry, location, date_added, cik, founded)
               AS copy_no
    FROM ticker_master
)
SELECT rule, rows::BIGINT AS rows FROM (
    SELECT 'null_ticker' AS rule, count(*) FILTER (WHERE ticker IS NULL) AS rows FROM counted
    UNION ALL SELECT 'repeated_ticker', count(*) FILTER (WHERE ticker IS NOT NULL AND same_ticker > 1) FROM counted
    UNION ALL SELECT 'unnormalized_ticker',
                     count(*) FILTER (WHERE ticker IS NOT NULL AND regexp_matches(ticker, '[.a-z\s]')) FROM counted
    UNION ALL SELECT 'repeated_row', count(*) FILTER (WHERE copy_no > 1) FROM counted
    UNION ALL SELECT 'null_company', count(*) FILTER (WHERE company IS NULL) FROM counted
    UNION ALL SELECT 'null_sector', count(*) FILTER (WHERE sector IS NULL) FROM counted
    UNION ALL SELECT 'null_sub_industry', count(*) FILTER (WHERE sub_industry IS NULL) FROM counted
    UNION ALL SELECT 'null_location', count(*) FILTER (WHERE location IS NULL) FROM counted
    UNION ALL SELECT 'null_date_added', count(*) FILTER (WHERE date_added IS NULL) FROM counted
    UNION ALL SELECT 'null_cik', count(*) FILTER (WHERE cik IS NULL) FROM counted
    UNION ALL SELECT 'null_founded', count(*) FILTER (WHERE founded IS NULL) FROM counted
)
