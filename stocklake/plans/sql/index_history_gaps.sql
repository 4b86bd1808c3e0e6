-- Calendar dates missing from the index table after the upsert, between its first and last date.
WITH rows AS (
    SELECT *, CAST(substr(Date, 1, 10) AS DATE) AS session_date, CAST(fetched_at AS DATE) AS run_date
    FROM index_feed WHERE symbol = '^VIX'
),
bars AS (
    SELECT run_date AS date FROM rows
),
merged AS (
    SELECT date FROM index_history UNION SELECT date FROM bars
),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM merged),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT date FROM days WHERE date NOT IN (SELECT date FROM merged)
