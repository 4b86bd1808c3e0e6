-- The stored index table after merging each run date's newest response bar on date.
-- NaN is recognised by its text form: DuckDB can fold isnan() away using parquet column statistics.
WITH rows AS (
    SELECT *, CAST(substr(Date, 1, 10) AS DATE) AS session_date, CAST(fetched_at AS DATE) AS run_date
    FROM index_feed WHERE symbol = '^VIX'
),
bars AS (
    SELECT run_date AS date,
           CASE WHEN (CAST(Open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Open END AS vix_open,
           CASE WHEN (CAST(High AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE High END AS vix_high,
           CASE WHEN (CAST(Low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Low END AS vix_low,
           CASE WHEN (CAST(Close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Close END AS vix_close,
           CASE WHEN (CAST(Volume AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Volume END AS vix_volume
    FROM rows
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY fetched_at DESC, session_date DESC,
        Close DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, Open DESC NULLS LAST,
        Volume DESC NULLS LAST) = 1
)
SELECT date, vix_open, vix_high, vix_low, vix_close, vix_volume
FROM index_history WHERE date NOT IN (SELECT date FROM bars)
UNION ALL
SELECT * FROM bars
