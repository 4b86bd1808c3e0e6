-- One index bar per session date from its newest landing, with the number of landings.
-- NaN is recognised by its text form: DuckDB can fold isnan() away using parquet column statistics.
WITH rows AS (SELECT *, CAST(substr(Date, 1, 10) AS DATE) AS session_date FROM index_feed WHERE symbol = '^VIX')
SELECT session_date,
       CASE WHEN (CAST(Open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Open END AS open,
       CASE WHEN (CAST(High AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE High END AS high,
       CASE WHEN (CAST(Low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Low END AS low,
       CASE WHEN (CAST(Close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Close END AS close,
       CASE WHEN (CAST(Volume AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE Volume END AS volume,
       fetched_at, (count(*) OVER (PARTITION BY session_date))::BIGINT AS landings
FROM rows
QUALIFY row_number() OVER (PARTITION BY session_date ORDER BY fetched_at DESC, Close DESC NULLS LAST,
    High DESC NULLS LAST, Low DESC NULLS LAST, Open DESC NULLS LAST) = 1
