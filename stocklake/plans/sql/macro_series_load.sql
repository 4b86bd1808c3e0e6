-- The requested macro series, newest landing per series and date, value read as a plain decimal.
WITH newest AS (
    SELECT * FROM macro_feed
    WHERE series_id IN ('GDP', 'CPIAUCSL', 'DFF')
    QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
)
SELECT series_id, date,
       CASE WHEN regexp_full_match(trim(value, E' \t\n\r\x0b\x0c'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(value, E' \t\n\r\x0b\x0c') AS DOUBLE) END AS value
FROM newest
