-- Each landing date of bars aligned to the latest readable observation of each requested series.
WITH newest AS (
    SELECT * FROM macro_feed
    WHERE series_id IN ('GDP', 'CPIAUCSL', 'DFF')
    QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
),
obs AS (
    SELECT series_id, date,
           CASE WHEN regexp_full_match(trim(value, E' \t\n\r\x0b\x0c'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(value, E' \t\n\r\x0b\x0c') AS DOUBLE) END AS value
    FROM newest
),
days AS (
    SELECT date, unnest(['GDP', 'CPIAUCSL', 'DFF']) AS series_id FROM (SELECT DISTINCT date FROM bar_feed)
)
SELECT d.date, d.series_id, o.date AS obs_date, o.value
FROM days d ASOF JOIN (SELECT * FROM obs WHERE value IS NOT NULL) o
  ON d.series_id = o.series_id AND d.date >= o.date
