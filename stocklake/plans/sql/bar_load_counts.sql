-- Rows read, stored and rejected by one intraday load, and rows outside the universe.
WITH universe AS (SELECT DISTINCT ticker FROM ticker_master WHERE ticker IS NOT NULL),
parsed AS (
    SELECT b.ticker IN (SELECT ticker FROM universe) AS member,
           CASE WHEN regexp_full_match(Datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?')
                THEN try_strptime(replace(substr(Datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM bar_feed b
    WHERE b.interval = '15m'
)
SELECT count(*) FILTER (WHERE member)::BIGINT AS rows_read,
       count(*) FILTER (WHERE member AND ts IS NOT NULL)::BIGINT AS rows_stored,
       count(*) FILTER (WHERE member AND ts IS NULL)::BIGINT AS rows_rejected,
       count(*) FILTER (WHERE NOT member)::BIGINT AS rows_outside_universe
FROM parsed
