-- Per run date: responses landed, usable, failed, malformed, empty, and non-numeric measure values.
WITH tagged AS (
    SELECT CAST(fetched_at AS DATE) AS date,
           (error IS NOT NULL OR payload IS NULL) AS failed,
           COALESCE(error IS NULL AND payload IS NOT NULL
                    AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT', false) AS ok,
           CASE WHEN error IS NULL AND json_valid(payload) THEN payload END AS good
    FROM fundamental_feed
),
scored AS (
    SELECT *,
           CASE WHEN ok THEN
               (SELECT count(*) FROM (VALUES ('$.totalRevenue'), ('$.trailingEps'), ('$.trailingPE'),
                                             ('$.marketCap'), ('$.debtToEquity')) k(path)
                WHERE json_extract(good, k.path) IS NOT NULL
                  AND json_type(json_extract(good, k.path)) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
           ELSE 0 END AS bad
    FROM tagged
)
SELECT date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE ok)::BIGINT AS ok,
       count(*) FILTER (WHERE failed)::BIGINT AS failed,
       count(*) FILTER (WHERE NOT failed AND NOT ok)::BIGINT AS malformed,
       count(*) FILTER (WHERE ok AND len(json_keys(good)) = 0)::BIGINT AS empty,
       sum(bad)::BIGINT AS non_numeric
FROM scored
GROUP BY date
