-- One greeting per person of each roster response, the fixed roster standing in for unusable ones.
WITH parsed AS (
    SELECT request_id,
           COALESCE(error IS NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                    AND json_type(json_extract(payload, '$.number')) IN ('BIGINT', 'UBIGINT')
                    AND json_type(json_extract(payload, '$.people')) = 'ARRAY', false) AS usable,
           CASE WHEN error IS NULL AND json_valid(payload) THEN payload END AS good
    FROM roster_feed
),
people AS (
    SELECT request_id, CAST(json_extract(good, '$.number') AS INTEGER) AS number,
           unnest(from_json(json_extract(good, '$.people'), '[{"craft": "VARCHAR", "name": "VARCHAR"}]'), recursive := true)
    FROM parsed WHERE usable
    UNION ALL
    SELECT request_id, 12 AS number,
           unnest([{'craft': 'ISS', 'name': 'Oleg Kononenko'}, {'craft': 'ISS', 'name': 'Nikolai Chub'},
                   {'craft': 'ISS', 'name': 'Tracy Caldwell Dyson'}, {'craft': 'ISS', 'name': 'Matthew Dominick'},
                   {'craft': 'ISS', 'name': 'Michael Barratt'}, {'craft': 'ISS', 'name': 'Jeanette Epps'},
                   {'craft': 'ISS', 'name': 'Alexander Grebenkin'}, {'craft': 'ISS', 'name': 'Butch Wilmore'},
                   {'craft': 'ISS', 'name': 'Sunita Williams'}, {'craft': 'Tiangong', 'name': 'Li Guangsu'},
                   {'craft': 'Tiangong', 'name': 'Li Cong'}, {'craft': 'Tiangong', 'name': 'Ye Guangfu'}],
                  recursive := true)
    FROM parsed
    WHERE NOT usable
)
SELECT request_id, number, craft, name,
       COALESCE(name, 'None') || ' is currently in space flying on the ' || COALESCE(craft, 'None') || '! Hello! :)'
           AS message
FROM people
